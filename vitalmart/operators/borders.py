"""Skew-aware joins between per-area values and area borders.

These joins fan out each border by all of an area's values. Adaptive query execution detects skew
from input size, so it would leave the output of a hub (an area with many neighbors) in a single
task. Hubs are therefore salted explicitly.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sequence,
)

from vitalmart.functions.columns import hash_bucket
from vitalmart.limits import BORDERS_PER_AREA
from vitalmart.skew import SizedTable, materialize_sized
from vitalmart.sources.scratch import materialize

_ENDPOINT_COLUMNS = ("Source", "Target")

# Using more salts per shuffle partition would not distribute a hub any more evenly.
_SALTS_PER_PARTITION = 16

# Only the N largest hubs are salted. Any other area accounts for at most 1/N of all endpoints.
_MAX_SALTED_HUBS = 10_000


class Borders(NamedTuple):
    """Pairs of adjacent areas (``Source``, ``Target``) and the salt count for each hub."""

    pairs: DataFrame
    hubs: SizedTable

    @classmethod
    def of(cls, borders: DataFrame) -> "Borders":
        """Build deduplicated pairs directed from the lower to the higher ID, without self-loops."""
        id_columns = "LocationID", "NeighborID"
        pairs = borders.select(
            least(*id_columns).alias("Source"), greatest(*id_columns).alias("Target")
        )
        pairs = materialize(pairs.filter("Source < Target").distinct())
        num_salts = ceil(count("*") / BORDERS_PER_AREA.value_for(borders))
        max_salts = lit(_SALTS_PER_PARTITION * _get_shuffle_partitions(borders))
        by_area = pairs.select(
            explode(array(*_ENDPOINT_COLUMNS)).alias("Area")
        ).groupBy("Area")
        hubs = by_area.agg(least(num_salts, max_salts).alias("_Shares")).filter(
            "_Shares > 1"
        )
        return cls(
            pairs,
            materialize_sized(hubs.orderBy(desc("_Shares")).limit(_MAX_SALTED_HUBS)),
        )

    def both_ways(self) -> "Borders":
        """Return a copy that contains each border in both directions."""
        return self._replace(
            pairs=self.pairs.union(self.pairs.select("Target", "Source"))
        )

    def join(
        self, values: DataFrame, endpoint: str, extra_keys: Sequence[str] = ()
    ) -> "Borders":
        """Inner join ``values`` to the pairs on ``LocationID`` = ``endpoint`` and ``extra_keys``.

        A hub's pairs are salted by their other endpoint, and its values are replicated per salt.
        """
        values = values.withColumnRenamed("LocationID", endpoint)
        join_keys = [endpoint, *extra_keys]
        if self.hubs.size == 0:
            return self._replace(pairs=self.pairs.join(values, join_keys))
        hubs = broadcast(self.hubs.rows.withColumnRenamed("Area", endpoint))
        num_salts = coalesce("_Shares", lit(1)).cast("int")

        def apply_salt(df: DataFrame, salt: Column) -> DataFrame:
            salted = (
                df.join(hubs, endpoint, "left")
                .withColumn("_Share", salt)
                .drop("_Shares")
            )
            return salted.repartition(_get_shuffle_partitions(df), *join_keys, "_Share")

        salted_pairs = apply_salt(self.pairs, hash_bucket(_ENDPOINT_COLUMNS, num_salts))
        replicated = apply_salt(values, explode(sequence(lit(0), num_salts - 1)))
        return self._replace(
            pairs=salted_pairs.join(replicated, [*join_keys, "_Share"]).drop("_Share")
        )


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
