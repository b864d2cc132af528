"""Keyed merge-on-read Parquet tables whose upsert cost is proportional to batch size.

Each batch of changes, including tombstones, is written as a layer in its own folder, and a key
resolves to its rows in the newest layer that contains it. When there are too many layers, the
newest are compacted into one, stopping at a layer larger than all newer layers combined. Each row
is therefore rewritten a logarithmic number of times.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, desc, lit, rank

from vitalmart.skew import SizedTable, sparse_lookup
from vitalmart.sources.files import Folder
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.schemas import to_ddl
from vitalmart.sources.scratch import scratch_scope

_LAYER, _DELETED = "Layer", "IsDeleted"

# Batches with up to this many rows are pushed down as an IN list; larger ones use a min/max range.
_MAX_IN_LIST_VALUES = 1000


class LayeredTable:
    """A stored table with null-safe key matching. Only the initial rows may have duplicate keys."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        column_types: Mapping[str, str],
        key: Sequence[str],
        max_layers: int = 12,
    ):
        schema = to_ddl({**column_types, _DELETED: "boolean", _LAYER: "int"})
        self._stored = PartitionedTable(spark, path, schema, _LAYER)
        self._columns = list(column_types)
        self._key = list(key)
        self._max_layers = max_layers

    def create_once(self, rows: DataFrame) -> None:
        """Write the initial rows, unless a previous run already completed the initial load."""
        metadata_columns = lit(False).alias(_DELETED), lit(0).alias(_LAYER)
        self._stored.create_once(rows.select(*self._columns, *metadata_columns))

    def read(self) -> DataFrame:
        """Read the current snapshot of the table."""
        return self._visible(self._resolved(self._stored.read()))

    def where_key(self, condition: Column) -> DataFrame:
        """Return the current rows for keys matching a condition, which must not select hot keys."""
        return self._visible(self._newest(self._stored.read().filter(condition)))

    def matching(
        self,
        batch_keys: SizedTable,
        pushdown_columns: Sequence[str],
        condition: Column | str = "true",
    ) -> DataFrame:
        """Return the latest rows for a batch's distinct keys, among those matching ``condition``.

        ``pushdown_columns`` lists the key columns whose batch values are used for data skipping.
        """
        candidates = (
            self._stored.read()
            .filter(condition)
            .filter(build_pushdown_filter(batch_keys.rows, pushdown_columns))
        )
        lookup_keys = SizedTable(batch_keys.rows.select(self._key), batch_keys.size)
        matched = sparse_lookup(
            candidates, lookup_keys, self._key, "semi", null_safe=True
        )
        return self._visible(self._newest(matched))

    def upsert(self, changes: DataFrame, deleted: Column | None = None) -> None:
        """Upsert ``changes`` (one row per key), deleting the keys for which ``deleted`` is true."""
        is_deleted = (lit(False) if deleted is None else deleted).alias(_DELETED)
        next_layer = max(self._layer_sizes(), default=0) + 1
        self._stored.replace_partition(
            changes.select(*self._columns, is_deleted), next_layer
        )
        if len(sizes := self._layer_sizes()) > self._max_layers:
            compaction_candidates = (
                n for n in sizes if sizes[n] <= sum(sizes[m] for m in sizes if m > n)
            )
            self.fold(min([*compaction_candidates, *sorted(sizes)[-2:]]))

    def fold(self, min_layer: int = 0) -> None:
        """Compact layers from ``min_layer`` up (all by default) without changing the snapshot."""
        with scratch_scope():
            rows = self._resolved(self._stored.read().filter(col(_LAYER) >= min_layer))
            compacted = rows if min_layer else rows.filter(~col(_DELETED))
            replaced_layers = [
                layer for layer in self._layer_sizes() if layer >= min_layer
            ]
            self._stored.replace_partitions(
                compacted.withColumn(_LAYER, lit(min_layer)), replaced_layers
            )

    def _layer_sizes(self) -> dict[int, int]:
        """Return the size in bytes of each non-empty layer."""
        sizes = {}
        for name, paths in self._stored.folders().items():
            if size := sum(Folder(self._stored.spark, path).size() for path in paths):
                sizes[int(name.partition("=")[2])] = size
        return sizes

    def _resolved(self, rows: DataFrame) -> DataFrame:
        """Resolve rows like ``_newest``, but only anti-join the large, skewed base layer."""
        layers = self._layer_sizes().keys()
        if len(layers) < 2:
            return rows
        if 0 not in layers:
            return self._newest(rows)
        base_rows = rows.filter(col(_LAYER) == 0)
        delta_rows = rows.filter(col(_LAYER) > 0)
        changed_keys = delta_rows.select(self._key)
        unchanged_rows = sparse_lookup(
            base_rows, changed_keys, self._key, "anti", null_safe=True
        )
        return unchanged_rows.unionByName(
            self._newest(delta_rows) if len(layers) > 2 else delta_rows
        )

    def _newest(self, rows: DataFrame) -> DataFrame:
        layer_rank = rank().over(Window.partitionBy(self._key).orderBy(desc(_LAYER)))
        return rows.withColumn("_Age", layer_rank).filter("_Age = 1").drop("_Age")

    def _visible(self, rows: DataFrame) -> DataFrame:
        return rows.filter(~col(_DELETED)).select(self._columns)


def build_pushdown_filter(batch: DataFrame, columns: Sequence[str]) -> Column:
    """Build a Parquet pushdown filter covering the batch's values in the given non-null columns."""
    min_max_exprs = (array(F.min(name), F.max(name)) for name in columns)
    row_count, *ranges = batch.select(count("*"), *min_max_exprs).first()
    if row_count > _MAX_IN_LIST_VALUES:
        predicates = [
            col(name).between(*bounds)
            for name, bounds in zip(columns, ranges, strict=True)
        ]
    else:
        batch_rows = batch.select(*columns).collect()
        predicates = [
            col(name).isin(list({row[name] for row in batch_rows})) for name in columns
        ]
    return reduce(operator.and_, predicates)
