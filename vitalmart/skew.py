"""Hot key detection and skew-resistant lookup joins.

Spark uses compressed size both to choose broadcasts and to detect skew, which is misleading here.
Labels compress so well that a small Parquet file can be huge in memory. Duplicate rows do too, so a
third of a table can look like a normal shuffle partition. This module uses row counts and
uncompressed size instead.
"""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import NumericType

from vitalmart.functions.columns import join_null_safe
from vitalmart.limits import BROADCAST_BYTES, ROWS_PER_GROUP, ROWS_PER_TASK
from vitalmart.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metric,
)

_SAMPLE_ROWS_AT_THRESHOLD = 200

# Only the N most frequent keys are salted. Any other key holds at most 1/N of the rows.
_MAX_SALTED_KEYS = 10_000

# Each key sets bits in one 64-bit word of the Bloom filter. The false positive rate is about 0.5%.
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5
_WORD_ROW_BYTES = 24


class SizedTable(NamedTuple):
    """A materialized table and its uncompressed size in bytes."""

    rows: DataFrame
    size: int


def uncompressed_size(table: DataFrame) -> Column:
    """Return an aggregate that estimates table size: 8 bytes per value plus string lengths."""
    fixed_bytes = 8 * (len(table.columns) + 1)
    non_numeric_cols = [
        field.name
        for field in table.schema
        if not isinstance(field.dataType, NumericType)
    ]
    length_terms = "".join(
        f" + coalesce(octet_length(string({name})), 0)" for name in non_numeric_cols
    )
    return expr(f"coalesce(sum({fixed_bytes}{length_terms}), 0)")


def materialize_sized(table: DataFrame) -> SizedTable:
    """Materialize a table to scratch storage, measuring its size during the write."""
    return SizedTable(*materialize_with_metric(table, uncompressed_size(table)))


def with_size_hint(table: DataFrame, max_bytes: int) -> DataFrame | SizedTable:
    """Attach ``max_bytes`` as the size if it is broadcastable, so ``lookup`` skips measuring."""
    return (
        SizedTable(table, max_bytes)
        if max_bytes <= BROADCAST_BYTES.value_for(table)
        else table
    )


def find_hot_keys(
    rows: DataFrame, keys: Sequence[str], most: int | None = None
) -> SizedTable | None:
    """Return the keys with more than about ``ROWS_PER_GROUP`` rows, or None if there are none.

    ``most`` limits the result to that many of the most frequent keys. Counts are estimated from a
    sample: they only affect a group's execution path, never its result.
    """
    threshold = ROWS_PER_GROUP.value_for(rows)
    fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / threshold)
    key_counts = rows.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    hot_key_counts = key_counts.filter(col("count") > threshold * fraction)
    if most is not None:
        hot_key_counts = hot_key_counts.orderBy(desc("count")).limit(most)
    hot_keys = materialize_sized(hot_key_counts.drop("count"))
    return hot_keys if hot_keys.size else None


def materialize_with_hot_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, SizedTable | None]:
    """Return the materialized rows and their hot keys, skipping detection for small inputs."""
    materialized, row_count = materialize_with_count(rows)
    return materialized, (
        find_hot_keys(materialized, keys)
        if row_count > ROWS_PER_GROUP.value_for(rows)
        else None
    )


def aggregate_in_bounded_tasks(
    rows: DataFrame, keys: Sequence[str], aggregate: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a high-cardinality aggregation with about ``ROWS_PER_TASK`` rows per task.

    ``aggregate`` must group by at least ``keys``. Without repartitioning, each scan task would
    partially aggregate its entire input, using many times the file size in memory for almost no
    reduction. Only hot keys are still aggregated map-side, so that none is sent to a single task.
    """
    num_partitions = math.ceil(rows.count() / ROWS_PER_TASK.value_for(rows))
    if num_partitions <= 1:
        return aggregate(rows)
    num_partitions = max(
        num_partitions, rows.sparkSession.sparkContext.defaultParallelism
    )
    hot_keys = find_hot_keys(rows, keys)
    if hot_keys is None:
        return aggregate(rows.repartition(num_partitions, *keys))
    regular_rows, hot_rows = (
        lookup(rows, hot_keys, keys, how, null_safe=True) for how in ("anti", "semi")
    )
    return aggregate(regular_rows.repartition(num_partitions, *keys)).unionByName(
        aggregate(hot_rows)
    )


def lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Join possibly skewed rows to a table with few rows per key (inner, left, semi or anti).

    The table is materialized and measured. It is broadcast if it fits in ``BROADCAST_BYTES`` and
    the session allows broadcasts. Otherwise both sides are shuffled, with the hot keys salted.
    """
    table, size_bytes = (
        table if isinstance(table, SizedTable) else materialize_sized(table)
    )

    def join(left: DataFrame, right: DataFrame, *on: str) -> DataFrame:
        return (
            join_null_safe(left, right, on, how)
            if null_safe
            else left.join(right, [*on], how)
        )

    if size_bytes <= BROADCAST_BYTES.value_for(rows) and _is_broadcast_enabled(rows):
        return join(rows, broadcast(table), *keys)
    hot_keys = find_hot_keys(rows, keys, _MAX_SALTED_KEYS)
    if hot_keys is None:
        return join(rows, table.hint("merge"), *keys)
    rows, table = _salt_hot_keys(rows, table, hot_keys.rows)
    return join(rows, table.hint("merge"), *keys, "_Salt").drop("_Salt")


def sparse_lookup(
    rows: DataFrame,
    table: DataFrame | SizedTable,
    keys: Sequence[str],
    how: str = "inner",
    null_safe: bool = False,
) -> DataFrame:
    """Run a ``lookup`` optimized for rows that are cheap to rescan and rarely match.

    If the table is too large to broadcast, only the rows that pass its Bloom filter are shuffled.
    """
    table = table if isinstance(table, SizedTable) else materialize_sized(table)
    if table.size <= BROADCAST_BYTES.value_for(rows) or not _is_broadcast_enabled(rows):
        return lookup(rows, table, keys, how, null_safe)
    candidates, unmatched = split_by_key_filter(rows, table.rows, keys)
    joined = lookup(candidates, table, keys, how, null_safe)
    if how == "inner" or how.endswith("semi"):
        return joined
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_key_filter(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches against a materialized table.

    The rows are not shuffled, and rows with the same key end up in the same output. The table's
    keys are broadcast as a Bloom filter of at most ``BROADCAST_BYTES``; a more saturated filter
    only produces more false positives.
    """
    max_words = BROADCAST_BYTES.value_for(rows) // _WORD_ROW_BYTES
    num_words = max(1, min(table.count() // _KEYS_PER_WORD, max_words))
    # Cast the keys first, because equal numbers of different types have different hashes.
    key_hash = xxhash64(*[col(key).try_cast(rows.schema[key].dataType) for key in keys])
    word_index = expr(f"shiftrightunsigned(_Hash, {6 * _BITS_PER_KEY}) % {num_words}")
    bit_masks = (
        f"shiftleft(1L, int(shiftright(_Hash, {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    bloom_columns = {"_Word": word_index, "_Bits": expr(" | ".join(bit_masks))}

    def with_bloom_columns(df: DataFrame) -> DataFrame:
        return df.withColumn("_Hash", key_hash).withColumns(bloom_columns)

    bloom_filter = materialize(
        with_bloom_columns(table).groupBy("_Word").agg(bit_or("_Bits").alias("_Set"))
    )
    joined = with_bloom_columns(rows).join(broadcast(bloom_filter), "_Word", "left")
    might_match = expr("(coalesce(_Set, 0L) & _Bits) = _Bits")
    return joined.filter(might_match).select(rows.columns), joined.filter(
        ~might_match
    ).select(rows.columns)


def _is_broadcast_enabled(rows: DataFrame) -> bool:
    return not rows.sparkSession.conf.get(
        "spark.sql.autoBroadcastJoinThreshold"
    ).startswith("-")


def _salt_hot_keys(
    rows: DataFrame, table: DataFrame, hot_keys: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Assign a ``_Salt`` to each hot-key row and replicate matching table rows for every salt.

    The salt is derived from the row's partition ID. Unlike a hash, it spreads duplicate rows, and
    unlike a random value, it is stable across task retries.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = broadcast(hot_keys.withColumn("_Salts", lit(num_partitions)))
    num_salts = coalesce("_Salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = join_null_safe(df, salt_counts, hot_keys.columns, "left")
        return joined.withColumn("_Salt", salt).drop("_Salts")

    all_salts = explode(sequence(lit(0), num_salts - 1))
    return with_salt(rows, spark_partition_id() % num_salts), with_salt(
        table, all_salts
    )
