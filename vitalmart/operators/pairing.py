"""A skew-aware many-to-many join that is partitioned by output size.

Spark sizes tasks by their input. Adaptive query execution misses keys with modest inputs but a
huge cross product, and a broadcast join generates all pairs in the few tasks of the scan.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    sequence,
    when,
)

from vitalmart.functions.columns import all_not_null, hash_bucket
from vitalmart.limits import PAIRS_PER_TASK
from vitalmart.skew import lookup, materialize_sized
from vitalmart.sources.scratch import materialize

# An input row is shuffled and held in memory, so it costs as much as several output pairs.
_PAIRS_PER_INPUT_ROW = 8

# Above this cap, task size grows instead of task count: a shuffle can't have millions of partitions.
_MAX_TASKS_PER_CORE = 32


def join_many_to_many(
    left: DataFrame, right: DataFrame, keys: Sequence[str], key_counts: DataFrame
) -> DataFrame:
    """Inner join on ``keys``, balancing the number of output rows across tasks.

    ``key_counts`` gives ``LeftRows`` and ``RightRows`` per key. Hot keys, whose output pairs or
    unmatched input rows cost more than ``PAIRS_PER_TASK``, are split off for a grid join.
    """
    keys = list(keys)
    pairs_per_task = PAIRS_PER_TASK.value_for(left)
    num_cores = left.sparkSession.sparkContext.defaultParallelism
    num_pairs = col("LeftRows") * col("RightRows")
    cost = num_pairs + (col("LeftRows") + col("RightRows")) * _PAIRS_PER_INPUT_ROW
    is_hot = cost > pairs_per_task
    key_counts = key_counts.filter(all_not_null(*keys))
    num_hot_keys, regular_cost, hot_cost = key_counts.agg(
        count_if(is_hot),
        coalesce(F.sum(when(~is_hot, cost)), lit(0)),
        F.sum(when(is_hot & (num_pairs > 0), cost)),
    ).first()

    def get_num_tasks(total_cost: int) -> int:
        return min(
            max(math.ceil(total_cost / pairs_per_task), num_cores),
            num_cores * _MAX_TASKS_PER_CORE,
        )

    def filter_inputs(how: str, condition: Column) -> list[DataFrame]:
        selected_keys = materialize_sized(key_counts.filter(condition).select(keys))
        return [lookup(side, selected_keys, keys, how) for side in (left, right)]

    regular_inputs = (
        filter_inputs("left_anti", is_hot) if num_hot_keys else [left, right]
    )
    regular_left, regular_right = (
        side.repartition(get_num_tasks(regular_cost), *keys) for side in regular_inputs
    )
    fits_in_memory = regular_cost <= get_num_tasks(regular_cost) * pairs_per_task
    joined = regular_left.hint("shuffle_hash" if fits_in_memory else "merge").join(
        regular_right, keys
    )
    if not hot_cost:
        return joined
    hot_inputs = filter_inputs("left_semi", is_hot & (num_pairs > 0))
    num_tasks = get_num_tasks(hot_cost)
    bucket_size = math.isqrt(math.ceil(hot_cost / num_tasks))
    return joined.unionByName(_grid_join(*hot_inputs, keys, num_tasks, bucket_size))


def _grid_join(
    left: DataFrame, right: DataFrame, keys: list[str], num_tasks: int, bucket_size: int
) -> DataFrame:
    """Salt both sides of each key into buckets of about ``bucket_size`` rows and join each pair.

    Duplicates are shuffled as one row with a count. The salt is a hash of the row's content, so a
    retried task receives the same rows.
    """
    left_deduped = _collapse_duplicates(left, "_Left")
    right_deduped = _collapse_duplicates(right, "_Right")

    def count_buckets(df: DataFrame, side: str) -> DataFrame:
        return df.groupBy(*keys).agg(
            ceil(count("*") / bucket_size).alias(f"{side}Strips")
        )

    grid = materialize_sized(
        count_buckets(left_deduped, "_Left").join(
            count_buckets(right_deduped, "_Right"), keys
        )
    )
    salted_key = [*keys, "_LeftStrip", "_RightStrip"]

    def salt_and_replicate(df: DataFrame, side: str, other_side: str) -> DataFrame:
        max_bucket_id = (col(f"{other_side}Strips") - 1).cast("int")
        return (
            lookup(df, grid, keys)
            .withColumn(f"{side}Strip", hash_bucket(df.columns, col(f"{side}Strips")))
            .withColumn(f"{other_side}Strip", explode(sequence(lit(0), max_bucket_id)))
            .drop("_LeftStrips", "_RightStrips")
            .repartition(num_tasks, *salted_key)
        )

    columns = list(dict.fromkeys([*left.columns, *right.columns]))
    pairs = salt_and_replicate(left_deduped, "_Left", "_Right").join(
        salt_and_replicate(right_deduped, "_Right", "_Left"), salted_key
    )
    num_copies = (col("_LeftCopies") * col("_RightCopies")).alias("_Copies")
    return _expand_duplicates(
        pairs.select(*columns, num_copies), num_tasks, bucket_size
    )


def _collapse_duplicates(df: DataFrame, side: str) -> DataFrame:
    return materialize(df.groupBy(df.columns).agg(count("*").alias(f"{side}Copies")))


def _expand_duplicates(df: DataFrame, num_tasks: int, batch_size: int) -> DataFrame:
    """Repeat each row ``_Copies`` times, distributing heavily duplicated rows across tasks."""
    columns = [name for name in df.columns if name != "_Copies"]
    copies_per_task = greatest(ceil(col("_Copies") / num_tasks), lit(batch_size))
    chunks = _split_into_batches(df.withColumn("_Size", copies_per_task)).repartition(
        num_tasks, *columns, "_Start"
    )
    batches = _split_into_batches(chunks.withColumn("_Size", lit(batch_size)))
    repeats = array_repeat(lit(0), col("_Copies").cast("int"))
    return batches.withColumn("_Copy", explode(repeats)).select(columns)


def _split_into_batches(df: DataFrame) -> DataFrame:
    """Split each row into batch rows that each represent at most ``_Size`` copies."""
    offsets = sequence(lit(0), col("_Copies") - 1, col("_Size"))
    remaining = col("_Copies") - col("_Start")
    return df.withColumn("_Start", explode(offsets)).withColumn(
        "_Copies", least(col("_Size"), remaining)
    )
