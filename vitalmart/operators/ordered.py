"""Running totals and lag/lead values within groups that may be too large for one task.

A window sends each group to a single task, which is fine for non-skewed keys. Hot keys are
range-partitioned into blocks instead: the window runs within each block, then over a one-row
partial aggregate of every block, and the two results are merged.
"""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lag,
    lead,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)
from pyspark.sql.window import Window, WindowSpec

from vitalmart.skew import SizedTable, lookup
from vitalmart.sources.scratch import materialize_with_metric

_BLOCK_COLUMN = "_Block"


class Scan(NamedTuple):
    """How a column is computed over a window, aggregated per block and merged across blocks."""

    source: str
    over: Callable[[str, WindowSpec], Column]
    digest: Callable[[str, Column], Column]
    stitch: Callable[[Column, Column], Column]


def exclusive_prefix_sum(source: str) -> Scan:
    """Build a scan that sums the group's preceding rows, giving 0 for the first row."""

    def apply_window(name: str, window: WindowSpec) -> Column:
        running_frame = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return F.sum(name).over(running_frame) - col(name)

    return Scan(
        source,
        apply_window,
        lambda name, _: F.sum(name),
        lambda local, offset: local + offset,
    )


def group_aggregate(agg_func: Callable[[str], Column], source: str) -> Scan:
    """Build a scan for the sum, minimum or maximum over the whole group."""

    def apply_window(name: str, window: WindowSpec) -> Column:
        full_frame = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return agg_func(name).over(full_frame)

    return Scan(
        source, apply_window, lambda name, _: agg_func(name), lambda _, overall: overall
    )


def group_sum(source: str) -> Scan:
    """Build a scan for the sum over the whole group."""
    return group_aggregate(F.sum, source)


def lag_value(source: str) -> Scan:
    """Build a scan for the value in the group's previous row. ``source`` must have no nulls."""
    return Scan(source, lambda name, window: lag(name).over(window), max_by, coalesce)


def lead_value(source: str) -> Scan:
    """Build a scan for the value in the group's next row. ``source`` must have no nulls."""
    return Scan(source, lambda name, window: lead(name).over(window), min_by, coalesce)


def apply_ordered_scans(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
    hot_keys: SizedTable | None,
) -> DataFrame:
    """Add one column per scan.

    ``order_by`` must be unique within a group. ``hot_keys`` comes from ``skew.find_hot_keys``.
    """
    if hot_keys is None:
        return _scan_with_window(df, keys, order_by, scans)
    regular_df = _scan_with_window(
        lookup(df, hot_keys, keys, "left_anti", null_safe=True), keys, order_by, scans
    )
    hot_df = _scan_in_blocks(
        lookup(df, hot_keys, keys, "left_semi", null_safe=True), keys, order_by, scans
    )
    return regular_df.unionByName(hot_df)


def _scan_with_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumns(
        {name: scan.over(scan.source, window) for name, scan in scans.items()}
    )


def _scan_in_blocks(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    # Range boundaries are sampled, so materialize the blocks before reading them twice.
    partitioned = df.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK_COLUMN, spark_partition_id()
    )
    blocks, max_block_id = materialize_with_metric(partitioned, F.max(_BLOCK_COLUMN))
    block_key = [*keys, _BLOCK_COLUMN]

    cross_block_scans = {
        f"_{name}": scan._replace(source=f"_{name}") for name, scan in scans.items()
    }
    sort_key = struct(*order_by)
    partial_aggs = blocks.groupBy(block_key).agg(
        *[
            scan.digest(scan.source, sort_key).alias(f"_{name}")
            for name, scan in scans.items()
        ]
    )
    cross_block_df = _scan_with_window(
        partial_aggs, keys, [_BLOCK_COLUMN], cross_block_scans
    )

    merge_exprs = {
        name: scan.stitch(col(name), col(f"_{name}")) for name, scan in scans.items()
    }
    # Force one task per block. By default, Spark would hash some together and coalesce others.
    by_block = blocks.repartitionById((max_block_id or 0) + 1, _BLOCK_COLUMN)
    joined = lookup(
        _scan_with_window(by_block, block_key, order_by, scans),
        cross_block_df,
        block_key,
        null_safe=True,
    )
    return joined.withColumns(merge_exprs).drop(_BLOCK_COLUMN, *cross_block_scans)
