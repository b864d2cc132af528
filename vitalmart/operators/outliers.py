"""Detection of outliers, such as misplaced decimal points, by median absolute deviation (MAD)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnull, when

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import from_fixed_point, to_fixed_point, scale_exponent
from vitalmart.operators import ordered
from vitalmart.skew import SizedTable, find_hot_keys, lookup
from vitalmart.sources.schemas import MEASUREMENT_KEY

PEER_GROUP = ["Question", "YearStart", "StratificationCategory1", "Stratification1"]

_IS_MEDIAN_EXPR = "2 * Before <= Size AND Size <= 2 * (Before + count)"


def value_outliers(
    observations: DataFrame, mad_threshold: int = 6, min_group_size: int = 10
) -> DataFrame:
    """Return the rows more than ``mad_threshold`` MADs from their peer group's median.

    The median and MAD are exact. They are computed from value counts, so no task holds a whole
    group. Each group has its own power-of-ten fixed-point scale, so values can be of any magnitude.
    A median can fall between two values; using twice the median and four times the MAD keeps
    every comparison free of division.
    """
    measurements = observations.filter(all_not_null("DataValue")).select(
        *MEASUREMENT_KEY, "DataValue"
    )
    hot_keys = find_hot_keys(measurements, PEER_GROUP)
    histogram = _with_medians(
        measurements.groupBy(*PEER_GROUP, "DataValue").count(), hot_keys
    )
    deviations = (
        histogram.filter(col("Size") >= min_group_size)
        .withColumn("Distance2", _doubled_abs_deviation(col("Units")))
        .withColumn("IsFar", isnull("Distance2"))
    )
    order_by = ["IsFar", "Distance2", "DataValue"]
    scans = {"Before": ordered.exclusive_prefix_sum("count")}
    group_stats = (
        ordered.apply_ordered_scans(deviations, PEER_GROUP, order_by, scans, hot_keys)
        .filter(_IS_MEDIAN_EXPR)
        .groupBy(*PEER_GROUP, "Exponent", "Median2")
        .agg((F.min("Distance2") + F.max("Distance2")).alias("Deviation4"))
        .filter("Deviation4 > 0")
    )
    return (
        lookup(
            measurements,
            _compute_fences(group_stats, mad_threshold),
            PEER_GROUP,
            null_safe=True,
        )
        .filter("""DataValue < Low OR (DataValue = Low AND LowIsOut)
            OR DataValue > High OR (DataValue = High AND HighIsOut)""")
        .select(*measurements.columns, "GroupMedian", "MedianDeviation")
    )


def _with_medians(histogram: DataFrame, hot_keys: SizedTable | None) -> DataFrame:
    """Add the group's ``Size`` and scale ``Exponent``, plus fixed-point ``Units`` and ``Median2``.

    The scale fits the middle 60% of the values. Those bound both the median and the MAD, so a
    value that overflows the scale is more extreme than any that determine either statistic.
    """

    def apply_scans(df: DataFrame, **scans: ordered.Scan) -> DataFrame:
        return ordered.apply_ordered_scans(
            df, PEER_GROUP, ["DataValue"], scans, hot_keys
        )

    df = apply_scans(
        histogram,
        Before=ordered.exclusive_prefix_sum("count"),
        Size=ordered.group_sum("count"),
    )
    is_central = expr("5 * Before < 4 * Size AND Size < 5 * (Before + count)")
    df = df.withColumn("Inner", when(is_central, F.abs("DataValue")))
    df = (
        apply_scans(df, Largest=ordered.group_aggregate(F.max, "Inner"))
        .withColumn("Exponent", scale_exponent("Largest"))
        .withColumn("Units", to_fixed_point("DataValue", "Exponent"))
        .withColumn("Middle", when(expr(_IS_MEDIAN_EXPR), col("Units")))
    )
    df = apply_scans(
        df,
        Low=ordered.group_aggregate(F.min, "Middle"),
        High=ordered.group_aggregate(F.max, "Middle"),
    )
    return df.selectExpr(
        *histogram.columns, "Size", "Exponent", "Units", "Low + High AS Median2"
    )


def _doubled_abs_deviation(scaled_value: Column) -> Column:
    return F.abs(2 * scaled_value - col("Median2"))


def _compute_fences(group_stats: DataFrame, mad_threshold: int) -> DataFrame:
    """Round each group's exact fences to the nearest doubles and flag whether those are outliers.

    Doubles sort in the same order as the decimals they represent, so individual rows can be
    compared without a decimal conversion.
    """
    median_x4 = 2 * col("Median2")
    max_deviation_x4 = col("Deviation4") * mad_threshold
    stats_x4 = {
        "GroupMedian": median_x4,
        "MedianDeviation": col("Deviation4"),
        "Low": median_x4 - max_deviation_x4,
        "High": median_x4 + max_deviation_x4,
    }
    stats = {
        name: from_fixed_point(25 * value, col("Exponent") - 2)
        for name, value in stats_x4.items()
    }
    boundary_flags = {
        f"{bound}IsOut": _doubled_abs_deviation(to_fixed_point(bound, "Exponent")) * 2
        > max_deviation_x4
        for bound in ("Low", "High")
    }
    fences = group_stats.withColumns(stats).withColumns(boundary_flags)
    return fences.drop("Exponent", "Median2", "Deviation4")
