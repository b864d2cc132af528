"""Demographic group comparisons and consistency checks against overall values."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    inline,
    isnull,
    lit,
    min_by,
    struct,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import (
    sum_totals,
    as_decimal,
    rounded_difference,
    exact_sum,
    fits_two_decimals,
    is_oversized,
    pooled_mean,
    rounded_mean,
    total_to_double,
)
from vitalmart.functions.text import folded, quote_identifier, normalize_label
from vitalmart.operators.star import STRATIFICATION_NAMES
from vitalmart.operators.trends import prior_year_value
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.skew import lookup, materialize_sized
from vitalmart.sources.schemas import OVERALL

PIVOT_KEY = ["Topic", "LocationAbbr", "YearStart"]

# Column name -> (category, case-folded group), for dashboards that need a fixed schema.
PINNED_COLUMNS = {
    "Gender_Female": ("Gender", "female"),
    "Gender_Male": ("Gender", "male"),
    "Age_18_44": ("Age", "18-44"),
    "Age_45_64": ("Age", "45-64"),
    "Age_65_Plus": ("Age", "65+"),
}

_CATEGORY_COLUMN = "StratificationCategory"
_GROUP_COLUMN = "Stratification"
_COMPARISON_KEY = ["LocationID", "YearStart", "DataSource", "Question"]


def demographic_rows(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows with a non-null value whose category exactly matches a demographic category."""
    return _filter_by_categories(observations, *settings.demographic_categories)


def compute_group_totals(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact sum and count per topic, state, year and group, including overall rows."""
    return (
        _filter_by_categories(observations, OVERALL, *settings.demographic_categories)
        .groupBy(*PIVOT_KEY, _CATEGORY_COLUMN, _GROUP_COLUMN)
        .agg(exact_sum("DataValue").alias("Total"), count("*").alias("Records"))
    )


def dim_demographic(groups: DataFrame) -> DataFrame:
    """Return the distinct normalized groups in ``demographic_rows`` or ``compute_group_totals``."""
    raw_labels = (
        groups.filter(~_is_overall()).select(_CATEGORY_COLUMN, _GROUP_COLUMN).distinct()
    )
    return raw_labels.select(
        normalize_label(_CATEGORY_COLUMN).alias(_CATEGORY_COLUMN),
        normalize_label(_GROUP_COLUMN).alias(_GROUP_COLUMN),
    ).distinct()


def pivot_groups(totals: DataFrame) -> DataFrame:
    """Pivot ``compute_group_totals`` output to one ``Category_Group`` column of means per group.

    Spark infers the pivot values from the totals and fails above ``spark.sql.pivotMaxValues``.
    """
    name = concat_ws(
        "_", normalize_label(_CATEGORY_COLUMN), normalize_label(_GROUP_COLUMN)
    )
    group_means = (
        totals.filter(~_is_overall())
        .groupBy(*PIVOT_KEY, name.alias("ColumnName"))
        .agg(pooled_mean("Total", "Records").alias("AvgValue"))
    )
    return group_means.groupBy(PIVOT_KEY).pivot("ColumnName").agg(F.max("AvgValue"))


def unpivot_groups(wide_df: DataFrame) -> DataFrame:
    """Unpivot a wide table of group means to one row per non-null cell."""
    cells = [
        struct(
            lit(name).alias("ColumnName"), col(quote_identifier(name)).alias("AvgValue")
        )
        for name in wide_df.columns
        if name not in PIVOT_KEY
    ]
    cell_array = array(*cells).cast(
        "array<struct<ColumnName: string, AvgValue: double>>"
    )
    return wide_df.select(*PIVOT_KEY, inline(cell_array)).filter(
        all_not_null("AvgValue")
    )


def pivot_pinned(
    observations: DataFrame,
    columns: Mapping[str, tuple[str, str]] = PINNED_COLUMNS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Pivot group means to a fixed set of columns. ``UnlistedRows`` counts the unmatched rows."""
    column_index = coalesce(
        *[
            when(
                (col(_CATEGORY_COLUMN) == category) & (col("Subgroup") == group), index
            )
            for index, (category, group) in enumerate(columns.values())
        ]
    )
    group_means = (
        demographic_rows(observations, settings)
        .withColumn("Subgroup", folded(_GROUP_COLUMN))
        .groupBy(*PIVOT_KEY, column_index.alias("Position"))
        .agg(rounded_mean("DataValue").alias("Mean"), count("*").alias("Records"))
    )
    mean_columns = [
        F.max(when(col("Position") == index, col("Mean"))).alias(name)
        for index, name in enumerate(columns)
    ]
    unmatched_count = F.sum(when(isnull("Position"), col("Records")).otherwise(0))
    return group_means.groupBy(PIVOT_KEY).agg(
        *mean_columns, unmatched_count.alias("UnlistedRows")
    )


def build_consistency_report(
    observations: DataFrame, totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each category's sum with every overall value for the same topic, state and year.

    An outer join from the small table of sums to the many overall rows would shuffle those rows by
    state. ``compute_group_totals`` already identifies the sums with no overall value, so the rest
    use an inner join that Spark can run without shuffling the overall rows.
    """
    category_totals = totals.groupBy(*PIVOT_KEY, _CATEGORY_COLUMN).agg(
        sum_totals("Total").alias("Sum"), pooled_mean("Total", "Records").alias("Mean")
    )
    overall_mean = F.max(when(_is_overall() & all_not_null(*PIVOT_KEY), col("Mean")))
    comparisons = category_totals.withColumns(
        {
            "SumSubgroups": total_to_double("Sum"),
            "HasTwoPlaces": F.round("Sum.Exact", 2) == col("Sum.Exact"),
            "OverallValue": overall_mean.over(Window.partitionBy(PIVOT_KEY)),
        }
    ).filter(~_is_overall())
    if not settings.average_overall:
        comparisons = _join_overall_rows(comparisons, observations)

    has_oversized_value = (col("Sum.Excess") != 0) | is_oversized("OverallValue")
    has_two_decimals = col("HasTwoPlaces") & fits_two_decimals("OverallValue")
    diff = when(
        has_two_decimals | has_oversized_value,
        rounded_difference("SumSubgroups", "OverallValue"),
    ).otherwise(
        F.round(col("Sum.Exact") - as_decimal("OverallValue"), 2).cast("double")
    )
    return (
        comparisons.select(
            *PIVOT_KEY,
            _CATEGORY_COLUMN,
            "SumSubgroups",
            "OverallValue",
            diff.alias("Diff")
        )
        .withColumn("AbsDiff", F.abs("Diff"))
        .withColumn("FlagLargeMismatch", col("AbsDiff") > settings.mismatch_tolerance)
    )


def compute_group_gaps(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the highest and lowest group and their gap per question, state, year and category."""
    series_key = ["Question", "LocationAbbr", _CATEGORY_COLUMN]
    keys = ["Question", "LocationAbbr", "YearStart", _CATEGORY_COLUMN]
    means = (
        demographic_rows(observations, settings)
        .filter(all_not_null(*keys, _GROUP_COLUMN))
        .groupBy(*keys, folded(_GROUP_COLUMN).alias("Subgroup"))
        .agg(rounded_mean("DataValue").alias("Mean"))
    )
    extremes = means.groupBy(keys).agg(
        count("*").alias("Groups"),
        min_by("Subgroup", struct(-col("Mean"), "Subgroup")).alias("HighGroup"),
        F.max("Mean").alias("HighValue"),
        min_by("Subgroup", struct("Mean", "Subgroup")).alias("LowGroup"),
        F.min("Mean").alias("LowValue"),
    )
    ratio = when(col("LowValue") > 0, col("HighValue") / col("LowValue"))
    return (
        extremes.filter(col("Groups") >= 2)
        .withColumns(
            {"Gap": rounded_difference("HighValue", "LowValue"), "Ratio": ratio}
        )
        .withColumn("GapBefore", prior_year_value("Gap", series_key))
        .withColumn("GapChange", rounded_difference("Gap", "GapBefore"))
        .drop("Groups", "GapBefore")
    )


def count_significant_differences(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count how often a group's confidence interval is entirely above or below the overall one."""
    low = col("LowConfidenceLimit")
    high = col("HighConfidenceLimit")
    valid_rows = observations.filter(all_not_null(*_COMPARISON_KEY) & (low <= high))
    overall_intervals = (
        _filter_by_categories(valid_rows, OVERALL)
        .groupBy(_COMPARISON_KEY)
        .agg(F.min(low).alias("OverallLow"), F.max(high).alias("OverallHigh"))
    )
    group_rows = demographic_rows(valid_rows, settings).filter(
        all_not_null(_GROUP_COLUMN)
    )
    return (
        lookup(group_rows, overall_intervals, _COMPARISON_KEY)
        .groupBy("Question", _CATEGORY_COLUMN, folded(_GROUP_COLUMN).alias("Subgroup"))
        .agg(
            count("*").alias("ComparedRows"),
            count_if(low > col("OverallHigh")).alias("AboveRows"),
            count_if(high < col("OverallLow")).alias("BelowRows"),
        )
    )


def find_overall_outside_group_range(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find overall values outside the range of group means in a demographic category.

    An overall value is a weighted mean of its groups, so this indicates an incorrect value.
    """
    subgroup = when(~_is_overall(), folded(_GROUP_COLUMN))
    means = (
        _filter_by_categories(observations, OVERALL, *settings.demographic_categories)
        .filter(
            all_not_null(*_COMPARISON_KEY)
            & (_is_overall() | all_not_null(_GROUP_COLUMN))
        )
        .groupBy(*_COMPARISON_KEY, _CATEGORY_COLUMN, subgroup.alias("Subgroup"))
        .agg(rounded_mean("DataValue").alias("Mean"))
    )

    def summarize_category(category: str) -> Column:
        mean = when(col(_CATEGORY_COLUMN) == category, col("Mean"))
        return struct(
            lit(category).alias(_CATEGORY_COLUMN),
            F.max(when(_is_overall(), col("Mean"))).alias("OverallValue"),
            count(mean).alias("SubgroupCount"),
            F.min(mean).alias("LowValue"),
            F.max(mean).alias("HighValue"),
        )

    ranges = array(*map(summarize_category, settings.demographic_categories))
    return (
        means.groupBy(_COMPARISON_KEY)
        .agg(ranges.alias("Ranges"))
        .select(*_COMPARISON_KEY, inline("Ranges"))
        .filter(
            "SubgroupCount >= 2 AND OverallValue NOT BETWEEN LowValue AND HighValue"
        )
    )


def _filter_by_categories(observations: DataFrame, *categories: str) -> DataFrame:
    renamed = observations.withColumnsRenamed(STRATIFICATION_NAMES)
    return renamed.filter(
        all_not_null("DataValue") & col(_CATEGORY_COLUMN).isin(*categories)
    )


def _is_overall() -> Column:
    return col(_CATEGORY_COLUMN) == OVERALL


def _join_overall_rows(sums: DataFrame, observations: DataFrame) -> DataFrame:
    sized_sums = materialize_sized(sums)
    overall = _filter_by_categories(observations, OVERALL).select(
        *PIVOT_KEY, "DataValue"
    )
    matched = lookup(overall, sized_sums, PIVOT_KEY).withColumn(
        "OverallValue", col("DataValue")
    )
    return matched.drop("DataValue").unionByName(
        sized_sums.rows.filter(isnull("OverallValue"))
    )
