"""Yearly state and national trends, and completeness checks for each year.

All outputs derive from ``compute_state_totals``, whose result size depends on the number of years,
topics and states rather than the number of observations. Window functions run on that aggregate.

A topic's mean covers all its questions and units. For a finer grain, pass additional grouping
columns, such as ``DataValueUnit``, in ``by``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lag, lit, when
from pyspark.sql.window import Window

from vitalmart.functions.exact import (
    sum_totals,
    rounded_difference,
    exact_sum,
    percent_change,
    rounded_quotient,
)
from vitalmart.settings import DEFAULTS, Settings

PERIOD = ["YearStart", "Topic"]
STATE_PERIOD_KEY = [*PERIOD, "LocationAbbr"]
STATE_SERIES_KEY = ["Topic", "LocationAbbr"]


def compute_state_totals(observations: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the exact sum, non-null value count and row count per year, topic and state."""
    return observations.groupBy(*STATE_PERIOD_KEY, *by).agg(
        exact_sum("DataValue").alias("Total"),
        count("DataValue").alias("RecordCount"),
        count("*").alias("RowCount"),
    )


def compute_period_totals(state_totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Roll up state totals by year and topic, with actual and expected state counts."""
    expected_state_count = state_totals.select(count_distinct("LocationAbbr")).scalar()
    return (
        state_totals.groupBy(*PERIOD, *by)
        .agg(
            sum_totals("Total").alias("Total"),
            F.sum("RecordCount").alias("TotalRecords"),
            count("LocationAbbr").alias("StateCount"),
        )
        .withColumn("ExpectedStateCount", expected_state_count)
    )


def compute_state_averages(
    state_totals: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the mean and non-null value count per year, topic and state."""
    mean = rounded_quotient("Total", "RecordCount").alias("YearlyAvgPrevalence")
    return state_totals.select(*STATE_PERIOD_KEY, *by, mean, "RecordCount")


def prior_year_value(
    value_col: str, series_key: Sequence[str], year_col: str = "YearStart"
) -> Column:
    """Return the previous calendar year's value, or null if the series is missing that year."""
    year_window = Window.partitionBy(*series_key).orderBy(year_col)
    is_consecutive = lag(year_col).over(year_window) + 1 == col(year_col)
    return when(is_consecutive, lag(value_col).over(year_window))


def with_yearly_change(
    df: DataFrame,
    series_key: Sequence[str],
    value_col: str,
    year_col: str = "YearStart",
    previous_name: str = "PrevYearPrevalence",
    strict_calendar: bool = False,
) -> DataFrame:
    """Add the previous value, ``YoY_Change`` and ``YoY_ChangePercent`` to yearly series.

    ``df`` must have one row per series and year, with ``value_col`` rounded to two decimals. The
    previous value comes from the last reported year, or only from the previous calendar year if
    ``strict_calendar`` is set.
    """
    if strict_calendar:
        previous_value = prior_year_value(value_col, series_key, year_col)
    else:
        previous_value = lag(value_col).over(
            Window.partitionBy(*series_key).orderBy(year_col)
        )
    return df.withColumn(previous_name, previous_value).withColumns(
        {
            "YoY_Change": rounded_difference(value_col, previous_name),
            "YoY_ChangePercent": percent_change(value_col, previous_name),
        }
    )


def state_trends(
    state_totals: DataFrame,
    period_totals: DataFrame,
    settings: Settings = DEFAULTS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute yearly means per state and topic, with YoY change and period quality status."""
    changes = with_yearly_change(
        compute_state_averages(state_totals, by),
        [*STATE_SERIES_KEY, *by],
        "YearlyAvgPrevalence",
        strict_calendar=settings.strict_calendar,
    )
    status = grade_period_quality(period_totals, settings).select(
        *PERIOD, *by, "QualityStatus"
    )
    return changes.join(status, [*PERIOD, *by], "left")


def compute_national_trends(
    period_totals: DataFrame, settings: Settings = DEFAULTS, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each topic's yearly mean over all values nationwide, with YoY change."""
    mean_col = "NationalAvgPrevalence"
    averages = period_totals.select(
        *PERIOD,
        *by,
        rounded_quotient("Total", "TotalRecords").alias(mean_col),
        "TotalRecords"
    )
    return with_yearly_change(
        averages, ["Topic", *by], mean_col, strict_calendar=settings.strict_calendar
    )


def grade_period_quality(
    period_totals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a quality status per year and topic. ``LOW_RECORDS`` overrides ``MISSING_STATES``."""
    status = (
        when(col("TotalRecords") < settings.min_period_records, "LOW_RECORDS")
        .when(_has_missing_states(), "MISSING_STATES")
        .otherwise("VALID")
    )
    return period_totals.withColumn("QualityStatus", status).drop(
        "Total", "ExpectedStateCount"
    )


def incomplete_periods(period_totals: DataFrame) -> DataFrame:
    """Return the year and topic pairs missing a state that appears elsewhere in the data."""
    incomplete = period_totals.filter(_has_missing_states()).drop(
        "Total", "TotalRecords"
    )
    return incomplete.withColumn("DataStatus", lit("INCOMPLETE"))


def _has_missing_states() -> Column:
    return col("StateCount") < col("ExpectedStateCount")
