"""Yearly state and national trends, and data completeness by year."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import trends
from vitalmart.queries import sql_parts as sql
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.sources import tables
from vitalmart.sources.scratch import materialize

_DISTINCT_STATE_COUNT = "(SELECT count(DISTINCT LocationAbbr) FROM observations)"


def fact_national_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic's yearly national mean and its change since the last reported year."""
    return trends.compute_national_trends(_period_totals(spark, data_dir))


_NATIONAL_TRENDS_TEMPLATE = f"""
WITH years AS (
    SELECT YearStart, {{series}}, {sql.rounded_mean()} AS NationalAvgPrevalence,
        count(DataValue) AS TotalRecords
    FROM observations
    GROUP BY ALL
), linked AS (
    SELECT *, lag(NationalAvgPrevalence) OVER (
        PARTITION BY {{series}} ORDER BY YearStart NULLS FIRST
    ) AS PrevYearPrevalence
    FROM years
)
SELECT *,
    {sql.decimal_difference("NationalAvgPrevalence", "PrevYearPrevalence")} AS YoY_Change,
    {sql.percent_change("NationalAvgPrevalence", "PrevYearPrevalence")} AS YoY_ChangePercent
FROM linked
"""

FACT_NATIONAL_TRENDS_SQL = _NATIONAL_TRENDS_TEMPLATE.format(series="Topic")


def national_trends_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute national trends by topic and unit, so percentages, rates and days are not mixed."""
    group_columns = ["DataValueUnit"]
    totals = trends.compute_state_totals(
        tables.observations(spark, data_dir), group_columns
    )
    return trends.compute_national_trends(
        trends.compute_period_totals(totals, group_columns), by=group_columns
    )


NATIONAL_TRENDS_BY_UNIT_SQL = _NATIONAL_TRENDS_TEMPLATE.format(
    series="Topic, DataValueUnit"
)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each year and topic a quality status from its value and reporting state counts."""
    return trends.grade_period_quality(_period_totals(spark, data_dir))


DATA_QUALITY_REPORT_SQL = f"""
SELECT YearStart, Topic, count(DataValue) AS TotalRecords,
    count(DISTINCT LocationAbbr) AS StateCount,
    CASE
        WHEN TotalRecords < 1000 THEN 'LOW_RECORDS'
        WHEN StateCount < {_DISTINCT_STATE_COUNT} THEN 'MISSING_STATES'
        ELSE 'VALID'
    END AS QualityStatus
FROM observations
GROUP BY YearStart, Topic
"""


def incomplete_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years and topics for which at least one state has no rows."""
    return trends.incomplete_periods(_period_totals(spark, data_dir))


INCOMPLETE_PERIODS_SQL = f"""
SELECT YearStart, Topic, StateCount, {_DISTINCT_STATE_COUNT} AS ExpectedStateCount,
    'INCOMPLETE' AS DataStatus
FROM ({DATA_QUALITY_REPORT_SQL})
WHERE StateCount < {_DISTINCT_STATE_COUNT}
"""


def fact_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state trends with year-over-year change and quality status, without publishing."""
    return _state_trends(spark, data_dir, DEFAULTS)


STATE_AVERAGES_SQL = f"""
SELECT YearStart, Topic, LocationAbbr, {sql.rounded_mean()} AS YearlyAvgPrevalence,
    count(DataValue) AS RecordCount
FROM observations
GROUP BY ALL
"""

FACT_STATE_TRENDS_SQL = f"""
SELECT linked.*,
    {sql.decimal_difference("YearlyAvgPrevalence", "PrevYearPrevalence")} AS YoY_Change,
    {sql.percent_change("YearlyAvgPrevalence", "PrevYearPrevalence")} AS YoY_ChangePercent,
    QualityStatus
FROM (
    SELECT *, lag(YearlyAvgPrevalence) OVER (
        PARTITION BY Topic, LocationAbbr ORDER BY YearStart NULLS FIRST
    ) AS PrevYearPrevalence
    FROM ({STATE_AVERAGES_SQL})
) linked
LEFT JOIN ({DATA_QUALITY_REPORT_SQL}) USING (YearStart, Topic)
"""


def state_calendar_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute state trends with changes only between consecutive calendar years."""
    return _state_trends(spark, data_dir, Settings(strict_calendar=True))


STATE_CALENDAR_TRENDS_SQL = f"""
SELECT * EXCLUDE (Adjacent) REPLACE (
    CASE WHEN Adjacent THEN PrevYearPrevalence END AS PrevYearPrevalence,
    CASE WHEN Adjacent THEN YoY_Change END AS YoY_Change,
    CASE WHEN Adjacent THEN YoY_ChangePercent END AS YoY_ChangePercent
)
FROM (
    SELECT *, YearStart = 1 + lag(YearStart) OVER (
        PARTITION BY Topic, LocationAbbr ORDER BY YearStart NULLS FIRST
    ) AS Adjacent
    FROM ({FACT_STATE_TRENDS_SQL})
)
"""


def _period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trends.compute_period_totals(
        trends.compute_state_totals(tables.observations(spark, data_dir))
    )


def _state_trends(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    totals = materialize(
        trends.compute_state_totals(tables.observations(spark, data_dir))
    )
    return trends.state_trends(totals, trends.compute_period_totals(totals), settings)
