"""Yearly time series queries for each indicator and area."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import series
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables


def location_calendar_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change from the previous calendar year and a three-year moving average."""
    return series.compute_yoy_changes(
        series.compute_area_values(tables.observations(spark, data_dir))
    )


LOCATION_CALENDAR_CHANGES_SQL = f"""
WITH area AS ({sql.ROUNDED_AREA_VALUES}), linked AS (
    SELECT LocationID, Question, now.YearStart, now.AreaValue,
        max(past.AreaValue) FILTER (past.YearStart = now.YearStart - 1) AS PrevYearValue,
        avg(past.AreaValue) AS MovingAvg, CAST(count(*) AS INTEGER) AS WindowYears
    FROM area now
    JOIN area past USING (LocationID, Question)
    WHERE past.YearStart BETWEEN now.YearStart - 2 AND now.YearStart
    GROUP BY ALL
)
SELECT LocationID, Question, YearStart, AreaValue, PrevYearValue,
    {sql.decimal_difference("AreaValue", "PrevYearValue")} AS YoY_Change,
    {sql.percent_change("AreaValue", "PrevYearValue")} AS YoY_ChangePercent,
    MovingAvg, WindowYears
FROM linked
"""


def location_trend_slopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to each series and return its slope and R-squared."""
    return series.fit_trend_slopes(
        series.compute_area_values(tables.observations(spark, data_dir))
    )


LOCATION_TREND_SLOPES_SQL = f"""
SELECT LocationID, Question, CAST(count(*) AS INTEGER) AS YearCount,
    min(YearStart) AS FirstYear, max(YearStart) AS LastYear,
    regr_slope(AreaValue, YearStart) AS Slope,
    pow({sql.pearson("YearStart", "AreaValue")}, 2) AS RSquared
FROM ({sql.ROUNDED_AREA_VALUES})
GROUP BY ALL
HAVING count(*) >= 3
"""


def worsening_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas where an indicator worsened for at least three consecutive years."""
    area_values_df = series.compute_area_values(tables.observations(spark, data_dir))
    return series.find_worsening_streaks(
        area_values_df, tables.indicators(spark, data_dir)
    )


WORSENING_STREAKS_SQL = f"""
WITH area AS ({sql.ROUNDED_AREA_VALUES}), worse AS (
    SELECT LocationID, Question, now.YearStart, now.AreaValue, past.AreaValue AS Before,
        now.YearStart
            - row_number() OVER (PARTITION BY LocationID, Question ORDER BY now.YearStart) AS Run
    FROM area now
    JOIN area past USING (LocationID, Question)
    JOIN indicators USING (Question)
    WHERE past.YearStart = now.YearStart - 1
        AND if(HigherIsWorse, now.AreaValue > past.AreaValue, now.AreaValue < past.AreaValue)
)
SELECT LocationID, Question, min(YearStart) - 1 AS FromYear, max(YearStart) AS ToYear,
    arg_min(Before, YearStart) AS FromValue, arg_max(AreaValue, YearStart) AS ToValue,
    CAST(count(*) AS INTEGER) AS StreakYears
FROM worse
GROUP BY LocationID, Question, Run
HAVING count(*) >= 3
"""


def series_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to three years in each series by linear interpolation."""
    return series.interpolate_gaps(
        series.compute_area_values(tables.observations(spark, data_dir), rounded=False)
    )


SERIES_GAP_FILL_SQL = f"""
WITH area AS ({sql.AREA_VALUES}), steps AS (
    SELECT *, lead(YearStart) OVER by_year AS NextYear, lead(AreaValue) OVER by_year AS NextValue
    FROM area
    WINDOW by_year AS (PARTITION BY LocationID, Question ORDER BY YearStart)
), missing AS (
    SELECT *, CAST(unnest(range(YearStart + 1, NextYear)) AS INTEGER) AS Gap
    FROM steps
    WHERE NextYear - YearStart <= 4
)
SELECT *, false AS IsFilled FROM area
UNION ALL
SELECT LocationID, Question, Gap,
    (AreaValue * (NextYear - Gap) + NextValue * (Gap - YearStart)) / (NextYear - YearStart), true
FROM missing
"""


def trend_turning_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year of each series' strongest change point, with the slopes before and after."""
    return series.find_turning_points(
        series.compute_area_values(tables.observations(spark, data_dir))
    )
