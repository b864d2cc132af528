"""Health disparities between demographic groups."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import disparities
from vitalmart.queries import sql_parts as sql
from vitalmart.settings import Settings
from vitalmart.sources import tables
from vitalmart.sources.scratch import materialize


def _standard_spelling_sql(column: str) -> str:
    words = f"string_split(lower(trim({column}, ' ')), ' ')"
    return (
        f"array_to_string(list_transform({words}, lambda w: upper(w[1]) || w[2:]), ' ')"
    )


def _group_mean_sql(category: str, subgroup: str) -> str:
    predicate = (
        f"StratificationCategory1 = '{category}' AND {_SUBGROUP_SQL} = '{subgroup}'"
    )
    return sql.rounded_mean(f"CASE WHEN {predicate} THEN DataValue END")


def _consistency_report_sql(overall_sql: str) -> str:
    return f"""
    SELECT Topic, LocationAbbr, YearStart, StratificationCategory,
        CAST(CAST(Total AS VARCHAR) AS DOUBLE) AS SumSubgroups, OverallValue,
        CAST(round(Total - {sql.to_decimal("OverallValue")}, 2) AS DOUBLE) AS Diff,
        abs(Diff) AS AbsDiff, AbsDiff > 15 AS FlagLargeMismatch
    FROM (
        SELECT Topic, LocationAbbr, YearStart, StratificationCategory1 AS StratificationCategory,
            sum({sql.to_decimal("DataValue")}) AS Total
        FROM observations
        WHERE {sql.IS_DEMOGRAPHIC}
        GROUP BY ALL
    )
    LEFT JOIN ({overall_sql}) USING (Topic, LocationAbbr, YearStart)
    """


_SUBGROUP_SQL = "lower(trim(Stratification1, ' '))"
_OVERALL_ROWS_SQL = (
    "observations WHERE StratificationCategory1 = 'Overall' AND DataValue IS NOT NULL"
)


def demographic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with non-null values stratified by ethnicity, age or gender."""
    return disparities.demographic_rows(tables.observations(spark, data_dir))


DEMOGRAPHIC_ROWS_SQL = f"""
SELECT * RENAME (
    StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
)
FROM observations
WHERE {sql.IS_DEMOGRAPHIC}
"""


def dim_demographic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct ethnicity, age and gender groups with normalized labels."""
    return disparities.dim_demographic(demographic_rows(spark, data_dir))


DIM_DEMOGRAPHIC_SQL = f"""
SELECT DISTINCT {_standard_spelling_sql("StratificationCategory1")} AS StratificationCategory,
    {_standard_spelling_sql("Stratification1")} AS Stratification
FROM observations
WHERE {sql.IS_DEMOGRAPHIC}
"""


def fact_disparities_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot to one column per demographic group in the data, without publishing the result."""
    totals_df = disparities.compute_group_totals(tables.observations(spark, data_dir))
    return disparities.pivot_groups(materialize(totals_df))


PIVOT_CELLS_SQL = f"""
SELECT Topic, LocationAbbr, YearStart, ColumnName, {sql.rounded_mean()} AS AvgValue
FROM (
    SELECT *, concat_ws(
        '_',
        {_standard_spelling_sql("StratificationCategory1")},
        {_standard_spelling_sql("Stratification1")}
    ) AS ColumnName
    FROM observations
    WHERE {sql.IS_DEMOGRAPHIC}
)
GROUP BY ALL
"""

FACT_DISPARITIES_PIVOT_SQL = (
    f"PIVOT ({PIVOT_CELLS_SQL}) ON ColumnName USING max(AvgValue)"
)


def disparities_pivot_pinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot gender and age groups into a wide table with a fixed schema."""
    return disparities.pivot_pinned(tables.observations(spark, data_dir))


DISPARITIES_PIVOT_PINNED_SQL = f"""
SELECT Topic, LocationAbbr, YearStart,
    {_group_mean_sql("Gender", "female")} AS Gender_Female,
    {_group_mean_sql("Gender", "male")} AS Gender_Male,
    {_group_mean_sql("Age", "18-44")} AS Age_18_44,
    {_group_mean_sql("Age", "45-64")} AS Age_45_64,
    {_group_mean_sql("Age", "65+")} AS Age_65_Plus,
    count(*) - count(*) FILTER (
        StratificationCategory1 = 'Gender' AND {_SUBGROUP_SQL} IN ('female', 'male')
        OR StratificationCategory1 = 'Age' AND {_SUBGROUP_SQL} IN ('18-44', '45-64', '65+')
    ) AS UnlistedRows
FROM observations
WHERE {sql.IS_DEMOGRAPHIC}
GROUP BY ALL
"""


def quality_disparities_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subgroup sums with each overall value and flag large mismatches."""
    return _build_consistency_report(spark, data_dir, Settings())


QUALITY_DISPARITIES_REPORT_SQL = _consistency_report_sql(
    f"SELECT Topic, LocationAbbr, YearStart, DataValue AS OverallValue FROM {_OVERALL_ROWS_SQL}"
)


def disparities_consistency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare subgroup sums with the mean overall value, returning one row per sum."""
    return _build_consistency_report(spark, data_dir, Settings(average_overall=True))


DISPARITIES_CONSISTENCY_SUMMARY_SQL = _consistency_report_sql(f"""
    SELECT Topic, LocationAbbr, YearStart, {sql.rounded_mean()} AS OverallValue
    FROM {_OVERALL_ROWS_SQL}
    GROUP BY ALL
    """)


def disparity_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the highest-to-lowest subgroup gap and its YoY change per indicator and state."""
    return disparities.compute_group_gaps(tables.observations(spark, data_dir))


DISPARITY_GAPS_SQL = f"""
WITH means AS (
    SELECT Question, LocationAbbr, YearStart, StratificationCategory1 AS StratificationCategory,
        {_SUBGROUP_SQL} AS Subgroup, {sql.rounded_mean()} AS Mean
    FROM observations
    WHERE {sql.IS_DEMOGRAPHIC} AND Question IS NOT NULL AND LocationAbbr IS NOT NULL
        AND YearStart IS NOT NULL AND Stratification1 IS NOT NULL
    GROUP BY ALL
), gaps AS (
    SELECT Question, LocationAbbr, YearStart, StratificationCategory,
        first(Subgroup ORDER BY Mean DESC, Subgroup) AS HighGroup, max(Mean) AS HighValue,
        first(Subgroup ORDER BY Mean, Subgroup) AS LowGroup, min(Mean) AS LowValue,
        {sql.decimal_difference("max(Mean)", "min(Mean)")} AS Gap,
        CASE WHEN min(Mean) > 0 THEN max(Mean) / min(Mean) END AS Ratio
    FROM means
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT now.*, {sql.decimal_difference("now.Gap", "earlier.Gap")} AS GapChange
FROM gaps now
LEFT JOIN (SELECT * REPLACE (YearStart + 1::BIGINT AS YearStart) FROM gaps) earlier
    USING (Question, LocationAbbr, YearStart, StratificationCategory)
"""


def subgroup_significance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count subgroup confidence intervals entirely above or below the area's overall interval."""
    return disparities.count_significant_differences(
        tables.observations(spark, data_dir)
    )


SUBGROUP_SIGNIFICANCE_SQL = f"""
SELECT Question, StratificationCategory1 AS StratificationCategory, {_SUBGROUP_SQL} AS Subgroup,
    count(*) AS ComparedRows,
    count(*) FILTER (LowConfidenceLimit > OverallHigh) AS AboveRows,
    count(*) FILTER (HighConfidenceLimit < OverallLow) AS BelowRows
FROM observations
JOIN (
    SELECT LocationID, YearStart, DataSource, Question,
        min(LowConfidenceLimit) AS OverallLow, max(HighConfidenceLimit) AS OverallHigh
    FROM {_OVERALL_ROWS_SQL} AND LowConfidenceLimit <= HighConfidenceLimit
    GROUP BY ALL
) USING (LocationID, YearStart, DataSource, Question)
WHERE {sql.IS_DEMOGRAPHIC} AND Stratification1 IS NOT NULL
    AND LowConfidenceLimit <= HighConfidenceLimit
GROUP BY ALL
"""


def subgroup_range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overall values that fall outside the range of their subgroup means."""
    return disparities.find_overall_outside_group_range(
        tables.observations(spark, data_dir)
    )


SUBGROUP_RANGE_CHECK_SQL = f"""
SELECT LocationID, YearStart, DataSource, Question, StratificationCategory, OverallValue,
    count(*) AS SubgroupCount, min(Mean) AS LowValue, max(Mean) AS HighValue
FROM (
    SELECT LocationID, YearStart, DataSource, Question,
        StratificationCategory1 AS StratificationCategory, {_SUBGROUP_SQL} AS Subgroup,
        {sql.rounded_mean()} AS Mean
    FROM observations
    WHERE {sql.IS_DEMOGRAPHIC} AND Stratification1 IS NOT NULL
    GROUP BY ALL
)
JOIN (
    SELECT LocationID, YearStart, DataSource, Question, {sql.rounded_mean()} AS OverallValue
    FROM {_OVERALL_ROWS_SQL}
    GROUP BY ALL
) USING (LocationID, YearStart, DataSource, Question)
GROUP BY ALL
HAVING SubgroupCount >= 2 AND (OverallValue < LowValue OR OverallValue > HighValue)
"""


def _build_consistency_report(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    observations_df = tables.observations(spark, data_dir)
    totals_df = disparities.compute_group_totals(observations_df, settings)
    return disparities.build_consistency_report(observations_df, totals_df, settings)
