"""Correlations between physical inactivity, health conditions and other indicators across areas."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import associations
from vitalmart.operators.series import compute_area_values
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables

TOPIC_MEANS_SQL = f"""
WITH percentages AS (
    FROM observations
    WHERE StratificationCategory1 = 'Overall' AND DataValueUnit = '%'
        AND LocationID IS NOT NULL AND YearStart IS NOT NULL AND DataValue IS NOT NULL
), risks AS (
    SELECT LocationID, YearStart, {sql.rounded_mean()} AS Risk
    FROM percentages
    WHERE {sql.IS_RISK}
    GROUP BY ALL
), conditions AS (
    SELECT LocationID, YearStart, Topic AS ConditionTopic, {sql.rounded_mean()} AS Level
    FROM percentages
    WHERE {sql.IS_CONDITION}
    GROUP BY ALL
)
"""


def lagged_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate area-level inactivity with condition prevalence at lags of zero to three years."""
    return associations.compute_lagged_correlations(_load_topic_means(spark, data_dir))


LAGGED_RISK_CORRELATION_SQL = f"""
{TOPIC_MEANS_SQL}, pairs AS (
    SELECT ConditionTopic, conditions.YearStart - risks.YearStart AS LagYears, Risk, Level
    FROM conditions
    JOIN risks USING (LocationID)
    WHERE LagYears BETWEEN 0 AND 3
), ranked AS (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS RiskRank,
        (rank() OVER by_level + count(*) OVER by_level) / 2 AS LevelRank
    FROM pairs
    WINDOW by_risk AS (PARTITION BY ConditionTopic, LagYears ORDER BY Risk),
        by_level AS (PARTITION BY ConditionTopic, LagYears ORDER BY Level)
)
SELECT ConditionTopic, LagYears, count(*) AS N, {sql.pearson("Risk", "Level")} AS PearsonCorr,
    {sql.pearson("RiskRank", "LevelRank")} AS SpearmanCorr
FROM ranked
GROUP BY ALL
"""


def risk_quintile_gradient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean condition prevalence by year and area inactivity quintile."""
    return associations.compute_quintile_gradient(_load_topic_means(spark, data_dir))


RISK_QUINTILE_GRADIENT_SQL = f"""
{TOPIC_MEANS_SQL}, fifths AS (
    SELECT *, 1 + (5 * (rank() OVER (PARTITION BY YearStart ORDER BY Risk) - 1))
        // count(*) OVER (PARTITION BY YearStart) AS Fifth
    FROM risks
)
SELECT ConditionTopic, YearStart, CAST(Fifth AS INTEGER) AS Quintile, count(*) AS AreaCount,
    avg(Risk) AS AvgRisk, avg(Level) AS AvgCondition
FROM fifths
JOIN conditions USING (LocationID, YearStart)
GROUP BY ALL
"""


def indicator_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise indicator correlations to find risk factors beyond the predefined ones."""
    return associations.compute_correlation_matrix(
        compute_area_values(tables.observations(spark, data_dir))
    )


INDICATOR_CORRELATION_MATRIX_SQL = f"""
WITH area AS ({sql.ROUNDED_AREA_VALUES})
SELECT a.Question AS QuestionA, b.Question AS QuestionB, count(*) AS N,
    {sql.pearson("a.AreaValue", "b.AreaValue")} AS PearsonCorr
FROM area a
JOIN area b USING (LocationID, YearStart)
WHERE a.Question < b.Question
GROUP BY ALL
HAVING count(*) >= 30
"""


def correlation_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bootstrap each correlation's 95% CI, accounting for repeated measures of the same areas."""
    return associations.bootstrap_correlations(_load_topic_means(spark, data_dir))


def _load_topic_means(spark: SparkSession, data_dir: str) -> DataFrame:
    return associations.compute_topic_means(tables.observations(spark, data_dir))
