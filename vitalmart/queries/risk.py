"""Queries that join physical inactivity (risk) to disease (condition) measurements."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import risk
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables
from vitalmart.sources.scratch import materialize


def risk_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the physical inactivity measurements."""
    return risk.risk_rows(tables.observations(spark, data_dir))


RISK_ROWS_SQL = f"""
SELECT LocationID, LocationAbbr, YearStart,
    Topic AS RiskTopic, Question AS RiskQuestion, DataValue AS RiskValue
FROM observations
WHERE {sql.IS_RISK}
"""


def condition_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the measurements for the conditions under study."""
    return risk.condition_rows(tables.observations(spark, data_dir))


CONDITION_ROWS_SQL = f"""
SELECT LocationID, LocationAbbr, YearStart,
    Topic AS ConditionTopic, Question AS ConditionQuestion, DataValue AS ConditionValue
FROM observations
WHERE {sql.IS_CONDITION}
"""


def fact_risk_condition_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each risk measurement to every condition measurement for the same area and year."""
    observations = tables.observations(spark, data_dir)
    return risk.join_risk_condition_pairs(
        observations, materialize(risk.summarize_join_sides(observations))
    )


FACT_RISK_CONDITION_PAIRS_SQL = f"""
SELECT *, count(*) OVER (PARTITION BY LocationAbbr, RiskTopic, ConditionTopic) AS StatePairCount
FROM ({RISK_ROWS_SQL})
JOIN ({CONDITION_ROWS_SQL}) USING (LocationID, LocationAbbr, YearStart)
QUALIFY StatePairCount >= 30
"""


def risk_condition_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each risk topic with each condition topic without materializing row pairs."""
    return risk.compute_topic_correlations(_side_summary(spark, data_dir))


RISK_CONDITION_CORRELATION_SQL = f"""
SELECT RiskTopic, ConditionTopic, count(*) AS N,
    round({sql.pearson("RiskValue", "ConditionValue")}, 4) AS PearsonCorr
FROM ({FACT_RISK_CONDITION_PAIRS_SQL})
GROUP BY ALL
"""


def state_risk_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and linear fit of each condition against inactivity per state."""
    return risk.compute_state_correlations(_side_summary(spark, data_dir))


STATE_RISK_CORRELATION_SQL = f"""
SELECT LocationAbbr, RiskTopic, ConditionTopic, count(*) AS N,
    {sql.pearson("RiskValue", "ConditionValue")} AS PearsonCorr,
    CASE WHEN min(RiskValue) < max(RiskValue)
        THEN regr_slope(ConditionValue, RiskValue) END AS Slope,
    CASE WHEN min(RiskValue) < max(RiskValue)
        THEN regr_intercept(ConditionValue, RiskValue) END AS Intercept
FROM ({FACT_RISK_CONDITION_PAIRS_SQL})
GROUP BY ALL
"""


def quality_risk_join_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report key and row counts for the inputs and output of the risk-condition join."""
    return risk.build_join_report(materialize(_side_summary(spark, data_dir)))


QUALITY_RISK_JOIN_REPORT_SQL = " UNION ALL ".join(
    f"""
    SELECT unnest(['{prefix}_rows', '{prefix}_keys']) AS Metric,
        unnest([count(*), count(DISTINCT row(LocationID, LocationAbbr, YearStart))]) AS Value
    FROM ({subquery})
    """
    for prefix, subquery in [
        ("risk", RISK_ROWS_SQL),
        ("condition", CONDITION_ROWS_SQL),
        ("joined", FACT_RISK_CONDITION_PAIRS_SQL),
    ]
)


def condition_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each area and year with condition data also has risk data."""
    return risk.compute_key_coverage(_side_summary(spark, data_dir))


CONDITION_KEY_COVERAGE_SQL = f"""
SELECT LocationID, LocationAbbr, YearStart, count(*) AS ConditionRows,
    bool_or(Found IS NOT NULL) AS HasRisk
FROM ({CONDITION_ROWS_SQL})
LEFT JOIN (SELECT DISTINCT LocationID, LocationAbbr, YearStart, 1 AS Found FROM ({RISK_ROWS_SQL}))
    USING (LocationID, LocationAbbr, YearStart)
GROUP BY ALL
"""


def unmatched_condition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the area-year join keys that have condition data but no risk data."""
    return risk.unmatched_condition_keys(_side_summary(spark, data_dir))


UNMATCHED_CONDITION_KEYS_SQL = f"""
SELECT LocationID, LocationAbbr, YearStart, count(*) AS ConditionRows
FROM ({CONDITION_ROWS_SQL})
ANTI JOIN ({RISK_ROWS_SQL}) USING (LocationID, LocationAbbr, YearStart)
GROUP BY ALL
"""


def condition_risk_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add area mean risk to condition rows, falling back to the state, then the national mean."""
    return risk.enrich_conditions_with_risk(tables.observations(spark, data_dir))


CONDITION_RISK_FILLED_SQL = f"""
WITH risks AS ({RISK_ROWS_SQL})
SELECT conditions.*,
    coalesce(AreaMean, StateMean, (SELECT avg(RiskValue) FROM risks)) AS RiskValue,
    CASE
        WHEN AreaMean IS NOT NULL THEN 'area'
        WHEN StateMean IS NOT NULL THEN 'state_year'
        WHEN EXISTS (FROM risks) THEN 'global'
    END AS RiskSource
FROM ({CONDITION_ROWS_SQL}) conditions
LEFT JOIN (
    SELECT LocationID, LocationAbbr, YearStart, avg(RiskValue) AS AreaMean FROM risks GROUP BY ALL
) USING (LocationID, LocationAbbr, YearStart)
LEFT JOIN (
    SELECT LocationAbbr, YearStart, avg(RiskValue) AS StateMean FROM risks GROUP BY ALL
) USING (LocationAbbr, YearStart)
"""


def _side_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.summarize_join_sides(tables.observations(spark, data_dir))
