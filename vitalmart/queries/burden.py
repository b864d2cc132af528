"""Disease burden queries: case counts, geographic inequality and indicator co-occurrence."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import burden
from vitalmart.operators.series import compute_area_values
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables


def case_change_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the yearly change in adult cases per state into growth, ageing and rate effects."""
    return burden.decompose_cases(
        tables.observations(spark, data_dir),
        tables.populations(spark, data_dir),
        tables.places(spark, data_dir),
    )


def _factor_effect_sql(factor: str, control1: str, control2: str) -> str:
    same_year_terms = f"a.{control1} * a.{control2} + b.{control1} * b.{control2}"
    cross_year_terms = f"a.{control1} * b.{control2} + b.{control1} * a.{control2}"
    return f"sum((b.{factor} - a.{factor}) * (({same_year_terms}) / 3 + ({cross_year_terms}) / 6))"


CASE_CHANGE_DECOMPOSITION_SQL = f"""
WITH age_groups AS (
    SELECT *, CAST(sum(Population) OVER area AS DOUBLE) AS Adults, Population / Adults AS Share
    FROM (
        SELECT LocationID, Question, YearStart, trim(Stratification1, ' ') AS AgeGroup,
            avg(DataValue) / 100 AS Rate
        FROM observations
        WHERE StratificationCategory1 = 'Age' AND DataValueUnit = '%' AND DataValue IS NOT NULL
        GROUP BY ALL
    )
    JOIN populations USING (LocationID, YearStart, AgeGroup)
    JOIN places USING (LocationID)
    WHERE AgeGroup IN ('18-44', '45-64', '65+') AND Population > 0
    WINDOW area AS (PARTITION BY LocationID, Question, YearStart)
    QUALIFY count(*) OVER area = 3
)
SELECT b.StateAbbr, b.Question, b.YearStart, count(DISTINCT LocationID) AS AreaCount,
    sum(a.Population * a.Rate) AS PrevCases, sum(b.Population * b.Rate) AS Cases,
    {_factor_effect_sql("Adults", "Share", "Rate")} AS GrowthEffect,
    {_factor_effect_sql("Share", "Adults", "Rate")} AS AgeingEffect,
    {_factor_effect_sql("Rate", "Adults", "Share")} AS RateEffect
FROM age_groups a JOIN age_groups b USING (LocationID, Question, AgeGroup)
WHERE b.YearStart = a.YearStart + 1::BIGINT
GROUP BY ALL
"""


def area_inequality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each indicator's inequality across areas and its between-state variance share."""
    return burden.compute_inequality_metrics(
        compute_area_values(tables.observations(spark, data_dir)),
        tables.places(spark, data_dir),
        tables.populations(spark, data_dir),
    )


AREA_INEQUALITY_SQL = f"""
WITH areas AS (
    SELECT *, sum(Weight) OVER peers AS Whole,
        sum(Weight) OVER (peers ORDER BY AreaValue) AS Reached,
        sum(Weight * AreaValue) OVER peers / Whole AS Mean,
        sum(Weight * AreaValue) OVER state / sum(Weight) OVER state AS StateMean
    FROM ({sql.ROUNDED_AREA_VALUES})
    JOIN (SELECT LocationID, YearStart, sum(Population) AS Weight FROM populations GROUP BY ALL)
        USING (LocationID, YearStart)
    JOIN places USING (LocationID)
    WHERE Weight > 0
    WINDOW peers AS (PARTITION BY Question, YearStart),
        state AS (PARTITION BY Question, YearStart, StateAbbr)
), pairs AS (
    SELECT Question, YearStart,
        sum(a.Weight * b.Weight * abs(a.AreaValue - b.AreaValue)) / sum(a.Weight * b.Weight) AS Gap
    FROM areas a JOIN areas b USING (Question, YearStart)
    GROUP BY ALL
)
SELECT Question, YearStart, count(*) AS AreaCount,
    min(AreaValue) FILTER (10 * Reached >= Whole) AS P10,
    min(AreaValue) FILTER (10 * Reached >= 9 * Whole) AS P90,
    if(min(Mean) > 0, min(Gap) / 2 / min(Mean), NULL) AS Gini,
    if(
        min(AreaValue) < max(AreaValue),
        sum(Weight * (StateMean - Mean) ** 2) / sum(Weight * (AreaValue - Mean) ** 2),
        NULL
    ) AS BetweenStateShare
FROM areas JOIN pairs USING (Question, YearStart)
GROUP BY ALL
"""


def indicator_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of indicators in the worst quartile for the same area and year."""
    area_values_df = compute_area_values(tables.observations(spark, data_dir))
    return burden.find_frequent_itemsets(
        area_values_df, tables.indicators(spark, data_dir)
    )


INDICATOR_COOCCURRENCE_SQL = f"""
WITH RECURSIVE judged AS (
    SELECT Question, dense_rank() OVER (ORDER BY LocationID, YearStart) AS AreaYear,
        4 * (rank() OVER (peers ORDER BY if(HigherIsWorse, AreaValue, -AreaValue)) - 1)
            >= 3 * count(*) OVER peers AS IsBad
    FROM ({sql.ROUNDED_AREA_VALUES}) JOIN indicators USING (Question)
    WINDOW peers AS (PARTITION BY Question, YearStart)
), singles AS (
    SELECT Question, list(AreaYear) AS Bad, (SELECT max(AreaYear) FROM judged) AS Whole
    FROM judged
    WHERE IsBad
    GROUP BY Question
), combinations AS (
    SELECT [Question] AS Members, Bad AS Shared, Whole, len(Bad) / Whole AS Expected FROM singles
    UNION ALL
    SELECT list_append(Members, Question), list_intersect(Shared, Bad) AS Kept, s.Whole,
        Expected * len(Bad) / s.Whole
    FROM combinations JOIN singles s ON Question > Members[-1]
    WHERE len(Kept) >= 10 AND 100 * len(Kept) >= s.Whole
)
SELECT array_to_string(Members, ' | ') AS Questions, CAST(len(Members) AS INTEGER) AS SetSize,
    len(Shared) AS AreaYears, AreaYears / Whole AS Support, Support / Expected AS Lift
FROM combinations
WHERE SetSize > 1
"""
