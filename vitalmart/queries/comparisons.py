"""Rankings and adjusted rates for comparing states and areas."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import comparisons
from vitalmart.operators.series import compute_area_values
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables


def state_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states per indicator and year, with the gap to the national mean and YoY rank change."""
    return comparisons.state_rankings(tables.observations(spark, data_dir))


STATE_RANKINGS_SQL = f"""
WITH used AS (
    FROM observations
    WHERE StratificationCategory1 = 'Overall' AND LocationAbbr IS NOT NULL AND DataValue IS NOT NULL
), ranked AS (
    SELECT *, {sql.decimal_difference("StateAvg", "NationalAvg")} AS Gap,
        CAST(rank() OVER (PARTITION BY Question, YearStart ORDER BY StateAvg DESC) AS INTEGER)
            AS StateRank
    FROM (
        SELECT Question, YearStart, LocationAbbr, {sql.rounded_mean()} AS StateAvg
        FROM used
        GROUP BY ALL
    )
    JOIN (SELECT Question, YearStart, {sql.rounded_mean()} AS NationalAvg FROM used GROUP BY ALL)
        USING (Question, YearStart)
)
SELECT now.*, earlier.StateRank - now.StateRank AS RankChange
FROM ranked now
LEFT JOIN (SELECT * REPLACE (YearStart + 1::BIGINT AS YearStart) FROM ranked) earlier
    USING (Question, YearStart, LocationAbbr)
"""


def population_weighted_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up area values into population-weighted state, regional and national means."""
    return comparisons.compute_population_weighted_means(
        compute_area_values(tables.observations(spark, data_dir), rounded=False),
        tables.places(spark, data_dir),
        tables.populations(spark, data_dir),
    )


POPULATION_WEIGHTED_RATES_SQL = f"""
SELECT CASE grouping(RegionName, StateAbbr) WHEN 0 THEN 'state' WHEN 1 THEN 'region'
        ELSE 'nation' END AS Grain,
    RegionName, StateAbbr, Question, YearStart,
    sum(AreaValue * Weight) / sum(Weight) AS WeightedValue, avg(AreaValue) AS PlainValue,
    count(*) AS AreaCount, CAST(sum(Weight) AS BIGINT) AS CoveredPopulation
FROM ({sql.AREA_VALUES})
JOIN (SELECT LocationID, YearStart, sum(Population) AS Weight FROM populations GROUP BY ALL)
    USING (LocationID, YearStart)
JOIN places USING (LocationID)
WHERE Weight > 0
GROUP BY Question, YearStart, ROLLUP (RegionName, StateAbbr)
"""


def age_standardized_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Age-standardize each area's rates to the 2020 national population."""
    return comparisons.compute_age_standardized_rates(
        tables.observations(spark, data_dir), tables.populations(spark, data_dir)
    )


AGE_STANDARDIZED_RATES_SQL = """
SELECT LocationID, Question, YearStart,
    sum(Mean * Weight) / nullif(sum(Weight), 0) AS StandardizedValue
FROM (
    SELECT LocationID, Question, YearStart, trim(Stratification1, ' ') AS Age,
        avg(DataValue) AS Mean
    FROM observations
    WHERE StratificationCategory1 = 'Age' AND Age IN ('18-44', '45-64', '65+')
        AND LocationID IS NOT NULL AND Question IS NOT NULL AND YearStart IS NOT NULL
        AND DataValue IS NOT NULL
    GROUP BY ALL
)
LEFT JOIN (
    SELECT trim(AgeGroup, ' ') AS Age, sum(Population) AS Weight
    FROM populations
    WHERE YearStart = 2020
    GROUP BY ALL
) USING (Age)
GROUP BY ALL
HAVING count(*) = 3
"""


def burden_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a burden index per area and year, using z-scores because indicator units differ."""
    area_values_df = compute_area_values(tables.observations(spark, data_dir))
    return comparisons.burden_index(area_values_df, tables.indicators(spark, data_dir))


BURDEN_INDEX_SQL = f"""
SELECT LocationID, YearStart, count(*) AS ScoreCount, avg(Score) AS BurdenIndex,
    max(Score) AS WorstScore
FROM (
    SELECT *, if(HigherIsWorse, 1, -1) * (AreaValue - avg(AreaValue) OVER peers)
        / stddev_pop(AreaValue) OVER peers AS Score
    FROM ({sql.ROUNDED_AREA_VALUES})
    JOIN indicators USING (Question)
    WINDOW peers AS (PARTITION BY Question, YearStart)
    QUALIFY min(AreaValue) OVER peers < max(AreaValue) OVER peers
)
GROUP BY ALL
HAVING count(*) >= 5
"""


def small_area_shrinkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shrink noisy small-area estimates toward the state mean (empirical Bayes)."""
    return comparisons.shrink_to_state_mean(tables.observations(spark, data_dir))


SMALL_AREA_SHRINKAGE_SQL = """
WITH areas AS (
    SELECT Question, YearStart, LocationAbbr, LocationID, avg(DataValue) AS RawValue,
        avg(pow((HighConfidenceLimit - LowConfidenceLimit) / 3.92, 2)) AS Noise
    FROM observations
    WHERE StratificationCategory1 = 'Overall' AND HighConfidenceLimit > LowConfidenceLimit
        AND Question IS NOT NULL AND YearStart IS NOT NULL AND LocationAbbr IS NOT NULL
        AND LocationID IS NOT NULL AND DataValue IS NOT NULL
    GROUP BY ALL
), judged AS (
    SELECT *, avg(RawValue) OVER state AS StateMean,
        greatest(coalesce(var_samp(RawValue) OVER state - avg(Noise) OVER state, 0), 0) AS Signal
    FROM areas
    WINDOW state AS (PARTITION BY Question, YearStart, LocationAbbr)
)
SELECT * EXCLUDE (Noise, Signal), Signal / (Signal + Noise) AS Reliability,
    StateMean + Reliability * (RawValue - StateMean) AS SmoothedValue
FROM judged
"""
