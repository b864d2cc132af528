"""Star schema tables and area-level aggregates."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import locations, star
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables


def fact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the core fact table from observations with non-null values."""
    return star.fact_observations(tables.observations(spark, data_dir))


FACT_OBSERVATIONS_SQL = """
SELECT YearStart AS Year, LocationID, Topic, Question, DataValue AS Prevalence,
    StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
FROM observations
WHERE DataValue IS NOT NULL
"""


def dim_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate locations by ID, keeping the record with the most complete name and state."""
    return star.dim_location(tables.observations(spark, data_dir))


DIM_LOCATION_SQL = """
SELECT CAST(o.LocationID AS VARCHAR) AS LocationID,
    coalesce(o.LocationDesc, CAST(o.LocationID AS VARCHAR)) AS LocationDesc,
    o.LocationAbbr AS StateAbbr
FROM observations o
WHERE o.LocationID IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY o.LocationID
    ORDER BY o.LocationDesc IS NULL, o.LocationAbbr IS NULL, length(o.LocationDesc) DESC,
        o.LocationDesc, o.LocationAbbr
)
"""


def dim_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct topic and question pairs."""
    return star.dim_topic(tables.observations(spark, data_dir))


DIM_TOPIC_SQL = "SELECT DISTINCT Topic, Question FROM observations"


def dim_stratification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct stratifications without normalizing their source labels."""
    return star.dim_stratification(tables.observations(spark, data_dir))


DIM_STRATIFICATION_SQL = """
SELECT DISTINCT StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification
FROM observations
"""


def dim_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct reporting years with their start dates."""
    return star.dim_year(tables.observations(spark, data_dir))


DIM_YEAR_SQL = """
SELECT YearStart, make_date(Year, 1, 1) AS Date, Year
FROM (
    SELECT DISTINCT YearStart, CASE WHEN YearStart BETWEEN 1000 AND 9999 THEN YearStart END AS Year
    FROM observations
)
"""


def location_topic_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prevalence by location name, location ID and topic."""
    return locations.compute_topic_averages(tables.observations(spark, data_dir))


LOCATION_TOPIC_AVG_SQL = f"""
SELECT LocationDesc, LocationID, Topic, {sql.rounded_mean()} AS AvgPrevalence
FROM observations
GROUP BY ALL
"""


def missing_by_location_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value rates per area and topic, flagging rates above 20%."""
    return locations.compute_missing_rates(tables.observations(spark, data_dir))


MISSING_BY_LOCATION_TOPIC_SQL = f"""
SELECT LocationID, Topic, count(*) AS TotalRows, count(*) - count(DataValue) AS MissingRows,
    {sql.MISSING_PCT} AS MissingPct, MissingPct > 20 AS FlagMissingGt20Pct
FROM observations
GROUP BY LocationID, Topic
"""


def fact_county_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute topic means per area with missing-data flags, without publishing the result."""
    name_variant_stats_df = locations.summarize_by_name_variant(
        tables.observations(spark, data_dir)
    )
    return locations.flag_averages(name_variant_stats_df)


FACT_COUNTY_PREVALENCE_SQL = f"""
SELECT means.*, MissingPct, FlagMissingGt20Pct
FROM (
    SELECT LocationID, Topic, LocationDesc, LocationAbbr, {sql.rounded_mean()} AS AvgPrevalence
    FROM observations
    GROUP BY ALL
) means
LEFT JOIN ({MISSING_BY_LOCATION_TOPIC_SQL}) USING (LocationID, Topic)
"""


def highest_value_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten areas by prevalence per state and topic, with at most 20% missing data."""
    return locations.get_top_areas(
        tables.observations(spark, data_dir), tables.places(spark, data_dir)
    )


HIGHEST_VALUE_LOCATIONS_SQL = f"""
SELECT StateAbbr, Topic,
    CAST(row_number() OVER (
        PARTITION BY StateAbbr, Topic ORDER BY AvgPrevalence DESC, LocationID
    ) AS INTEGER) AS AreaRank,
    LocationID, LocationName, AvgPrevalence, MissingPct
FROM (
    SELECT LocationID, Topic, {sql.rounded_mean()} AS AvgPrevalence, {sql.MISSING_PCT} AS MissingPct
    FROM observations
    WHERE Topic IS NOT NULL
    GROUP BY ALL
)
JOIN places USING (LocationID)
WHERE MissingPct <= 20
QUALIFY AreaRank <= 10
"""


def star_dashboard_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each topic by state and year, with subtotals and exact distinct area counts."""
    return star.build_dashboard_rollup(tables.observations(spark, data_dir))


FACTS_WITH_NAMES_SQL = f"""
SELECT Year, f.LocationID, LocationDesc, StateAbbr, Topic, Question, Prevalence,
    StratificationCategory, Stratification
FROM ({FACT_OBSERVATIONS_SQL}) f
LEFT JOIN ({DIM_LOCATION_SQL}) d ON d.LocationID = CAST(f.LocationID AS VARCHAR)
"""

STAR_DASHBOARD_ROLLUP_SQL = f"""
SELECT ['state_year', 'state', 'year', 'all'][1 + grouping(StateAbbr, Year)] AS Grain,
    Topic, StateAbbr, Year, {sql.rounded_mean("Prevalence")} AS AvgPrevalence,
    count(*) AS RecordCount, count(DISTINCT LocationID) AS LocationCount
FROM ({FACTS_WITH_NAMES_SQL})
GROUP BY Topic, CUBE (StateAbbr, Year)
"""
