"""Data quality checks to run on observations before they are used in dashboards."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import name_matching, outliers, quality
from vitalmart.plans.intake import build_silver, validate_observations
from vitalmart.queries import disparities, overview
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.schemas import OBSERVATIONS
from vitalmart.sources.scratch import output_path


def observation_validation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate against the reference tables, write valid rows and return quarantined rows."""
    result = validate_observations(
        tables.observations(spark, data_dir),
        tables.places(spark, data_dir),
        tables.indicators(spark, data_dir),
        output_path(spark, output_dir, "checked_observations"),
    )
    return result.quarantined.drop(
        "LocationDesc", "LowConfidenceLimit", "HighConfidenceLimit", "DataValueFootnote"
    )


OBSERVATION_VALIDATION_SQL = """
SELECT YearStart, LocationID, LocationAbbr, DataSource, o.Topic, Question, o.DataValueUnit,
    DataValue, StratificationCategory1, Stratification1,
    CASE
        WHEN YearStart IS NULL OR LocationID IS NULL OR Question IS NULL THEN 'missing_key'
        WHEN p.LocationID IS NULL THEN 'unknown_location'
        WHEN LocationAbbr <> StateAbbr THEN 'wrong_state'
        WHEN i.Question IS NULL THEN 'unknown_question'
        WHEN o.Topic <> i.Topic THEN 'wrong_topic'
        WHEN o.DataValueUnit <> i.DataValueUnit THEN 'wrong_unit'
        WHEN DataValue < LowestAllowed OR DataValue > HighestAllowed THEN 'out_of_range'
        WHEN DataValue < LowConfidenceLimit OR DataValue > HighConfidenceLimit
            THEN 'outside_interval'
    END AS Reason
FROM observations o
LEFT JOIN places p USING (LocationID)
LEFT JOIN indicators i USING (Question)
WHERE Reason IS NOT NULL
"""


def conflicting_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate measurements and flag those with conflicting values."""
    return quality.find_duplicate_measurements(tables.observations(spark, data_dir))


CONFLICTING_MEASUREMENTS_SQL = f"""
SELECT {sql.MEASUREMENT_KEY}, count(*) AS RowCount, count(DISTINCT [DataValue]) AS ValueCount,
    min(DataValue) AS LowestValue, max(DataValue) AS HighestValue, ValueCount > 1 AS IsConflict
FROM observations
GROUP BY {sql.MEASUREMENT_KEY}
HAVING RowCount > 1
"""


def bronze_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each bronze column: nulls, distinct counts, ranges and case or padding variants."""
    return quality.profile_columns(tables.observations(spark, data_dir))


BRONZE_COLUMN_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{name}' AS ColumnName, count(*) AS RowCount, count(*) - count({name}) AS NullCount,
        count(DISTINCT {name}) AS DistinctCount,
        if({dtype == "string"}, count(DISTINCT lower(trim(Text, ' '))), NULL) AS FoldedCount,
        CAST(max(length(Text)) AS INTEGER) AS MaxLength,
        min(Number) AS LowestValue, max(Number) AS HighestValue
    FROM (
        SELECT {name}, CAST({name if dtype == "string" else "NULL"} AS VARCHAR) AS Text,
            CAST({"NULL" if dtype == "string" else name} AS DOUBLE) AS Number
        FROM observations
    )
    """ for name, dtype in OBSERVATIONS.items())


def star_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned, ambiguous and unused rows for each fact-to-dimension relationship."""
    return quality.check_star_integrity(tables.observations(spark, data_dir))


_FACTS_SQL = f"""
SELECT * REPLACE (CAST(LocationID AS VARCHAR) AS LocationID) FROM ({overview.FACT_OBSERVATIONS_SQL})
"""
_STRATIFICATION_KEY_SQL = "StratificationCategory, Stratification"

STAR_INTEGRITY_CHECK_SQL = " UNION ALL ".join(
    f"""
    SELECT '{relationship}' AS Relationship,
        (SELECT count(*) FROM ({_FACTS_SQL})) AS FactRows,
        (SELECT count(*) FROM ({_FACTS_SQL}) ANTI JOIN ({dim_sql}) USING ({join_key})) AS OrphanRows,
        (
            SELECT count(*) FROM ({_FACTS_SQL})
            JOIN (SELECT {join_key} FROM ({dim_sql}) GROUP BY ALL HAVING count(*) > 1) USING ({join_key})
        ) AS AmbiguousRows,
        (SELECT count(*) FROM ({dim_sql}) ANTI JOIN ({_FACTS_SQL}) USING ({join_key})) AS UnusedDimRows
    """
    for relationship, dim_sql, join_key in [
        ("location", overview.DIM_LOCATION_SQL, "LocationID"),
        ("year", overview.DIM_YEAR_SQL, "Year"),
        ("question", overview.DIM_TOPIC_SQL, "Topic, Question"),
        ("topic", overview.DIM_TOPIC_SQL, "Topic"),
        ("stratification", overview.DIM_STRATIFICATION_SQL, _STRATIFICATION_KEY_SQL),
        ("demographic", disparities.DIM_DEMOGRAPHIC_SQL, _STRATIFICATION_KEY_SQL),
    ]
)


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers across areas for the same indicator, year and stratification."""
    return outliers.value_outliers(tables.observations(spark, data_dir))


_PEER_WINDOW_SQL = (
    "PARTITION BY Question, YearStart, StratificationCategory1, Stratification1"
)

VALUE_OUTLIERS_SQL = f"""
WITH centered AS (
    SELECT *, count(*) OVER ({_PEER_WINDOW_SQL}) AS Size, median(Figure) OVER ({_PEER_WINDOW_SQL}) AS Middle
    FROM (SELECT *, {sql.to_decimal("DataValue")} AS Figure FROM observations)
    WHERE DataValue IS NOT NULL
), spread AS (
    SELECT *, median(abs(Figure - Middle)) OVER ({_PEER_WINDOW_SQL}) AS Deviation FROM centered
)
SELECT {sql.MEASUREMENT_KEY}, DataValue,
    CAST(Middle AS DOUBLE) AS GroupMedian, CAST(Deviation AS DOUBLE) AS MedianDeviation
FROM spread
WHERE Size >= 10 AND Deviation > 0 AND abs(Figure - Middle) > 6 * Deviation
"""


def silver_observations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one cleaned row per measurement, enriched with place and indicator attributes."""
    return build_silver(
        tables.observations(spark, data_dir),
        tables.places(spark, data_dir),
        tables.indicators(spark, data_dir),
        GoldFolder(spark, output_path(spark, output_dir, "silver")),
    )


_STRING_KEY_COLUMNS = (
    "DataSource",
    "Question",
    "StratificationCategory1",
    "Stratification1",
)
_SPELLING_COUNTS_SQL = ", ".join(
    f"count(*) OVER (PARTITION BY {c}) AS {c}Rows" for c in _STRING_KEY_COLUMNS
)
_STANDARD_SPELLINGS_SQL = ", ".join(
    f"first({c}) OVER (PARTITION BY lower(trim({c}, ' ')) ORDER BY {c}Rows DESC, {c}) AS {c}"
    for c in _STRING_KEY_COLUMNS
)

SILVER_OBSERVATIONS_SQL = f"""
WITH spelled AS (
    SELECT YearStart, LocationID, {_STANDARD_SPELLINGS_SQL}, DataValue
    FROM (SELECT *, {_SPELLING_COUNTS_SQL} FROM observations WHERE {sql.HAS_KEY})
), labelled AS (
    SELECT *, if(DataValue < LowestAllowed OR DataValue > HighestAllowed, NULL, DataValue) AS Usable
    FROM spelled LEFT JOIN places USING (LocationID) LEFT JOIN indicators USING (Question)
)
SELECT {sql.MEASUREMENT_KEY}, StateAbbr AS LocationAbbr, LocationName AS LocationDesc, Topic,
    DataValueUnit, median(DISTINCT Usable) AS DataValue, count(DISTINCT Usable) AS ValueCount,
    count(*) AS SourceRows
FROM labelled
GROUP BY ALL
"""


def location_id_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover missing location IDs from the places table by state and fuzzy name match."""
    return name_matching.recover_area_ids(
        tables.observations(spark, data_dir), tables.places(spark, data_dir)
    )


def _trigrams_sql(column: str) -> str:
    text = f"lower(trim({column}, ' '))"
    return f"list_distinct([substring({text}, i, 3) FOR i IN range(1, length({text}) - 1)])"


LOCATION_ID_RECOVERY_SQL = f"""
WITH sought AS (
    SELECT LocationAbbr, LocationDesc, count(*) AS RowCount, {_trigrams_sql("LocationDesc")} AS Own
    FROM observations
    WHERE LocationID IS NULL AND LocationDesc IS NOT NULL
    GROUP BY LocationAbbr, LocationDesc
), candidates AS (
    SELECT sought.*, LocationID, len(list_intersect(Own, Other)) AS Shared,
        len(Own) + len(Other) - Shared AS Either, Shared / Either AS Similarity
    FROM sought, (SELECT *, {_trigrams_sql("LocationName")} AS Other FROM places)
    WHERE coalesce(LocationAbbr = StateAbbr, true) AND Shared > 0 AND 10 * Shared >= 3 * Either
    QUALIFY Similarity = max(Similarity) OVER (PARTITION BY LocationAbbr, LocationDesc)
)
SELECT LocationAbbr, LocationDesc, RowCount,
    if(count(LocationID) = 1, min(LocationID), NULL) AS MatchedID, max(Similarity) AS Similarity,
    count(LocationID) AS BestCount
FROM (FROM sought UNION ALL BY NAME FROM candidates)
GROUP BY ALL
"""
