"""Jobs that update persisted tables and return their state after the update."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalmart.functions.columns import join_null_safe
from vitalmart.operators import vintages
from vitalmart.operators.revisions import build_version_history
from vitalmart.operators.star import control_totals
from vitalmart.plans.keyed_star import KeyedStarSchema
from vitalmart.plans.stored_facts import RevisedTable, YearlyFactTable
from vitalmart.plans.trend_refresh import IncrementalTrendTable
from vitalmart.queries import sql_parts as sql
from vitalmart.queries.trends import FACT_STATE_TRENDS_SQL
from vitalmart.sources import tables
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.scratch import materialize, create_scratch_folder, output_path

MIDYEAR_2024 = datetime(2024, 7, 1, tzinfo=UTC)

WINNING_REVISIONS_SQL = f"""
FROM revisions
QUALIFY 1 = row_number() OVER (
    PARTITION BY {sql.MEASUREMENT_KEY} ORDER BY IssuedAt DESC, RevisionID DESC
)
"""


def observations_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the observations, then merge in updates, deletes and late-arriving inserts."""
    table = RevisedTable(spark, output_path(spark, output_dir, "revised_observations"))
    table.create_once(tables.observations(spark, data_dir))
    table.merge(tables.revisions(spark, data_dir))
    return table.read().drop("IssuedAt")


_SHARED_COLUMNS_SQL = """YearStart, LocationID, LocationAbbr, LocationDesc, DataSource, Topic, Question,
    DataValue, StratificationCategory1, Stratification1"""

OBSERVATIONS_MERGE_SQL = f"""
SELECT {_SHARED_COLUMNS_SQL}, RevisionID FROM ({WINNING_REVISIONS_SQL}) WHERE ChangeType <> 'delete'
UNION ALL
SELECT {_SHARED_COLUMNS_SQL}, NULL FROM observations ANTI JOIN revisions USING ({sql.MEASUREMENT_KEY})
"""


def state_trends_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = MIDYEAR_2024,
) -> DataFrame:
    """Publish state trends, then incrementally apply revisions in two batches split at a cutoff."""
    observations_df = tables.observations(spark, data_dir)
    revisions_df = tables.revisions(spark, data_dir)
    trend_table = IncrementalTrendTable(
        spark, output_path(spark, output_dir, "refreshed_trends")
    )
    trend_table.publish(observations_df)
    trend_table.refresh(
        observations_df, revisions_df.filter(col("ReceivedAt") < cutoff)
    )
    trend_table.refresh(
        observations_df, revisions_df.filter(col("ReceivedAt") >= cutoff)
    )
    return trend_table.read()


STATE_TRENDS_REFRESH_SQL = f"""
WITH merged AS ({OBSERVATIONS_MERGE_SQL})
SELECT YearStart, Topic, LocationAbbr, YearlyAvgPrevalence, RecordCount, YoY_Change
FROM (WITH observations AS (FROM merged) {FACT_STATE_TRENDS_SQL})
"""


def fact_year_reload(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, year: int = 2023
) -> DataFrame:
    """Write facts partitioned by year, reload one year deduplicated, and return control totals."""
    observations_df = tables.observations(spark, data_dir)
    fact_table = YearlyFactTable(spark, output_path(spark, output_dir, "facts_by_year"))
    fact_table.create_once(observations_df)
    fact_table.reload_year(observations_df, year)
    return control_totals(fact_table.read())


FACT_YEAR_RELOAD_SQL = f"""
SELECT YearStart AS Year, Topic, count(*) AS RowCount,
    CAST(sum({sql.to_decimal("DataValue")}) AS DOUBLE) AS ValueSum
FROM (
    SELECT DISTINCT * FROM observations WHERE YearStart = 2023
    UNION ALL
    SELECT * FROM observations WHERE YearStart IS DISTINCT FROM 2023
)
WHERE DataValue IS NOT NULL
GROUP BY ALL
"""


def revision_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each revised version of a measurement with its validity interval (SCD Type 2)."""
    gold_folder = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    return gold_folder.save(
        "revision_history", build_version_history(tables.revisions(spark, data_dir))
    )


REVISION_HISTORY_SQL = f"""
SELECT RevisionID, {sql.MEASUREMENT_KEY}, DataValue,
    CAST(count(*) FILTER (ChangeType <> 'delete') OVER issued AS INTEGER) AS VersionNo,
    IssuedAt AS ValidFrom, lead(IssuedAt) OVER issued AS ValidTo, ValidTo IS NULL AS IsCurrent
FROM (SELECT DISTINCT * FROM revisions)
WINDOW issued AS (PARTITION BY {sql.MEASUREMENT_KEY} ORDER BY IssuedAt, RevisionID)
QUALIFY ChangeType <> 'delete'
"""


def trend_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-end snapshots of national averages and their change from the original values."""
    return vintages.trend_vintages(
        tables.observations(spark, data_dir), tables.revisions(spark, data_dir)
    )


TREND_VINTAGES_SQL = f"""
WITH received AS (
    SELECT *, CAST(date_trunc('month', make_timestamp(epoch_us(ReceivedAt))) AS DATE) AS Month
    FROM revisions
), months AS (
    SELECT DISTINCT Month AS VintageMonth FROM received
), winners AS (
    FROM months JOIN received ON Month <= VintageMonth
    QUALIFY 1 = row_number() OVER (
        PARTITION BY VintageMonth, {sql.MEASUREMENT_KEY} ORDER BY IssuedAt DESC, RevisionID DESC
    )
), known AS (
    SELECT VintageMonth, YearStart, Topic, DataValue FROM winners WHERE ChangeType <> 'delete'
    UNION ALL
    SELECT VintageMonth, YearStart, Topic, DataValue
    FROM (FROM months, observations) ANTI JOIN winners USING (VintageMonth, {sql.MEASUREMENT_KEY})
)
SELECT now.*, {sql.decimal_difference("NationalAvgPrevalence", "Mean")} AS Restatement
FROM (
    SELECT VintageMonth, YearStart, Topic, count(DataValue) AS TotalRecords,
        {sql.rounded_mean()} AS NationalAvgPrevalence
    FROM known
    GROUP BY ALL
) now
LEFT JOIN (SELECT YearStart, Topic, {sql.rounded_mean()} AS Mean FROM observations GROUP BY ALL) was
    ON now.YearStart IS NOT DISTINCT FROM was.YearStart AND now.Topic IS NOT DISTINCT FROM was.Topic
"""


def star_surrogate_keys(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_year: int = 2023,
) -> DataFrame:
    """Load a star schema in two batches and return members' surrogate keys and fact totals."""
    observations_df = tables.observations(spark, data_dir)
    is_first_batch = col("YearStart").eqNullSafe(first_year)
    star_schema = KeyedStarSchema(spark, output_path(spark, output_dir, "keyed_star"))
    natural_key = ["Dimension", "Part1", "Part2"]
    star_schema.load(observations_df.filter(is_first_batch), 1)
    initial_keys_df = (
        star_schema.directory()
        .filter("FirstLoad = 1")
        .selectExpr(*natural_key, "MemberKey AS EarlierKey")
    )
    initial_keys_df = materialize(initial_keys_df)
    star_schema.load(observations_df.filter(~is_first_batch), 2)
    return (
        join_null_safe(star_schema.directory(), initial_keys_df, natural_key, "left")
        .join(star_schema.usage(), ["Dimension", "MemberKey"], "left")
        .fillna({"FactRows": 0})
        .select(
            *natural_key, "MemberKey", "EarlierKey", "FirstLoad", "FactRows", "ValueSum"
        )
    )
