"""Run streaming jobs by replaying archived tables in batches, restarting between batches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from vitalmart.queries import sql_parts as sql
from vitalmart.queries.delivery import TYPED_LINES_SQL
from vitalmart.queries.maintenance import WINNING_REVISIONS_SQL
from vitalmart.queries.overview import MISSING_BY_LOCATION_TOPIC_SQL
from vitalmart.queries.trends import STATE_AVERAGES_SQL
from vitalmart.sources import tables
from vitalmart.sources.delivery import restored_file_id
from vitalmart.sources.scratch import output_path
from vitalmart.streaming.ingest import BronzeIngest
from vitalmart.streaming.observations import LiveStateTrends, MissingValueMonitor
from vitalmart.streaming.replay import replay_files, replay_in_order, replay_rows
from vitalmart.streaming.revisions import (
    DailyRevisionCounts,
    LatestValues,
    ValueJumpAlerts,
)


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append CSV files to a bronze table as they arrive and return per-file statistics."""
    job = BronzeIngest(
        spark, output_path(spark, output_dir, "csv_ingest"), by_position=True
    )
    replay_files(job, tables.export_lines(spark, data_dir))
    area_stats_df = (
        job.read()
        .groupBy("SourceFile", "LocationID")
        .agg(
            count("*").alias("Rows"),
            count("DataValue").alias("Values"),
            F.min("YearStart").alias("FirstYear"),
            F.max("YearStart").alias("LastYear"),
        )
    )
    return area_stats_df.groupBy(restored_file_id()).agg(
        F.sum("Rows").alias("RowCount"),
        F.sum("Values").alias("ValueCount"),
        count_distinct("LocationID").alias("LocationCount"),
        F.min("FirstYear").alias("FirstYear"),
        F.max("LastYear").alias("LastYear"),
    )


STREAM_CSV_INGEST_SQL = f"""
SELECT FileID, count(*) AS RowCount, count(DataValue) AS ValueCount,
    count(DISTINCT LocationID) AS LocationCount,
    min(YearStart) AS FirstYear, max(YearStart) AS LastYear
FROM ({TYPED_LINES_SQL})
GROUP BY ALL
"""


def stream_state_trends(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain yearly state averages from streamed observations, with no late-data cutoff."""
    job = LiveStateTrends(spark, output_path(spark, output_dir, "state_trends"))
    observations = tables.observations(spark, data_dir)
    replay_rows(
        job, observations.select("YearStart", "Topic", "LocationAbbr", "DataValue")
    )
    return job.read()


STREAM_STATE_TRENDS_SQL = STATE_AVERAGES_SQL


def stream_missing_monitor(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Monitor the stream for areas and topics whose missing-value rate exceeds the threshold."""
    path = output_path(spark, output_dir, "missing_monitor")
    job = MissingValueMonitor(spark, path, tables.places(spark, data_dir))
    observations = tables.observations(spark, data_dir)
    replay_rows(
        job, observations.select("YearStart", "LocationID", "Topic", "DataValue")
    )
    return job.read()


STREAM_MISSING_MONITOR_SQL = f"""
SELECT LocationID, Topic, LocationName, StateAbbr, TotalRows, MissingPct
FROM ({MISSING_BY_LOCATION_TOPIC_SQL})
LEFT JOIN places USING (LocationID)
WHERE FlagMissingGt20Pct AND LocationID IS NOT NULL AND Topic IS NOT NULL
"""


def stream_latest_values(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each revised measurement's latest value, handling late and duplicate events."""
    job = LatestValues(spark, output_path(spark, output_dir, "latest_values"))
    replay_in_order(job, tables.revisions(spark, data_dir), "ReceivedAt")
    return job.read()


STREAM_LATEST_VALUES_SQL = f"""
SELECT {sql.MEASUREMENT_KEY}, RevisionID, IssuedAt, DataValue
FROM ({WINNING_REVISIONS_SQL})
WHERE ChangeType <> 'delete'
"""


def stream_daily_revisions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate streamed revisions and count them by issue date and topic."""
    job = DailyRevisionCounts(spark, output_path(spark, output_dir, "daily_revisions"))
    replay_in_order(job, tables.revisions(spark, data_dir), "ReceivedAt")
    return job.read()


STREAM_DAILY_REVISIONS_SQL = """
SELECT CAST(make_timestamp(epoch_us(IssuedAt)) AS DATE) AS IssueDay, Topic,
    count(*) AS RevisionCount, count(*) FILTER (ChangeType = 'delete') AS DeleteCount,
    count(*) FILTER (Delay > 24 * 3600000000) AS LateCount
FROM (SELECT DISTINCT *, epoch_us(ReceivedAt) - epoch_us(IssuedAt) AS Delay FROM revisions)
WHERE Delay <= 720 * 3600000000
GROUP BY ALL
"""


def stream_value_jumps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Alert when a revision changes a measurement by more than 25% of its previous value."""
    job = ValueJumpAlerts(spark, output_path(spark, output_dir, "value_jumps"))
    replay_in_order(job, tables.revisions(spark, data_dir), "ReceivedAt")
    return job.read()


STREAM_VALUE_JUMPS_SQL = f"""
FROM (
    SELECT RevisionID, ReceivedAt, {sql.MEASUREMENT_KEY},
        lag(DataValue) OVER (
            PARTITION BY {sql.MEASUREMENT_KEY} ORDER BY ReceivedAt, RevisionID
        ) AS PreviousValue,
        DataValue
    FROM (SELECT DISTINCT * FROM revisions WHERE ChangeType <> 'delete' AND DataValue IS NOT NULL)
)
WHERE 4 * abs({sql.to_decimal("DataValue")} - {sql.to_decimal("PreviousValue")})
    > abs({sql.to_decimal("PreviousValue")})
"""
