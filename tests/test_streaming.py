"""Micro-batch tests for the streaming jobs. Each batch restarts the job from its checkpoint."""

from datetime import date
from pathlib import Path

import pytest

from tests.compare import assert_rows_equal
from tests.files import get_data_file_mtimes, write_lines
from tests.rows import (
    CSV_HEADER,
    make_csv_line,
    observations,
    make_revision,
    revisions,
    table,
)
from vitalmart.sources.delivery import stream_delivery
from vitalmart.sources.tables import stream_inbox
from vitalmart.streaming.ingest import BronzeIngest
from vitalmart.streaming.observations import LiveStateTrends, MissingValueMonitor
from vitalmart.streaming.replay import replay_rows
from vitalmart.streaming.revisions import (
    DailyRevisionCounts,
    LatestValues,
    ValueJumpAlerts,
)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "job")


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to the inbox, runs a job and reads its output table."""
    inbox = str(tmp_path / "inbox")

    def run_batch(job, df):
        df.coalesce(1).write.mode("append").parquet(inbox)
        job.run(stream_inbox(spark, inbox, df.schema), state_partitions=2)
        return job.read()

    return run_batch


def crash_before_last_commit(job):
    """Delete the last checkpoint commit to simulate a crash after the write and force a replay."""
    commits_dir = Path(job.path, "_progress", "commits")
    last_commit = max(commits_dir.glob("[0-9]*"))
    for file in commits_dir.glob(f"*{last_commit.name}*"):
        file.unlink()


def test_each_file_is_ingested_once(spark, tmp_path, path):
    job = BronzeIngest(spark, path)
    inbox = tmp_path / "inbox"
    assert_rows_equal(job.read(), [])
    for location_id in (1, 2):
        write_lines(
            inbox / f"{location_id}.csv",
            CSV_HEADER,
            *[make_csv_line(LocationID=location_id, DataValue="~")] * 2,
        )
        job.run(stream_delivery(spark, str(inbox)))
    crash_before_last_commit(job)
    job.run(stream_delivery(spark, str(inbox)))
    assert_rows_equal(
        job.read().select("LocationID", "DataValue"), [(1, None), (2, None)] * 2
    )


def test_schema_evolution_adds_column_without_rewriting_files(spark, tmp_path, path):
    job = BronzeIngest(spark, path)
    inbox = tmp_path / "inbox"
    write_lines(inbox / "1.csv", CSV_HEADER, make_csv_line())
    job.run(stream_delivery(spark, str(inbox)))
    initial_mtimes = get_data_file_mtimes(path)
    write_lines(
        inbox / "2.csv", f"Form.No,{CSV_HEADER}", f"007,{make_csv_line(LocationID=2)}"
    )
    write_lines(inbox / "3.csv", "YearStart,Stray", "2020,x")
    job.run(stream_delivery(spark, str(inbox)))
    assert_rows_equal(
        job.read().select("LocationID", "`form.no`"), [(1, None), (2, "007")]
    )
    assert (job.stored().further, job.stored().refused().count()) == (["form.no"], 1)
    assert initial_mtimes.items() <= get_data_file_mtimes(path).items()


def test_late_observations_update_averages_for_past_years(spark, path, deliver):
    job = LiveStateTrends(spark, path)
    initial_df = observations(
        spark, {"YearStart": 2014}, {"YearStart": 2023, "DataValue": None}
    )
    suppressed_row = (2023, "Diabetes", "AA", None, 0)
    assert_rows_equal(
        deliver(job, initial_df), [(2014, "Diabetes", "AA", 1.0, 1), suppressed_row]
    )
    crash_before_last_commit(job)
    late_df = observations(spark, {"YearStart": 2014, "DataValue": 1.01})
    assert_rows_equal(
        deliver(job, late_df), [(2014, "Diabetes", "AA", 1.01, 2), suppressed_row]
    )
    with pytest.raises(FileExistsError):
        replay_rows(job, initial_df)


def test_interval_trigger_keeps_running_and_preserves_session_config(
    spark, tmp_path, path
):
    session = spark.newSession()
    inbox = str(tmp_path / "inbox")
    job = LiveStateTrends(session, path, interval="100 milliseconds")
    df = observations(spark, {})
    df.write.parquet(inbox)
    query = job.start(stream_inbox(session, inbox, df.schema), state_partitions=1)
    try:
        query.processAllAvailable()
        df.write.mode("append").parquet(inbox)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows_equal(job.read().select("RecordCount"), [(2,)])
    assert session.conf.get("spark.sql.shuffle.partitions") == "8"


def test_alerts_are_raised_updated_and_cleared(spark, path, deliver):
    places_df = table(
        spark, "places", [{"LocationID": 1, "LocationName": "Alder", "StateAbbr": "AA"}]
    )
    job = MissingValueMonitor(spark, path, places_df)

    def run_monitor(*location_values):
        rows = [
            {"LocationID": location_id, "DataValue": value}
            for location_id, value in location_values
        ]
        return deliver(job, observations(spark, *rows)).drop("Topic", "StateAbbr")

    alerts_df = run_monitor((1, None), (2, None), (None, None))
    assert_rows_equal(alerts_df, [(1, "Alder", 1, 100.0), (2, None, 1, 100.0)])
    crash_before_last_commit(job)
    assert_rows_equal(run_monitor((1, 1.0), *[(2, 1.0)] * 4), [(1, "Alder", 2, 50.0)])
    assert_rows_equal(run_monitor(*[(1, 1.0)] * 3), [])


def test_stale_revision_does_not_overwrite_values_or_restore_deleted_rows(
    spark, path, deliver
):
    job = LatestValues(spark, path)
    deliver(
        job,
        revisions(
            spark, *[make_revision(10 + n, 1.0, LocationID=n) for n in (1, 2, 3)]
        ),
    )
    deliver(
        job,
        revisions(
            spark, make_revision(20, "delete"), make_revision(21, None, LocationID=2)
        ),
    )
    crash_before_last_commit(job)
    stale_rows = [make_revision(n, 9.0, received=9999, LocationID=n) for n in (1, 2, 3)]
    latest_df = deliver(job, revisions(spark, *stale_rows)).select(
        "LocationID", "RevisionID", "DataValue"
    )
    assert_rows_equal(latest_df, [(2, 21, None), (3, 13, 1.0)])


def test_daily_counts_deduplicate_and_quarantine_very_late_revisions(
    spark, path, deliver
):
    job = DailyRevisionCounts(spark, path)
    on_time = [
        make_revision(1, 1.0, issued=0, received=24),
        make_revision(2, 1.0, issued=24, received=3),
    ]
    late = [
        make_revision(3, "delete", issued=0, received=720),
        make_revision(4, 1.0, issued=0, received=721),
    ]
    deliver(job, revisions(spark, *on_time, *on_time))
    deliver(job, revisions(spark, *late, *on_time))
    crash_before_last_commit(job)
    counts_df = deliver(job, revisions(spark, *late)).drop("Topic")
    assert_rows_equal(
        counts_df, [(date(2024, 1, 1), 2, 1, 1), (date(2024, 1, 2), 1, 0, 0)]
    )
    assert_rows_equal(job.read_set_aside().select("RevisionID"), [(4,)])


def test_value_jumps_are_detected_across_batches_and_alert_once(spark, path, deliver):
    job = ValueJumpAlerts(spark, path)
    at_threshold = [make_revision(1, 0.4), make_revision(2, 0.3)]
    deliver(
        job,
        revisions(
            spark, *at_threshold, make_revision(3, "delete"), make_revision(4, None)
        ),
    )
    deliver(
        job,
        revisions(
            spark, make_revision(5, 0.38), make_revision(5, 0.38), make_revision(6, 0.0)
        ),
    )
    crash_before_last_commit(job)
    alerts_df = deliver(
        job,
        revisions(
            spark,
            make_revision(5, 0.38),
            make_revision(7, 0.0),
            make_revision(8, -0.01),
        ),
    )
    assert_rows_equal(
        alerts_df.select("RevisionID", "PreviousValue", "DataValue"),
        [(5, 0.3, 0.38), (6, 0.38, 0.0), (8, 0.0, -0.01)],
    )


def test_daily_counts_include_file_100_days_out_of_order(spark, path, deliver):
    job = DailyRevisionCounts(spark, path)
    deliver(job, revisions(spark, make_revision(1, 1.0, issued=2400)))
    deliver(job, revisions(spark, make_revision(2, 1.0, issued=2401)))
    counts_df = deliver(
        job, revisions(spark, make_revision(3, 1.0), make_revision(1, 1.0, issued=2400))
    )
    assert_rows_equal(counts_df.select("RevisionCount"), [(1,), (2,)])


def test_out_of_order_revision_is_recorded_without_alerting(spark, path, deliver):
    job = ValueJumpAlerts(spark, path)
    deliver(job, revisions(spark, make_revision(1, 1.0), make_revision(3, 1.0)))
    deliver(job, revisions(spark, make_revision(2, 9.0), make_revision(1, 1.0)))
    crash_before_last_commit(job)
    assert_rows_equal(deliver(job, revisions(spark, make_revision(2, 9.0))), [])
    assert_rows_equal(
        job.read_out_of_order().select("RevisionID", "DataValue"), [(2, 9.0)]
    )
