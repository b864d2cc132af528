"""Tests for the gold layer build: output tables, sort order and failure recovery."""

from unittest.mock import patch

import pytest

from tests.compare import assert_matches_sql, assert_rows_equal
from tests.files import get_data_file_mtimes, read_without_spark, write_lines
from tests.rows import CSV_HEADER, make_csv_line, group, observations
from vitalmart import GoldFolder, Settings, build_gold_layer, publish, resume_build
from vitalmart.operators import star
from vitalmart.plans.releases import ReleaseStore
from vitalmart.queries.gold import GOLD_TABLES_SQL
from vitalmart.queries.trends import INCOMPLETE_PERIODS_SQL
from vitalmart.sources import tables

FAILING_TABLES = {"dim_topic", "fact_disparities_pivot", "fact_risk_condition_pairs"}


class FailingFolder(GoldFolder):
    """Simulates a mid-write failure for ``FAILING_TABLES``, leaving readable partial output."""

    def save(self, name, rows):
        if name not in FAILING_TABLES:
            return super().save(name, rows)
        rows.limit(1).write.parquet(self.table_path(name))
        raise ConnectionError(name)


@pytest.fixture(scope="module")
def resumed(spark, data, tmp_path_factory):
    """Run a build that fails partway through, then resume it.

    Return the gold folder, each table's attempt number and the file mtimes after the first attempt.
    """
    df = tables.observations(spark, data["awkward"])
    gold = GoldFolder(spark, str(tmp_path_factory.mktemp("gold")))
    with pytest.raises(ConnectionError):
        resume_build(df, FailingFolder(spark, gold.path), "monday")
    initial_mtimes = get_data_file_mtimes(gold.path)
    return gold, resume_build(df, gold, "monday"), initial_mtimes


@pytest.mark.parametrize("name", GOLD_TABLES_SQL)
def test_resumed_build_rewrites_failed_tables_and_skips_completed_ones(
    data, resumed, name
):
    gold, attempts, initial_mtimes = resumed
    actual = read_without_spark(gold.table_path(name))
    assert_matches_sql(actual, GOLD_TABLES_SQL[name], data["awkward"])
    is_unchanged = (
        get_data_file_mtimes(gold.table_path(name)).items() <= initial_mtimes.items()
    )
    assert (attempts[name], is_unchanged) == (
        (2, False) if name in FAILING_TABLES else (1, True)
    )


def test_resuming_completed_build_writes_nothing(spark, data, resumed):
    gold, attempts, _ = resumed
    mtimes_before = get_data_file_mtimes(gold.path)
    assert (
        resume_build(tables.observations(spark, data["awkward"]), gold, "monday")
        == attempts
    )
    assert get_data_file_mtimes(gold.path) == mtimes_before


@pytest.mark.parametrize(
    "name, columns, ascending",
    [
        ("fact_state_trends", ["LocationAbbr", "Topic", "YearStart"], True),
        ("fact_national_trends", ["Topic", "YearStart"], True),
        ("data_quality_report", ["YearStart", "Topic"], True),
        ("risk_condition_correlation", ["N"], False),
    ],
)
def test_reports_are_written_in_sorted_order(resumed, name, columns, ascending):
    gold, _, _ = resumed
    report_pdf = read_without_spark(gold.table_path(name)).to_pandas()
    sorted_pdf = report_pdf.sort_values(
        columns, ascending=ascending, na_position="first", kind="stable"
    )
    assert sorted_pdf.index.is_monotonic_increasing


def test_rebuilds_tables_when_build_id_or_settings_change(spark, tmp_path):
    gold = GoldFolder(spark, str(tmp_path))

    def build_and_read_years(year, build_id, **overrides):
        df = observations(spark, {"YearStart": year})
        resume_build(df, gold, build_id, Settings(**overrides), analyses=["trends"])
        return read_without_spark(gold.table_path("data_quality_report"))[
            "YearStart"
        ].to_pylist()

    assert build_and_read_years(2020, "monday") == [2020]
    assert build_and_read_years(2021, "tuesday") == [2021]
    assert build_and_read_years(2022, "tuesday", min_period_records=1) == [2022]


def test_incomplete_periods_report_is_stored_separately_from_gold_tables(data, resumed):
    gold, _, _ = resumed
    report_df = gold.reports().read("incomplete_periods")
    assert_matches_sql(report_df, INCOMPLETE_PERIODS_SQL, data["awkward"])
    assert gold.names() == sorted(GOLD_TABLES_SQL)


def test_publishing_trends_reports_incomplete_periods(spark, tmp_path):
    gold = GoldFolder(spark, str(tmp_path))
    df = observations(spark, {}, {"LocationAbbr": "BB"}, {"YearStart": 2021})
    assert len(publish(df, gold, analyses=["trends"])) == 3
    assert_rows_equal(
        gold.reports().read("incomplete_periods"),
        [(2021, "Diabetes", 1, 2, "INCOMPLETE")],
    )


def test_completed_build_does_not_reread_source_files(spark, tmp_path):
    raw_path = write_lines(tmp_path / "raw.csv", CSV_HEADER, make_csv_line())
    for path in (raw_path, str(tmp_path / "no such delivery")):
        gold_tables = build_gold_layer(
            spark, path, f"{tmp_path}/gold", analyses=["trends"], build_id="a"
        )
        assert gold_tables["fact_state_trends"].count() == 1


def test_release_becomes_current_only_when_complete(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path))
    releases.publish(observations(spark, {}, group("Age", "65+")))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    updated_df = observations(spark, {}, {}, group("Gender", "Male"))
    with patch.object(star, "dim_year", side_effect=OSError), pytest.raises(OSError):
        releases.publish(updated_df)
    assert releases.open() == releases.open(1)
    with pytest.raises(LookupError):
        releases.open(2)

    assert releases.publish(updated_df) == 2 and releases.open() == releases.open(2)
    assert initial_mtimes == get_data_file_mtimes(releases.open(1).path)
    changes = {row[0]: row[1:] for row in releases.compare(1, 2).collect()}
    assert changes["fact_observations"] == (2, 3, 2, 1)
    assert (changes["fact_disparities_pivot"], changes["dim_year"]) == (
        (1, 1, 1, 1),
        (1, 1, 0, 0),
    )
