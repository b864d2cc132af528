"""Tests for applying revisions to stored tables despite out-of-order data, replays and failures."""

import re
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from tests.compare import assert_rows_equal, to_multiset, get_physical_plan
from tests.files import get_data_file_mtimes
from tests.rows import timestamp_at_hour, observations, make_revision, revisions
from vitalmart.operators.revisions import build_version_history
from vitalmart.plans.stored_facts import RevisedTable, YearlyFactTable
from vitalmart.plans.trend_refresh import IncrementalTrendTable
from vitalmart.sources import tables


def test_merge_applies_upserts_and_deletes_and_ignores_stale_revisions(spark, tmp_path):
    target = RevisedTable(spark, str(tmp_path))
    initial_rows = [{"LocationID": area} for area in (1, 1, 2, 2, 3, 3, None)]
    target.create_once(
        observations(spark, *initial_rows, {"LocationID": 9, "YearStart": 2019})
    )
    initial_mtimes = get_data_file_mtimes(tmp_path)
    changes = [
        make_revision(11, 5.0, issued=20),
        make_revision(12, 6.0, issued=20),
        make_revision(13, "delete", LocationID=2),
        make_revision(14, None, LocationID=4),
        make_revision(15, "delete", LocationID=5),
    ]
    target.merge(revisions(spark, *changes))
    merged_mtimes = get_data_file_mtimes(tmp_path)

    stale_changes = [
        make_revision(area, 9.0, received=99, LocationID=area) for area in (1, 2, 5)
    ]
    target.merge(revisions(spark, *changes))
    target.merge(revisions(spark, *stale_changes))
    assert_rows_equal(
        target.read().select("LocationID", "DataValue", "RevisionID"),
        [(1, 6.0, 12), (4, None, 14), *[(area, 1.0, None) for area in (3, 3, 9, None)]],
    )
    assert get_data_file_mtimes(tmp_path) == merged_mtimes
    assert initial_mtimes.items() < merged_mtimes.items()


def test_merge_writes_at_most_one_row_per_revision(spark, data, tmp_path):
    target = RevisedTable(spark, str(tmp_path))
    target.create_once(tables.observations(spark, data["medium"]))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    target.merge(tables.revisions(spark, data["medium"]).limit(100))
    written_files = [
        path
        for path, _ in get_data_file_mtimes(tmp_path).items() - initial_mtimes.items()
    ]
    assert 0 < sum(pq.read_metadata(path).num_rows for path in written_files) <= 100
    merged_rows = to_multiset(target.read())
    target.compact()
    assert to_multiset(
        target.read()
    ) == merged_rows and "Join" not in get_physical_plan(target.read())


def test_refresh_pushes_year_and_area_filters_down_to_source_scan(
    spark, data, tmp_path, written_plans
):
    df = tables.observations(spark, data["awkward"])
    trends = IncrementalTrendTable(spark, str(tmp_path))
    trends.publish(df)
    token = written_plans.set(plans := [])
    trends.refresh(df, revisions(spark, make_revision(1, 2.0, LocationID=7)))
    written_plans.reset(token)
    [pushed_filters] = set(
        re.findall(r"observations.parquet]\nPushedFilters: (.*)", "".join(plans))
    )
    assert (
        "EqualTo(LocationID,7)" in pushed_filters
        and "EqualTo(YearStart,2020)" in pushed_filters
    )


def test_reload_year_deduplicates_and_leaves_other_partitions_unchanged(
    spark, tmp_path
):
    other_year_rows = [{"YearStart": year} for year in (2019, 2019, None)]
    df = observations(spark, {}, {}, {"DataSource": "Clinic"}, *other_year_rows)
    facts = YearlyFactTable(spark, str(tmp_path))
    facts.create_once(df)
    other_year_mtimes = get_data_file_mtimes(tmp_path / "Year=2019")
    for _ in range(2):
        facts.reload_year(df, 2020)
        assert_rows_equal(
            facts.read().groupBy("Year").count(), [(2020, 2), (2019, 2), (None, 1)]
        )
    facts.reload_year(observations(spark, *other_year_rows), 2020)
    assert_rows_equal(facts.read().groupBy("Year").count(), [(2019, 2), (None, 1)])
    assert get_data_file_mtimes(tmp_path / "Year=2019") == other_year_mtimes


def test_refresh_updates_next_year_yoy_change_and_removes_empty_groups(spark, tmp_path):
    values = {2019: 1.0, 2020: 2.0, 2021: 4.0}
    df = observations(
        spark, *[{"YearStart": y, "DataValue": v} for y, v in values.items()]
    )
    trends = IncrementalTrendTable(spark, str(tmp_path))
    trends.publish(df)

    def refresh_and_read(*changes):
        trends.refresh(df, revisions(spark, *changes))
        return trends.read().select("LocationAbbr", "YearStart", "YoY_Change")

    assert_rows_equal(
        refresh_and_read(make_revision(5, 3.5)),
        [("AA", 2019, None), ("AA", 2020, 2.5), ("AA", 2021, 0.5)],
    )

    second_batch = make_revision(6, "delete"), make_revision(
        7, 1.0, YearStart=2019, LocationAbbr="BB"
    )
    fail_after_journal_write = patch.object(
        IncrementalTrendTable, "_from_journal", side_effect=OSError
    )
    with fail_after_journal_write, pytest.raises(OSError):
        refresh_and_read(*second_batch)
    assert_rows_equal(
        refresh_and_read(*second_batch), [("BB", 2019, None), ("AA", 2021, None)]
    )

    refreshed_mtimes = get_data_file_mtimes(tmp_path)
    refresh_and_read(
        make_revision(4, 9.0, received=50), make_revision(5, 3.5), *second_batch
    )
    assert get_data_file_mtimes(tmp_path) == refreshed_mtimes


def test_version_is_valid_until_next_change_including_delete_at_same_timestamp(spark):
    changes = [
        make_revision(1, 2.0),
        make_revision(2, None),
        make_revision(3, "delete", issued=2),
    ]
    history_df = build_version_history(
        revisions(spark, make_revision(9, 2.0, received=0), *changes, *changes)
    )
    assert_rows_equal(
        history_df.select(
            "RevisionID", "VersionNo", "ValidFrom", "ValidTo", "IsCurrent"
        ),
        [
            (1, 1, timestamp_at_hour(1), timestamp_at_hour(2), False),
            (2, 2, timestamp_at_hour(2), timestamp_at_hour(2), False),
            (9, 3, timestamp_at_hour(9), None, True),
        ],
    )
