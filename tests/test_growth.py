"""Scalability tests for shuffle volume and per-task data size, which limit table growth."""

import random
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.compare import assert_matches_sql, assert_rows_equal, to_multiset
from tests.files import get_data_file_mtimes
from tests.rows import (
    DEFAULT_OBSERVATION,
    make_df,
    observations,
    make_revision,
    revisions,
    table,
    write_tables,
)
from tests.shuffles import measure_shuffle
from vitalmart import skew
from vitalmart.models.imputation import impute_cells
from vitalmart.operators.name_matching import recover_area_ids
from vitalmart.operators.silver import deduplicate_measurements
from vitalmart.operators.vintages import trend_vintages
from vitalmart.plans.intake import validate_observations
from vitalmart.plans.stored_facts import RevisedTable, YearlyFactTable
from vitalmart.plans.trend_refresh import IncrementalTrendTable
from vitalmart.queries import quality

AREAS, REVISED = 20_000, 200


@pytest.fixture
def session(spark):
    return spark.newSession()


@pytest.fixture
def figures(session):
    """One observation per area, each with a value of 1."""
    return observations(session, *[{"LocationID": area} for area in range(AREAS)])


@pytest.fixture
def large_batch(session):
    """A revision batch that exceeds the broadcast threshold and raises the mean value to 2."""
    session.conf.set("spark.vitalmart.broadcastBytes", 5000)
    return revisions(
        session, *[make_revision(n, 101.0, LocationID=n) for n in range(REVISED)]
    )


def test_name_matching_with_common_token_does_not_shuffle_all_pairs(session):
    areas = range(1000, 1400)
    place_rows = [
        dict(LocationID=n, LocationName=f"<{n}> County", StateAbbr="AA") for n in areas
    ]
    missing_id_rows = [
        dict(LocationID=None, LocationDesc=f"<{n}> Count") for n in areas
    ]
    df = observations(session, *missing_id_rows)
    places_df = table(session, "places", place_rows)
    actual, shuffle_metrics = measure_shuffle(
        session, lambda: recover_area_ids(df, places_df)
    )
    assert_rows_equal(
        actual.select("LocationDesc", "MatchedID"), [(f"<{n}> Count", n) for n in areas]
    )
    assert shuffle_metrics["rows"] < 20 * len(areas)


@pytest.mark.parametrize("names_per_task", [2, 1000])
def test_name_matching_finds_best_matches_and_ties_across_tiles(
    session, tmp_path, names_per_task
):
    session.conf.set("spark.vitalmart.namesPerTask", names_per_task)
    rng = random.Random(0)

    def random_name():
        return "".join(rng.choices("aAbé ", k=rng.randrange(1, 9)))

    reference_names = [(rng.choice(["AA", "BB"]), random_name()) for _ in range(80)]
    names_to_match = [
        (rng.choice(["AA", "BB", "CC", None]), random_name()) for _ in range(80)
    ]
    reference_names += [("AA", "xyxy"), ("AA", "yxyx"), ("AA", "xyxyx")]
    input_tables = {
        "places": [
            dict(LocationID=area, StateAbbr=state, LocationName=name)
            for area, (state, name) in enumerate(reference_names)
        ],
        "observations": [
            DEFAULT_OBSERVATION
            | dict(LocationID=None, LocationAbbr=state, LocationDesc=name)
            for state, name in [*names_to_match, ("AA", "xyxy")]
        ],
    }
    data_dir = write_tables(tmp_path, input_tables)
    actual = quality.location_id_recovery(session, data_dir)
    assert_matches_sql(actual, quality.LOCATION_ID_RECOVERY_SQL, data_dir)


@pytest.mark.parametrize(
    "how, null_safe",
    [("inner", False), ("left", False), ("semi", True), ("anti", True)],
)
def test_sparse_lookup_matches_regular_lookup(session, how, null_safe):
    df = make_df(session, "Key int", zip([None, None, 7, *range(300)]))
    entries = [(key, 1) for key in [None, 7, 2**40, *range(0, 300, 7)]]
    lookup_table = skew.SizedTable(
        make_df(session, "Key bigint, Value int", entries), 1000
    )
    expected = to_multiset(skew.lookup(df, lookup_table, ["Key"], how, null_safe))
    session.conf.set("spark.vitalmart.broadcastBytes", 50)
    assert (
        to_multiset(skew.sparse_lookup(df, lookup_table, ["Key"], how, null_safe))
        == expected
    )


def test_large_refresh_does_not_shuffle_unrevised_rows(
    session, figures, large_batch, tmp_path
):
    unrevised_rows = [
        {"LocationID": n % REVISED, "DataSource": "Clinic"}
        for n in range(REVISED, AREAS)
    ]
    df = figures.filter(f"LocationID < {REVISED}").union(
        observations(session, *unrevised_rows)
    )
    trends = IncrementalTrendTable(session, str(tmp_path))
    trends.publish(df)
    actual, shuffle_metrics = measure_shuffle(
        session, lambda: trends.refresh(df, large_batch) or trends.read()
    )
    assert_rows_equal(
        actual.select("YearlyAvgPrevalence", "RecordCount"), [(2.0, AREAS)]
    )
    assert shuffle_metrics["rows"] < 15 * REVISED


@pytest.mark.parametrize("chosen, used", [(None, "16"), ("3", "3")])
def test_validation_writes_once_with_concurrent_writers_and_restores_config(
    session, tmp_path, chosen, used
):
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    original_save = DataFrameWriter.save
    writer_limits = []
    session.conf.unset(conf_key)
    if chosen:
        session.conf.set(conf_key, chosen)

    def save_spy(writer, path, *args, **kwargs):
        if str(tmp_path) in path:
            writer_limits.append(session.conf.get(conf_key))
        original_save(writer, path, *args, **kwargs)

    with patch.object(DataFrameWriter, "save", save_spy):
        validation = validate_observations(
            observations(session, *[{}, {"LocationID": 2}] * 50),
            table(session, "places", [{"LocationID": 1, "StateAbbr": "AA"}]),
            table(session, "indicators", [DEFAULT_OBSERVATION]),
            str(tmp_path),
        )
    assert (validation.accepted_rows, validation.rows_per_reason) == (
        50,
        {"unknown_location": 50},
    )
    assert writer_limits == [used]
    assert session.conf.get(conf_key, None) == chosen


def test_large_merge_does_not_shuffle_unrevised_rows(
    session, figures, large_batch, tmp_path
):
    target = RevisedTable(session, str(tmp_path))
    target.create_once(figures)
    actual, shuffle_metrics = measure_shuffle(
        session, lambda: target.merge(large_batch) or target.read()
    )
    expected = [(area, 101.0 if area < REVISED else 1.0) for area in range(AREAS)]
    assert_rows_equal(actual.select("LocationID", "DataValue"), expected)
    assert shuffle_metrics["rows"] < 15 * REVISED


def test_bounded_aggregation_does_not_split_groups_or_shuffle_hot_key_rows(session):
    session.conf.set("spark.vitalmart.rowsPerTask", 1000)
    session.conf.set("spark.vitalmart.rowsPerGroup", 100)
    df = make_df(session, "Key int", zip([None, -1] * 4000 + [*range(100)] * 2))
    counts_df = skew.aggregate_in_bounded_tasks(
        df, ["Key"], lambda subset_df: subset_df.groupBy("Key").count()
    )
    actual, shuffle_metrics = measure_shuffle(session, lambda: counts_df)
    assert_rows_equal(
        actual, [(None, 4000), (-1, 4000), *[(key, 2) for key in range(100)]]
    )
    assert shuffle_metrics["rows"] < 1000


def test_deduplication_shuffles_text_columns_only_for_duplicates(session, figures):
    duplicates_df = observations(
        session, {"DataValue": 4.0, "Question": " DIAGNOSED"}, {}
    )
    input_dfs = (
        figures.union(duplicates_df),
        table(session, "places", []),
        table(session, "indicators", []),
    )
    actual, shuffle_metrics = measure_shuffle(
        session, lambda: deduplicate_measurements(*input_dfs)
    )
    expected = [
        (1, 2.5, 2, 3),
        *[(area, 1.0, 1, 1) for area in range(AREAS) if area != 1],
    ]
    assert_rows_equal(
        actual.select("LocationID", "DataValue", "ValueCount", "SourceRows"), expected
    )
    assert shuffle_metrics["bytes"] < 32 * AREAS


def test_vintages_of_large_feed_do_not_shuffle_unrevised_rows(
    session, figures, large_batch
):
    actual, shuffle_metrics = measure_shuffle(
        session, lambda: trend_vintages(figures, large_batch)
    )
    columns = "TotalRecords", "NationalAvgPrevalence", "Restatement"
    assert_rows_equal(actual.select(*columns), [(AREAS, 2.0, 1.0)])
    assert shuffle_metrics["rows"] < 15 * REVISED


def test_reload_year_deduplicates_with_bounded_task_size(session, figures, tmp_path):
    session.conf.set("spark.vitalmart.rowsPerTask", 1000)
    facts = YearlyFactTable(session, str(tmp_path))
    facts.reload_year(figures.union(figures), 2020)
    assert_rows_equal(facts.read().select("LocationID"), zip(range(AREAS)))
    assert (
        max(pq.read_metadata(path).num_rows for path in get_data_file_mtimes(tmp_path))
        < 1000
    )


def test_imputation_averages_cells_with_bounded_task_size(session, figures):
    session.conf.set("spark.vitalmart.rowsPerTask", 1000)
    actual = impute_cells(figures)
    assert_rows_equal(
        actual.select("LocationID", "Estimate"), [(n, 1.0) for n in range(0, AREAS, 10)]
    )
    file_metadata = [pq.read_metadata(path) for path in actual.inputFiles()]
    assert (
        max(meta.num_rows for meta in file_metadata if "Actual" in meta.schema.names)
        < 1200
    )
