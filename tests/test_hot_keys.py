"""Tests for the large-table and skew-handling code paths, triggered by lowering the limits."""

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import lit, repeat, spark_partition_id

from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    to_multiset,
    get_physical_plan,
)
from tests.rows import make_df
from vitalmart.limits import (
    BORDERS_PER_AREA,
    BROADCAST_BYTES,
    EDGES_PER_TASK,
    PAIRS_PER_TASK,
    ROWS_PER_GROUP,
)
from vitalmart.operators import ordered
from vitalmart.operators.borders import Borders
from vitalmart.operators.pairing import join_many_to_many
from vitalmart.queries.catalog import discover_queries
from vitalmart.skew import find_hot_keys, lookup

# Maps each query to a marker that appears in its final plan only on the hot-key path. Queries
# that return a materialized table have no such marker.
SKEW_PLAN_MARKERS = {
    "area_inequality": "_Salt",
    "burden_index": "_Salt",
    "condition_risk_filled": "_Salt",
    "conflicting_measurements": "_Salt",
    "fact_risk_condition_pairs": "_LeftStrip",
    "gold_csv_export": "",
    "hotspot_clusters": "_Salt",
    "indicator_cooccurrence": "",
    "lagged_risk_correlation": "_Salt",
    "location_id_recovery": "",
    "location_successors": "_Salt",
    "next_year_forecast": "_Salt",
    "observation_validation": "",
    "observations_merge": "",
    "quality_disparities_report": "_Salt",
    "revision_history": "",
    "risk_quintile_gradient": "SortMergeJoin",
    "silver_observations": "",
    "small_area_shrinkage": "_Salt",
    "spatial_autocorrelation": "_Share",
    "state_trends_refresh": "",
    "stratified_review_sample": "_Salt",
    "stream_value_jumps": "",
    "subgroup_significance": "_Salt",
    "trend_vintages": "_Salt",
    "value_outliers": "_Salt",
    "withheld_value_imputation": "_Salt",
}


def session_with_limits(spark, limits):
    """Create a session with the given limits and partition coalescing off, to mimic large data."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    for limit, value in limits.items():
        session.conf.set(limit.option, value)
    return session


def collect_with_max_task_share(df):
    """Return the rows as a multiset and the fraction produced by the largest final-stage task."""
    rows = list(to_multiset(df.withColumn("Task", spark_partition_id())).elements())
    max_task_rows = max(Counter(row[-1] for row in rows).values())
    return Counter(row[:-1] for row in rows), max_task_rows / len(rows)


@pytest.fixture(scope="module")
def under_low_limits(spark, data):
    limits = {
        BROADCAST_BYTES: 0,
        ROWS_PER_GROUP: 4,
        PAIRS_PER_TASK: 3000,
        EDGES_PER_TASK: 4,
    }
    limits[BORDERS_PER_AREA] = 4

    def run_query(query):
        df = discover_queries()[query](
            session_with_limits(spark, limits), data["awkward"]
        )
        return df.toArrow(), get_physical_plan(df)

    pool = ThreadPoolExecutor(4)
    yield {query: pool.submit(run_query, query) for query in SKEW_PLAN_MARKERS}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "query, tables", [(query, "awkward") for query in SKEW_PLAN_MARKERS]
)
def test_low_limits_change_plan_but_not_result(under_low_limits, query, result):
    actual, plan = under_low_limits[query].result()
    assert_tables_equal(actual, result)
    assert SKEW_PLAN_MARKERS[query] in plan


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, how, null_safe):
    session = session_with_limits(spark, {BROADCAST_BYTES: 0, ROWS_PER_GROUP: 10})
    keys = ["hot", "hot and absent", None] * 40 + ["rare", "absent"]
    entries = [("hot", 1), ("hot", 2), (None, 3), ("rare", 4), ("unused", 5)]
    expected = []
    for key in keys:
        matches = [entry for entry in entries if entry[0] == key and (key or null_safe)]
        expected += {
            "inner": matches,
            "left": matches or [(key, None)],
            "left_semi": [(key,)] if matches else [],
            "left_anti": [] if matches else [(key,)],
        }[how]
    df = make_df(session, "Key string", zip(keys))
    lookup_df = make_df(session, "Key string, Value int", entries)
    assert_rows_equal(lookup(df, lookup_df, ["Key"], how, null_safe), expected)


def test_lookup_distributes_duplicate_rows_across_tasks(spark):
    session = session_with_limits(spark, {BROADCAST_BYTES: 0, ROWS_PER_GROUP: 1000})
    df = session.range(6400, numPartitions=16).selectExpr(
        "if(id % 10 = 0, id, 0) AS id"
    )
    actual, max_task_share = collect_with_max_task_share(
        lookup(df, session.range(6400), ["id"])
    )
    assert actual == to_multiset(df)
    assert max_task_share < 0.4


def test_broadcast_decision_uses_uncompressed_size(spark):
    session = session_with_limits(spark, {BROADCAST_BYTES: 100_000})

    def get_lookup_plan(text_length):
        lookup_df = session.range(100).withColumn("Text", repeat(lit("a"), text_length))
        return get_physical_plan(lookup(session.range(1000), lookup_df, ["id"]))

    assert "BroadcastHashJoin" in get_lookup_plan(500)
    assert "Broadcast" not in get_lookup_plan(1500)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    assert "Broadcast" not in get_lookup_plan(500)


def test_ordered_scans_are_correct_across_hot_key_block_boundaries(spark):
    rng = random.Random(0)
    sizes = {"busy": 300, None: 200, "quiet": 5, "single": 1}
    groups = {
        key: [rng.randrange(-9, 10) for _ in range(size)] for key, size in sizes.items()
    }
    expected = [
        (
            key,
            position,
            value,
            sum(values[:position]),
            sum(values),
            prev_value,
            next_value,
        )
        for key, values in groups.items()
        for position, (value, prev_value, next_value) in enumerate(
            zip(values, [None, *values], [*values[1:], None])
        )
    ]
    session = session_with_limits(spark, {ROWS_PER_GROUP: 50})
    shuffled_rows = rng.sample([row[:3] for row in expected], len(expected))
    df = make_df(session, "Key string, Place int, Value bigint", shuffled_rows)
    hot_keys = find_hot_keys(df, ["Key"])
    assert_rows_equal(hot_keys.rows, [("busy",), (None,)])
    assert_rows_equal(find_hot_keys(df, ["Key"], most=1).rows, [("busy",)])
    scans = {
        "Before": ordered.exclusive_prefix_sum("Value"),
        "All": ordered.group_sum("Value"),
        "Previous": ordered.lag_value("Value"),
        "Following": ordered.lead_value("Value"),
    }
    scanned_df = ordered.apply_ordered_scans(df, ["Key"], ["Place"], scans, hot_keys)
    actual, max_task_share = collect_with_max_task_share(scanned_df)
    assert actual == Counter(expected)
    assert max_task_share < 0.2


@pytest.mark.parametrize("distinct_values", [1, 1000])
def test_many_to_many_join_distributes_all_hot_key_pairs_across_tasks(
    spark, distinct_values
):
    session = session_with_limits(spark, {PAIRS_PER_TASK: 1000})
    sizes = [("hot", 120, 150), ("light", 2, 3), ("alone", 900, 0), (None, 400, 400)]
    left = [(key, n % distinct_values) for key, size, _ in sizes for n in range(size)]
    right = [(key, n % distinct_values) for key, _, size in sizes for n in range(size)]
    pairs_df = join_many_to_many(
        make_df(session, "Key string, Left int", left),
        make_df(session, "Key string, Right int", right),
        ["Key"],
        make_df(session, "Key string, LeftRows bigint, RightRows bigint", sizes),
    )
    actual, max_task_share = collect_with_max_task_share(pairs_df)
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key and key == right_key
    ]
    assert actual == Counter(expected)
    assert max_task_share < 0.25


@pytest.mark.parametrize("hub, end", [(0, "Source"), (4999, "Target")])
def test_border_join_distributes_hub_edges_across_tasks(spark, hub, end):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    areas_df = session.range(5000).withColumnRenamed("id", "LocationID")
    adjacency_df = areas_df.selectExpr(
        "*", f"explode(array({hub}, abs(LocationID - 1))) AS NeighborID"
    )
    area_years_df = areas_df.selectExpr(
        "*", "explode(sequence(2020, 2023)) AS YearStart"
    )
    borders = Borders.of(adjacency_df)
    columns = "Source", "Target", "YearStart"
    actual, max_task_share = collect_with_max_task_share(
        borders.join(area_years_df, end).pairs.select(*columns)
    )
    expected_df = borders.pairs.join(
        area_years_df.withColumnRenamed("LocationID", end), end
    )
    assert actual == to_multiset(expected_df.select(*columns))
    assert max_task_share < 0.25
