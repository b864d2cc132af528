"""End-to-end query tests on small synthetic inputs with hand-calculated expected results."""

import pytest

from tests.compare import assert_rows_equal, assert_rows_approx_equal
from tests.rows import (
    TABLE_SCHEMAS,
    DEFAULT_OBSERVATION,
    RISK_FIELDS,
    group,
    make_revision,
    write_tables,
)
from vitalmart.queries.catalog import discover_queries

AGE_GROUPS = ["18-44", "45-64", "65+"]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, observations, **extra_tables):
        input_tables = {
            "observations": [DEFAULT_OBSERVATION | row for row in observations],
            **extra_tables,
        }
        data_dir = write_tables(
            tmp_path, dict.fromkeys(TABLE_SCHEMAS, []) | input_tables
        )
        return discover_queries()[name](spark, data_dir)

    return run_query


def make_area_observations(values, **overrides):
    """Build one observation per value, with sequential location IDs starting at 1."""
    return [
        {"LocationID": n, "DataValue": v, **overrides}
        for n, v in enumerate(values, start=1)
    ]


def place(location_id, state="AA", name="Alder"):
    return {
        "LocationID": location_id,
        "StateAbbr": state,
        "RegionName": "North",
        "LocationName": name,
    }


def make_population_rows(location_id, counts, year=2020):
    return [
        {
            "LocationID": location_id,
            "YearStart": year,
            "AgeGroup": age,
            "Population": count,
        }
        for age, count in zip(AGE_GROUPS, counts)
    ]


def test_weighted_rates_use_only_registered_areas_with_population(run):
    rates_df = run(
        "population_weighted_rates",
        make_area_observations([10, 20, 40, 99, 99]),
        places=[place(1), place(2), place(3, "BB"), place(4)],
        populations=make_population_rows(1, [100, 200, None])
        + make_population_rows(2, [100])
        + make_population_rows(3, [400])
        + make_population_rows(5, [9]),
    )
    overall_stats = (26.25, 70 / 3, 3, 800)
    assert_rows_approx_equal(
        rates_df.drop("Question", "YearStart"),
        [
            ("state", "North", "AA", 12.5, 15, 2, 400),
            ("state", "North", "BB", 40, 40, 1, 400),
            ("region", "North", None, *overall_stats),
            ("nation", None, None, *overall_stats),
        ],
    )


def test_age_standardization_uses_national_weights_from_standard_year(run):
    age_rates = [("18-44", 8), ("18-44", 12), (" 45-64", 20), ("65+", 40)]
    rows = [group("Age", *age_rate) for age_rate in age_rates] + [
        group("Age", "65+", LocationID=2)
    ]
    populations = (
        make_population_rows(1, [30, 30, 0])
        + make_population_rows(2, [20, None, 20])
        + make_population_rows(1, [999] * 3, year=2019)
    )
    rates_df = run("age_standardized_rates", rows, populations=populations)
    assert_rows_approx_equal(
        rates_df, [(1, "Diagnosed", 2020, 0.5 * 10 + 0.3 * 20 + 0.2 * 40)]
    )


def test_burden_index_averages_signed_z_scores(run):
    rows = [
        row
        for question in "ABCDEU"
        for row in make_area_observations([1, 5], Question=question)
    ]
    indicators = [
        {"Question": question, "HigherIsWorse": question != "E"}
        for question in "ABCDEF"
    ]
    index_df = run(
        "burden_index",
        rows + make_area_observations([3, 3], Question="F"),
        indicators=indicators,
    )
    assert_rows_approx_equal(
        index_df, [(1, 2020, 5, -3 / 5, 1), (2, 2020, 5, 3 / 5, 1)]
    )


def test_noisier_estimates_shrink_further_toward_state_mean(run):
    # Total variance 16 minus the mean sampling variance (of 1, 1 and 4) gives a signal of 14.
    rows = [
        row | {"LowConfidenceLimit": 0.0, "HighConfidenceLimit": width}
        for row, width in zip(
            make_area_observations([6, 10, 14, 99]), [3.92, 3.92, 7.84, 0.0]
        )
    ]
    smoothed_df = run("small_area_shrinkage", rows).select(
        "LocationID", "Reliability", "SmoothedValue"
    )
    expected = [
        (1, 14 / 15, 10 - 4 * 14 / 15),
        (2, 14 / 15, 10),
        (3, 14 / 18, 10 + 4 * 14 / 18),
    ]
    assert_rows_approx_equal(smoothed_df, expected)


def test_morans_i_for_path_graph_with_isolated_area(run):
    # Deviations are -3, -1, 1, 3 and 0; neighbor products are 3, -1 and 3; the variance is 4.
    edges = [(1, 2), (2, 1), (3, 2), (3, 4), (4, 4), (4, 9)]
    borders = [{"LocationID": a, "NeighborID": b} for a, b in edges]
    actual_df = run(
        "spatial_autocorrelation",
        make_area_observations([1, 3, 5, 7, 4]),
        borders=borders,
    )
    assert_rows_approx_equal(actual_df, [("Diagnosed", 2020, 5, 3, 5 / 3 / 4)])


def test_lagged_correlation_joins_risk_and_condition_on_exact_year_lag(run):
    rows = make_area_observations(
        [1, 2, 6], YearStart=2018, **RISK_FIELDS
    ) + make_area_observations([2, 2, 5])
    actual_df = run(
        "lagged_risk_correlation", rows + make_area_observations([7, 7], YearStart=2021)
    )
    assert_rows_approx_equal(
        actual_df,
        [
            ("Diabetes", 2, 3, 9 / (14 * 6) ** 0.5, 1.5 / 3**0.5),
            ("Diabetes", 3, 2, None, None),
        ],
    )


def test_risk_quintiles_group_ties_and_rank_areas_without_condition_data(run):
    rows = make_area_observations(
        [1, 1, 3, 5, 2], **RISK_FIELDS
    ) + make_area_observations([10, 20, 30, 40])
    actual_df = run("risk_quintile_gradient", rows).drop("ConditionTopic", "YearStart")
    assert_rows_equal(actual_df, [(1, 2, 1, 15), (4, 1, 3, 30), (5, 1, 5, 40)])


def test_rollup_subtotals_average_rows_by_canonical_state(run):
    wrong_state_row = {
        "YearStart": 2021,
        "LocationAbbr": "ZZ",
        "LocationDesc": "A",
        "DataValue": 2.0,
    }
    rollup_df = run(
        "star_dashboard_rollup",
        [{}, {}, wrong_state_row, {"LocationID": None, "DataValue": 6}],
    )
    assert_rows_equal(
        rollup_df.drop("Topic"),
        [
            ("state_year", "AA", 2020, 1.0, 2, 1),
            ("state_year", "AA", 2021, 2.0, 1, 1),
            ("state_year", None, 2020, 6.0, 1, 0),
            ("state", "AA", None, 1.33, 3, 1),
            ("state", None, None, 6.0, 1, 0),
            ("year", None, 2020, 2.67, 3, 1),
            ("year", None, 2021, 2.0, 1, 1),
            ("all", None, None, 2.5, 4, 1),
        ],
    )


def test_integrity_check_counts_orphans_ambiguous_facts_and_unused_members(run):
    suppressed_row = {
        "LocationID": 2,
        "YearStart": 2021,
        "Question": "Other",
        "DataValue": None,
    }
    assert_rows_equal(
        run(
            "star_integrity_check",
            [{}, group("Gender", "male", LocationID=None), suppressed_row],
        ),
        [
            ("location", 2, 1, 0, 1),
            ("year", 2, 0, 0, 1),
            ("question", 2, 0, 0, 1),
            ("topic", 2, 0, 2, 0),
            ("stratification", 2, 0, 0, 0),
            ("demographic", 2, 2, 0, 1),
        ],
    )


def test_silver_normalizes_labels_and_takes_median_of_distinct_valid_values(run):
    values = [1.0, 1.0, 1.0, 4.0, None, -1.0]
    rows = [{"DataValue": value} for value in values] + [{"Question": " DIAGNOSED"}]
    indicators = [{"Question": "Diagnosed", "Topic": "Sugar", "LowestAllowed": 0.0}]
    silver_df = run(
        "silver_observations", [*rows, {"LocationID": None}], indicators=indicators
    )
    columns = (
        "Question",
        "LocationDesc",
        "Topic",
        "DataValue",
        "ValueCount",
        "SourceRows",
    )
    assert_rows_equal(
        silver_df.select(*columns), [("Diagnosed", None, "Sugar", 2.5, 2, 7)]
    )


def test_vintage_includes_only_revisions_received_to_date(run):
    revisions = [
        make_revision(1, 5.0, issued=9),
        make_revision(2, 9.0, issued=1, received=24 * 40),
        make_revision(3, "delete", issued=24 * 100),
    ]
    vintages_df = run(
        "trend_vintages", make_area_observations([1, 2]), revisions=revisions
    )
    columns = (
        "month(VintageMonth)",
        "TotalRecords",
        "NationalAvgPrevalence",
        "Restatement",
    )
    assert_rows_equal(
        vintages_df.selectExpr(*columns),
        [(1, 2, 3.5, 2), (2, 2, 3.5, 2), (4, 1, 2, 0.5)],
    )


def test_location_recovery_matches_within_state_and_leaves_ties_unresolved(run):
    lookup_keys = [("AA", " ALDER"), (None, "Alder"), ("AA", "Al"), ("CC", "Alder")]
    rows = [
        {"LocationID": None, "LocationAbbr": state, "LocationDesc": name}
        for state, name in lookup_keys
    ]
    places = [
        place(1, name="Alderton"),
        place(2, "BB", "Alderton"),
        place(3, name="Birch"),
    ]
    assert_rows_equal(
        run("location_id_recovery", rows, places=places).drop("RowCount"),
        [
            ("AA", " ALDER", 1, 0.5, 1),
            (None, "Alder", None, 0.5, 2),
            ("AA", "Al", None, None, 0),
            ("CC", "Alder", None, None, 0),
        ],
    )


def test_decomposition_splits_interaction_between_growth_and_rate_effects(run):
    rates = {2020: 10, 2021: 20}
    rows = [
        group("Age", age, rate, YearStart=year)
        for year, rate in rates.items()
        for age in AGE_GROUPS
    ]
    populations = make_population_rows(1, [100] * 3) + make_population_rows(
        1, [200] * 3, year=2021
    )
    effects_df = run(
        "case_change_decomposition", rows, populations=populations, places=[place(1)]
    )
    assert_rows_approx_equal(
        effects_df, [("AA", "Diagnosed", 2021, 1, 30, 120, 45, 0, 45)]
    )


def test_inequality_of_three_areas_in_two_states(run):
    # The weighted mean is 4, the variance is 4.5, and the state means are 2 and 6.
    actual_df = run(
        "area_inequality",
        make_area_observations([1, 3, 6]),
        places=[place(1), place(2), place(3, "BB")],
        populations=make_population_rows(1, [1])
        + make_population_rows(2, [1])
        + make_population_rows(3, [2]),
    )
    mean_abs_diff = 2 * (2 + 2 * 5 + 2 * 3) / 16
    assert_rows_approx_equal(
        actual_df, [("Diagnosed", 2020, 3, 1, 6, mean_abs_diff / 8, 4 / 4.5)]
    )


def test_indicators_with_same_worst_quartile_cooccur(run):
    rows = [
        row
        for question in "ABC"
        for row in make_area_observations(range(40), Question=question)
    ]
    indicators = [
        {"Question": question, "HigherIsWorse": question != "C"} for question in "ABC"
    ]
    actual_df = run("indicator_cooccurrence", rows, indicators=indicators)
    assert_rows_equal(actual_df, [("A | B", 2, 10, 0.25, 4.0)])
