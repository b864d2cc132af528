"""Edge case tests for the additional analyses, using inputs small enough to verify by hand."""

from tests.compare import assert_rows_equal, assert_rows_approx_equal
from tests.rows import RISK_FIELDS, make_area_series, group, observations, table
from vitalmart.operators import comparisons, disparities, quality, risk, series, spatial
from vitalmart.operators.outliers import value_outliers


def test_outliers_strictly_exceed_six_median_absolute_deviations(spark):
    groups = {
        "judged": [0.6] * 5
        + [0.7] * 2
        + [0.8] * 5
        + [0.1, 1.3, 0.09, 1.31, -1e30, 1e30],
        "too few": [0.6, 0.7, 0.8] * 2 + [0.6, 0.7, 99.0],
        "no deviation": [0.7] * 10 + [99.0],
    }
    rows = [
        {"Question": name, "DataValue": v}
        for name, values in groups.items()
        for v in values
    ]
    outliers_df = value_outliers(observations(spark, *rows))
    expected = [(value, 0.7, 0.1) for value in (0.09, 1.31, -1e30, 1e30)]
    assert_rows_equal(
        outliers_df.select("DataValue", "GroupMedian", "MedianDeviation"), expected
    )


def test_outlier_detection_is_scale_invariant(spark):
    exponents = [-300, -20, 0, 13, 15, 300]
    rows = [
        {"YearStart": exponent, "DataValue": float(f"{value}e{exponent}")}
        for exponent in exponents
        for value in [2, 3, 4] * 4 + [50]
    ]
    outliers_df = value_outliers(observations(spark, *rows))
    expected = [
        tuple(float(f"{value}e{exponent}") for value in (50, 3, 1))
        for exponent in exponents
    ]
    assert_rows_equal(
        outliers_df.select("DataValue", "GroupMedian", "MedianDeviation"), expected
    )


def test_exact_duplicates_do_not_conflict_but_null_value_mismatch_does(spark):
    exact_duplicates = [{"LocationID": None}] * 3
    df = observations(
        spark, *exact_duplicates, {}, {"DataValue": None}, {"LocationID": 2}
    )
    duplicates_df = quality.find_duplicate_measurements(df).select(
        "LocationID", "RowCount", "IsConflict"
    )
    assert_rows_equal(duplicates_df, [(None, 3, False), (1, 2, True)])


def test_tied_states_share_rank_and_rank_change_is_null_after_year_gap(spark):
    means = {
        2019: {"AA": 1, "BB": 2},
        2020: {"AA": 3, "BB": 3.004, "CC": 1},
        2022: {"AA": 1},
    }
    rows = [
        {"YearStart": year, "LocationAbbr": state, "DataValue": value}
        for year, states in means.items()
        for state, value in states.items()
    ]
    ranks_df = comparisons.state_rankings(observations(spark, *rows)).filter(
        "YearStart > 2019"
    )
    assert_rows_equal(
        ranks_df.select("YearStart", "LocationAbbr", "StateRank", "RankChange"),
        [
            (2020, "AA", 1, 1),
            (2020, "BB", 1, 0),
            (2020, "CC", 3, None),
            (2022, "AA", 1, None),
        ],
    )


def test_unchanged_value_or_missing_year_ends_streak(spark):
    two_streaks = dict(enumerate([9, 8, 7, 6, 6, 5, 4, 3, 2], start=2014))
    with_year_gap = {2014: 9, 2015: 8, 2017: 7, 2018: 6, 2019: 5}
    series_df = make_area_series(spark, {1: two_streaks, 2: with_year_gap})
    indicators_df = table(
        spark, "indicators", [{"Question": "Q", "HigherIsWorse": False}]
    )
    expected = [(1, "Q", 2014, 2017, 9, 6, 3), (1, "Q", 2018, 2022, 6, 2, 4)]
    assert_rows_equal(series.find_worsening_streaks(series_df, indicators_df), expected)


def test_interpolates_gaps_of_up_to_three_years(spark):
    filled_df = series.interpolate_gaps(
        make_area_series(spark, {1: {2010: 1, 2014: 9, 2019: 0}})
    )
    interpolated_df = filled_df.filter("IsFilled").select("YearStart", "AreaValue")
    assert_rows_approx_equal(interpolated_df, [(2011, 3), (2012, 5), (2013, 7)])


def test_yoy_changes_do_not_overflow_at_int32_year_bounds(spark):
    series_df = make_area_series(spark, {1: {-(2**31): 1, 2020: 2, 2**31 - 1: 3}})
    changes_df = series.compute_yoy_changes(series_df).select(
        "PrevYearValue", "MovingAvg"
    )
    assert_rows_equal(changes_df, [(None, 1.0), (None, 2.0), (None, 3.0)])


def test_confidence_intervals_sharing_an_endpoint_are_not_significantly_different(
    spark,
):
    def make_limits(low, high):
        return {"LowConfidenceLimit": low, "HighConfidenceLimit": high}

    intervals = [
        (6.0, 7.0),
        (6.1, 7.0),
        (1.0, 3.0),
        (1.0, 2.9),
        (9.0, 8.0),
        (None, 1.0),
    ]
    groups = [group("Age", "65+", **make_limits(*interval)) for interval in intervals]
    df = observations(spark, make_limits(3.0, 5.0), make_limits(4.0, 6.0), *groups)
    assert_rows_equal(
        disparities.count_significant_differences(df),
        [("Diagnosed", "Age", "65+", 4, 1, 1)],
    )


def test_missing_risk_falls_back_to_state_year_then_global_mean(spark):
    other_state = {"LocationID": 9, "LocationAbbr": "BB", "DataValue": 8.0}
    risks = [
        RISK_FIELDS,
        RISK_FIELDS | {"LocationID": 2, "DataValue": 3.0},
        RISK_FIELDS | other_state,
    ]
    df = observations(spark, *risks, {}, {"LocationID": None}, {"YearStart": None})
    enriched_df = risk.enrich_conditions_with_risk(df).select("RiskValue", "RiskSource")
    assert_rows_equal(
        enriched_df, [(1.0, "area"), (2.0, "state_year"), (4.0, "global")]
    )


def test_area_at_threshold_is_not_a_hotspot_and_splits_cluster(spark):
    values = [3.31, 3.31, 3.3, 3.31, 1.77]
    rows = [
        {"LocationID": area, "DataValue": value} for area, value in enumerate(values)
    ]
    borders_df = table(
        spark, "borders", [{"LocationID": n + 1, "NeighborID": n} for n in range(4)]
    )
    clusters_df = spatial.hotspot_clusters(observations(spark, *rows), borders_df)
    expected = [(0, 0, 2), (1, 0, 2), (3, 3, 1)]
    assert_rows_equal(
        clusters_df.select("LocationID", "ClusterID", "ClusterSize"), expected
    )
