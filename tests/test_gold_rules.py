"""Tests for the gold tables' business rules, using inputs that can be verified by hand."""

from datetime import date

from tests.compare import assert_rows_equal, assert_rows_approx_equal
from tests.rows import RISK_FIELDS, group, observations
from vitalmart.operators import disparities, locations, risk, star, trends
from vitalmart.settings import Settings

SINGLE_PAIR_SETTINGS = Settings(min_state_pairs=1)


def state_trends(df, **overrides):
    totals_df = trends.compute_state_totals(df)
    return trends.state_trends(
        totals_df, trends.compute_period_totals(totals_df), Settings(**overrides)
    )


def make_risk_condition_pairs(spark, *points):
    """Build a summary of both join sides with one area per (risk, condition) point."""
    rows = []
    for area, (risk_value, condition_value) in enumerate(points):
        rows.append(RISK_FIELDS | {"LocationID": area, "DataValue": risk_value})
        rows.append({"LocationID": area, "DataValue": condition_value})
    return risk.summarize_join_sides(observations(spark, *rows))


def test_dim_location_takes_name_and_state_from_top_ranked_row(spark):
    name_variants = [
        (1, "A very long name", None),
        (1, "Short", "AA"),
        (2, "Ab", "AA"),
        (2, "Aa", "ZZ"),
        (3, None, "AA"),
        (3, "", None),
        (4, None, None),
        (None, "Nowhere", "AA"),
    ]
    columns = "LocationID", "LocationDesc", "LocationAbbr"
    df = observations(
        spark, *[dict(zip(columns, variant)) for variant in name_variants]
    )
    expected = [
        ("1", "Short", "AA"),
        ("2", "Aa", "ZZ"),
        ("3", "", None),
        ("4", "4", None),
    ]
    assert_rows_equal(star.dim_location(df), expected)


def test_dim_year_date_is_null_unless_year_has_four_digits(spark):
    invalid_years = [None, 999, 10_000, -(2**31)]
    df = observations(spark, {}, {}, *[{"YearStart": year} for year in invalid_years])
    expected = [(2020, date(2020, 1, 1), 2020)] + [
        (year, None, None) for year in invalid_years
    ]
    assert_rows_equal(star.dim_year(df), expected)


def test_missing_data_flag_uses_rounded_rate(spark):
    areas_df = spark.range(5000, 5003).selectExpr(
        "id AS LocationID", "'Diabetes' AS Topic"
    )
    df = areas_df.selectExpr("*", "explode(sequence(1, 25000)) AS Row").selectExpr(
        "*", "if(Row > LocationID, 1D, NULL) AS DataValue"
    )
    rates_df = locations.compute_missing_rates(df).drop(
        "LocationID", "Topic", "TotalRows"
    )
    assert_rows_equal(
        rates_df, [(5000, 20.0, False), (5001, 20.0, False), (5002, 20.01, True)]
    )


def test_missing_data_flag_is_shared_by_name_variants_and_null_without_location(spark):
    null_value_row = {"LocationDesc": "ALDER", "DataValue": None}
    variants_df = locations.summarize_by_name_variant(
        observations(spark, {}, null_value_row, {"LocationID": None})
    )
    assert_rows_equal(
        locations.flag_averages(variants_df).drop("Topic", "LocationAbbr"),
        [
            (1, "Alder", 1.0, 50.0, True),
            (1, "ALDER", None, 50.0, True),
            (None, "Alder", 1.0, None, None),
        ],
    )


def test_yoy_changes_use_rounded_means_and_span_gaps_unless_strict_calendar(spark):
    values = {2015: 0.0, 2016: 1.004, 2018: 3.005, 2019: None, 2020: 2.0}
    df = observations(
        spark, *[{"YearStart": y, "DataValue": v} for y, v in values.items()]
    )
    columns = "YearStart", "PrevYearPrevalence", "YoY_Change", "YoY_ChangePercent"
    nulls = None, None, None
    common_rows = [
        (2015, *nulls),
        (2016, 0.0, 1.0, None),
        (2019, 3.01, None, None),
        (2020, *nulls),
    ]
    assert_rows_equal(
        state_trends(df).select(*columns), [*common_rows, (2018, 1.0, 2.01, 201.0)]
    )
    strict_df = state_trends(df, strict_calendar=True)
    assert_rows_equal(strict_df.select(*columns), [*common_rows, (2018, *nulls)])


def test_extreme_values_propagate_without_overflow(spark):
    extreme_row = {"YearStart": 2021, "DataValue": 4e30}
    df = observations(
        spark, {"DataValue": 2.0}, extreme_row, group("Age", "65+", -1e30, Topic="B")
    )
    df = df.union(
        observations(spark, group("Age", "65+", YearStart=2021), {"Topic": "B"})
    )
    changes_df = state_trends(df).select(
        "YearlyAvgPrevalence", "YoY_Change", "YoY_ChangePercent"
    )
    assert_rows_approx_equal(
        changes_df, [(2.0, None, None), (2e30, 2e30, 1e32), (-5e29, None, None)]
    )
    report_df = disparities.build_consistency_report(
        df, disparities.compute_group_totals(df)
    )
    assert_rows_approx_equal(
        report_df.select("SumSubgroups", "Diff"), [(1.0, -4e30), (-1e30, -1e30)]
    )


def test_completeness_counts_states_without_values_and_ignores_null_state(spark):
    complete_period = [
        {},
        {"LocationAbbr": None},
        {"LocationAbbr": "BB", "DataValue": None},
    ]
    df = observations(
        spark, *complete_period, *[{"YearStart": year} for year in (2021, 2021, 2022)]
    )
    periods_df = trends.compute_period_totals(trends.compute_state_totals(df))
    assert_rows_equal(
        trends.grade_period_quality(periods_df, Settings(min_period_records=2)).drop(
            "Topic"
        ),
        [
            (2020, 2, 2, "VALID"),
            (2021, 2, 1, "MISSING_STATES"),
            (2022, 1, 1, "LOW_RECORDS"),
        ],
    )
    expected_incomplete = [
        (year, "Diabetes", 1, 2, "INCOMPLETE") for year in (2021, 2022)
    ]
    assert_rows_equal(trends.incomplete_periods(periods_df), expected_incomplete)


def test_group_name_variants_normalize_to_one_dimension_row_and_pivot_column(spark):
    df = observations(
        spark,
        group("Race/Ethnicity", " élan non-x", 1.0),
        group("Race/Ethnicity", "ÉLAN NON-X", 2.01),
        group("Age", None, 4.0),
        group(" Age ", "65+"),
        group("Gender", "Female", None),
        group("Overall", "Overall"),
    )
    totals_df = disparities.compute_group_totals(df)
    expected_groups = [("Race/ethnicity", "Élan Non-x"), ("Age", None)]
    assert_rows_equal(disparities.dim_demographic(totals_df), expected_groups)
    pivot_df = disparities.pivot_groups(totals_df)
    assert pivot_df.columns == [
        *disparities.PIVOT_KEY,
        "Age",
        "Race/ethnicity_Élan Non-x",
    ]
    assert_rows_equal(pivot_df, [("Diabetes", "AA", 2020, 4.0, 1.51)])


def test_consistency_report_left_joins_subgroups_to_overall_values(spark):
    overall_rows = [{"DataValue": value} for value in (5.3, 5.3, 5.29)]
    subgroup_rows = [group("Age", "18-44", 10.1), group("Age", "65+", 10.2)]
    df = observations(
        spark, *overall_rows, *subgroup_rows, group("Age", "65+", YearStart=2021)
    )
    report_df = disparities.build_consistency_report(
        df, disparities.compute_group_totals(df)
    )
    assert_rows_equal(
        report_df.select("SumSubgroups", "Diff", "FlagLargeMismatch"),
        [
            (20.3, 15.0, False),
            (20.3, 15.0, False),
            (20.3, 15.01, True),
            (1.0, None, None),
        ],
    )


def test_risk_terms_match_as_case_insensitive_literals(spark):
    questions = ["Physical INACTIVITY rate", "Sitting (daily)", "Sitting daily", None]
    df = observations(
        spark, *[RISK_FIELDS | {"Question": question} for question in questions]
    )

    def get_matching_questions(**overrides):
        return {
            row.RiskQuestion
            for row in risk.risk_rows(df, Settings(**overrides)).collect()
        }

    assert get_matching_questions() == {"Physical INACTIVITY rate"}
    assert get_matching_questions(risk_terms=("SITTING (daily)",)) == {
        "Sitting (daily)"
    }
    assert get_matching_questions(risk_terms=()) == set(questions)


def test_state_requires_thirty_pairs_and_null_join_keys_never_match(spark):
    def make_state_rows(state, risk_count, condition_count):
        return [RISK_FIELDS | {"LocationAbbr": state}] * risk_count + [
            {"LocationAbbr": state}
        ] * condition_count

    rows = (
        make_state_rows("AA", 5, 6)
        + make_state_rows("BB", 1, 29)
        + make_state_rows("CC", 0, 2)
        + make_state_rows(None, 6, 6)
    )
    rows = observations(spark, *rows)
    summary = risk.summarize_join_sides(rows)
    pairs_df = risk.join_risk_condition_pairs(rows, summary).select(
        "LocationAbbr", "StatePairCount"
    )
    assert_rows_equal(pairs_df, [("AA", 30)] * 30)
    assert_rows_equal(
        risk.unmatched_condition_keys(summary), [(1, "CC", 2020, 2), (1, None, 2020, 6)]
    )
    assert dict(risk.build_join_report(summary).collect()) == {
        "risk_keys": 3,
        "risk_rows": 12,
        "condition_keys": 4,
        "condition_rows": 43,
        "joined_keys": 1,
        "joined_rows": 30,
    }


def test_topic_can_be_both_risk_and_condition(spark):
    settings = Settings(min_state_pairs=1, condition_topics=(RISK_FIELDS["Topic"],))
    df = observations(
        spark,
        RISK_FIELDS,
        RISK_FIELDS | {"Question": "Walks"},
        RISK_FIELDS | {"Question": None},
    )
    correlations_df = risk.compute_topic_correlations(
        risk.summarize_join_sides(df, settings), settings
    )
    assert_rows_equal(
        correlations_df, [(RISK_FIELDS["Topic"], RISK_FIELDS["Topic"], 3, None)]
    )


def test_correlation_is_null_when_either_variable_is_constant(spark):
    def fit_regression(*points):
        regression_df = risk.compute_state_correlations(
            make_risk_condition_pairs(spark, *points), SINGLE_PAIR_SETTINGS
        )
        return regression_df.select("PearsonCorr", "Slope", "Intercept")

    assert_rows_equal(
        fit_regression((0.1, 2.0), (0.1, 3.0), (0.1, 5.0)), [(None, None, None)]
    )
    assert_rows_approx_equal(
        fit_regression((2.0, 0.1), (3.0, 0.1), (5.0, 0.1)), [(None, 0.0, 0.1)]
    )


def test_correlations_are_numerically_stable_for_large_values(spark):
    points = [(1e9 + x, 1e9 + y) for x, y in [(1, 1), (2, 3), (3, 2), (4, 4)]]
    correlations_df = risk.compute_topic_correlations(
        make_risk_condition_pairs(spark, *points), SINGLE_PAIR_SETTINGS
    )
    assert_rows_equal(correlations_df.select("N", "PearsonCorr"), [(4, 0.8)])
