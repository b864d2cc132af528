"""Holdout accuracy and data leakage tests for forecasting, imputation and screening."""

import numpy as np
import pytest
from pyspark.sql.functions import expr

from tests.compare import (
    assert_matches_sql,
    assert_rows_equal,
    assert_tables_equal,
    to_pandas,
    parametrize_query,
    run_sql_to_pandas,
)
from tests.rows import make_area_series, observations, table
from vitalmart.models.forecast import forecast_year
from vitalmart.models.imputation import CELL_KEY, impute_cells
from vitalmart.models.screening import screen_areas
from vitalmart.operators import series
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables

FORECAST_SERIES_SQL = f"""
SELECT LocationID, Question, CAST(count(*) FILTER (YearStart < 2023) AS INTEGER) AS HistoryYears,
    arg_max(AreaValue, YearStart) FILTER (YearStart < 2023) AS LastValue,
    max(AreaValue) FILTER (YearStart = 2023) AS Actual
FROM ({sql.AREA_VALUES})
GROUP BY ALL
HAVING HistoryYears >= 3
"""

CELLS_SQL = f"""
SELECT {", ".join(CELL_KEY)}, avg(DataValue) AS Actual
FROM observations
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in CELL_KEY)}
GROUP BY ALL
"""
IS_TEST_CELL = "(LocationID::HUGEINT + YearStart) % 10 = 0"

SCREENED_YEARS_SQL = f"""
SELECT LocationID, YearStart,
    sum({sql.to_decimal("DataValue")} - 14) FILTER (Topic = 'Diabetes') > 0 AS IsHigh,
    LocationID % 5 = 0 AS IsTest
FROM observations
WHERE StratificationCategory1 = 'Overall' AND LocationID IS NOT NULL AND YearStart IS NOT NULL
    AND Topic IS NOT NULL AND DataValue IS NOT NULL
GROUP BY ALL
"""


@pytest.fixture
def awkward(spark, data):
    return tables.observations(spark, data["awkward"])


def perturb_values(df, condition: str):
    """Perturb DataValue in the rows that match the SQL condition."""
    return df.withColumn(
        "DataValue", expr(f"if({condition}, 3 * DataValue + 7, DataValue)")
    )


@parametrize_query("next_year_forecast", "medium")
def test_forecasts_outperform_last_value_baseline(result):
    eval_df = to_pandas(result).dropna(subset="Actual")

    def symmetric_error(predicted):
        return (
            (predicted - eval_df.Actual).abs()
            / (predicted.abs() + eval_df.Actual.abs())
        ).fillna(0)

    assert len(eval_df) >= 1000
    assert (
        symmetric_error(eval_df.Forecast).mean()
        < 0.9 * symmetric_error(eval_df.LastValue).mean()
    )


def test_every_series_gets_finite_forecast_without_future_leakage(data, awkward):
    forecasts_df, perturbed_forecasts_df = (
        forecast_year(series.compute_area_values(df, rounded=False), 2023)
        for df in (awkward, perturb_values(awkward, "YearStart >= 2023"))
    )
    assert_matches_sql(
        forecasts_df.drop("Forecast"), FORECAST_SERIES_SQL, data["awkward"]
    )
    assert np.isfinite(to_pandas(forecasts_df).Forecast).all()
    assert_tables_equal(
        perturbed_forecasts_df.drop("Actual"), forecasts_df.drop("Actual")
    )


def test_forecast_is_robust_to_misplaced_decimal_point(spark):
    constant = dict.fromkeys(range(2017, 2023), 10)
    areas = dict.fromkeys(range(2, 20), constant) | {
        0: dict.fromkeys(constant, 0),
        1: constant | {2022: 100},
    }
    forecasts_df = to_pandas(
        forecast_year(make_area_series(spark, areas), 2023)
    ).set_index("LocationID")
    assert forecasts_df.Forecast[0] == 0
    assert 10 <= forecasts_df.Forecast[1] < 12


@parametrize_query("withheld_value_imputation", "medium")
def test_imputation_outperforms_question_mean_baseline(result, data):
    eval_df = to_pandas(result).dropna(subset="Actual")
    train_df = run_sql_to_pandas(
        f"FROM ({CELLS_SQL}) WHERE NOT {IS_TEST_CELL}", data["medium"]
    )
    question_mean = eval_df.Question.map(train_df.groupby("Question").Actual.mean())
    baseline_mae = (
        (question_mean.fillna(train_df.Actual.mean()) - eval_df.Actual).abs().mean()
    )
    assert len(eval_df) >= 2000
    assert (eval_df.Estimate - eval_df.Actual).abs().mean() <= 0.6 * baseline_mae


def test_missing_and_holdout_cells_get_finite_estimates_without_leakage(data, awkward):
    estimates_df = impute_cells(awkward)
    target_cells_sql = f"FROM ({CELLS_SQL}) WHERE Actual IS NULL OR {IS_TEST_CELL}"
    assert_matches_sql(estimates_df.drop("Estimate"), target_cells_sql, data["awkward"])
    assert np.isfinite(to_pandas(estimates_df).Estimate).all()
    perturbed_estimates_df = impute_cells(
        perturb_values(awkward, "(LocationID % 10 + YearStart) % 10 = 0")
    )
    assert_tables_equal(
        perturbed_estimates_df.drop("Actual"), estimates_df.drop("Actual")
    )


def test_imputation_falls_back_when_question_has_no_training_data(spark):
    suppressed_row = {"Question": "Never answered", "DataValue": None}
    assert_rows_equal(
        impute_cells(observations(spark, suppressed_row)).select("Estimate"), [(0.0,)]
    )
    two_questions_df = observations(spark, suppressed_row, {"DataValue": 4.0})
    assert_rows_equal(impute_cells(two_questions_df).select("Estimate"), [(4.0,)])


@parametrize_query("high_prevalence_classifier", "large")
def test_screening_meets_minimum_holdout_auc(result):
    scored_df = to_pandas(result)
    eval_df = scored_df[scored_df.IsTest].dropna(subset="IsHigh")
    is_high = eval_df.IsHigh.astype(bool)
    pos_scores = eval_df.Score[is_high].to_numpy()
    neg_scores = eval_df.Score[~is_high].to_numpy()
    assert min(len(pos_scores), len(neg_scores)) >= 200
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.85


def test_every_area_is_scored_without_leaking_test_labels_or_target_spelling_variants(
    spark, data, awkward
):
    places_df = tables.places(spark, data["awkward"])
    scored_df = screen_areas(awkward, places_df)
    assert_matches_sql(scored_df.drop("Score"), SCREENED_YEARS_SQL, data["awkward"])
    scores = to_pandas(scored_df).Score
    assert scores.between(0, 1).all() and scores.nunique() > 10

    leakage_condition = "Topic IN ('diabetes', 'Diabetes ') OR Topic = 'Diabetes' AND LocationID % 5 = 0"
    perturbed_scored_df = screen_areas(
        perturb_values(awkward, leakage_condition), places_df
    )
    assert_tables_equal(
        perturbed_scored_df.drop("IsHigh"), scored_df.drop("IsHigh"), 1e-6
    )


def test_screening_with_single_class_returns_constant_score(spark):
    boundary_rows = [{"DataValue": value} for value in (13.9, 14.3, 13.8)]
    df = observations(spark, *boundary_rows, {"LocationID": 5, "Topic": "Smoking"})
    expected = [(1, 2020, False, False, 0.0), (5, 2020, None, True, 0.0)]
    assert_rows_equal(screen_areas(df, table(spark, "places", [])), expected)


def test_screening_learns_from_sparsest_of_100_features(spark):
    rng, rows = np.random.default_rng(0), []
    for area in range(400):
        prevalence = rng.uniform(10, 18)
        features = {f"Noise {n}": rng.uniform(10, 18) for n in range(99)}
        features |= {"Telling": prevalence} if area % 50 else {}
        rows.append({"LocationID": area, "DataValue": prevalence})
        rows += [
            {
                "LocationID": area,
                "Topic": "Other",
                "Question": question,
                "DataValue": value,
            }
            for question, value in features.items()
        ]
    scored_df = screen_areas(observations(spark, *rows), table(spark, "places", []))
    eval_df = to_pandas(scored_df.where("IsTest"))
    pos_scores = eval_df.Score[eval_df.IsHigh].to_numpy()
    neg_scores = eval_df.Score[~eval_df.IsHigh].to_numpy()
    assert (pos_scores[:, None] > neg_scores).mean() >= 0.9
