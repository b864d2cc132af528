"""Tests for least-squares fits against NumPy solutions computed from the full design matrix."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from tests.compare import (
    assert_rows_equal,
    assert_rows_approx_equal,
    to_pandas,
    parametrize_query,
    run_sql_to_pandas,
)
from tests.rows import make_area_series, make_df
from vitalmart.models import regression
from vitalmart.operators.series import find_turning_points
from vitalmart.queries import sql_parts as sql
from vitalmart.queries.associations import TOPIC_MEANS_SQL

POINTS_WITH_SMOKING = f"""
{TOPIC_MEANS_SQL}
FROM conditions
JOIN risks USING (LocationID, YearStart)
JOIN (
    SELECT LocationID, YearStart, {sql.rounded_mean()} AS Smoking
    FROM percentages WHERE Topic = 'Smoking' GROUP BY ALL
) USING (LocationID, YearStart)
"""


def fit(target, *regressors):
    """Return the least-squares coefficients (intercept first) and the residual sum of squares."""
    design = np.column_stack([np.ones(len(target)), *regressors])
    coefficients = np.linalg.lstsq(design, target)[0]
    return coefficients, ((target - design @ coefficients) ** 2).sum()


@parametrize_query("condition_risk_regression", "medium", "awkward")
def test_condition_risk_regression_matches_numpy(result, data, tables):
    expected = []
    for topic, points in run_sql_to_pandas(POINTS_WITH_SMOKING, data[tables]).groupby(
        "ConditionTopic"
    ):
        if len(points) >= 30:
            coefficients, rss = fit(
                points.Level, points.Risk, points.Smoking, points.YearStart - 2020
            )
            expected.append(
                (topic, len(points), *coefficients, np.sqrt(rss / len(points)))
            )
    assert_rows_approx_equal(result, expected, 1e-7)


def test_rank_deficient_fit_returns_nulls(spark):
    collinear = [("collinear", x / 10, 3 - x / 30, x * x / 7) for x in range(9)]
    constant = [("constant", x / 10, 0.1, x * x / 7) for x in range(9)]
    df = make_df(
        spark, "Key string, A double, B double, Y double", collinear + constant
    )
    fits_df = regression.fit_least_squares(
        df, ["Key"], col("Y"), {"a": col("A"), "b": col("B")}
    )
    assert_rows_equal(
        fits_df, [(key, 9, None, None, None, None) for key in ("collinear", "constant")]
    )


@parametrize_query("adjusted_national_trend", "small", "awkward")
def test_adjusted_trends_match_numpy(result, data, tables):
    expected = []
    for question, values_df in run_sql_to_pandas(sql.AREA_VALUES, data[tables]).groupby(
        "Question"
    ):
        years_df = pd.get_dummies(values_df.YearStart, dtype=float)
        year_dummies = years_df.to_numpy()
        area_dummies = pd.get_dummies(values_df.LocationID).to_numpy(float)
        incidence = year_dummies.T @ area_dummies
        connected_years = (
            np.linalg.matrix_power(incidence @ incidence.T, len(incidence)) > 0
        )
        constraints = np.hstack(
            [np.zeros(connected_years.shape), connected_years @ incidence]
        )
        design = np.vstack([np.hstack([year_dummies, area_dummies]), constraints])
        effects = np.linalg.lstsq(
            design, np.append(values_df.AreaValue, np.zeros(len(connected_years)))
        )[0]
        for year, effect in zip(years_df.columns, effects):
            year_values = values_df.AreaValue[values_df.YearStart == year]
            expected.append(
                (question, year, len(year_values), year_values.mean(), effect)
            )
    assert_rows_approx_equal(result, expected, 1e-6)


def test_newly_reporting_high_prevalence_area_does_not_create_trend(spark):
    values_df = make_area_series(
        spark, {1: {2019: 10, 2020: 10}, 2: {2020: 40}, 3: {2022: 5}}
    )
    expected = [("Q", 2019, 1, 10, 20), ("Q", 2020, 2, 25, 20), ("Q", 2022, 1, 5, 5)]
    assert_rows_approx_equal(regression.estimate_year_effects(values_df), expected)


@parametrize_query("trend_turning_points", "small", "awkward")
def test_turning_points_match_numpy(result, data, tables):
    actual = to_pandas(result)
    actual = actual.set_index(["LocationID", "Question"])
    values_df = run_sql_to_pandas(sql.ROUNDED_AREA_VALUES, data[tables]).sort_values(
        "YearStart"
    )
    long_series = [
        group for group in values_df.groupby(actual.index.names) if len(group[1]) >= 7
    ]
    assert len(actual) == len(long_series) > 0
    for key, points in long_series:
        years, values = points.YearStart.to_numpy(), points.AreaValue.to_numpy()
        fits = {
            knot: fit(values, np.minimum(years - knot, 0), np.maximum(years - knot, 0))
            for knot in years[2:-2]
        }
        min_rss = min(rss for _, rss in fits.values())
        knot = min(year for year, (_, rss) in fits.items() if rss <= min_rss + 1e-6)
        (_, slope_before, slope_after), rss = fits[knot]
        expected = [knot, slope_before, slope_after, rss, fit(values, years)[1]]
        assert actual.loc[key].tolist() == pytest.approx(expected, rel=1e-7, abs=1e-6)


def test_turning_point_is_slope_change_or_first_candidate_for_linear_series(spark):
    years = range(2014, 2023)
    piecewise = {year: 10 + max(2019 - year, 2 * (year - 2019)) for year in years}
    linear = {year: (year - 2000) / 2 for year in years}
    too_short = dict.fromkeys(years[:6], 1)
    actual = find_turning_points(
        make_area_series(spark, {1: piecewise, 2: linear, 3: too_short})
    )
    expected = [(1, "Q", 2019, -1, 2, 0), (2, "Q", 2016, 0.5, 0.5, 0)]
    assert_rows_approx_equal(actual.drop("StraightError"), expected)
