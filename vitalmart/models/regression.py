"""Least-squares fits that Spark reduces to a small system of equations per group."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    covar_pop,
    explode,
    expr,
    size,
    sort_array,
    sqrt,
    var_pop,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions import kernels
from vitalmart.functions.columns import sum_columns, all_not_null
from vitalmart.functions.stats import is_non_constant
from vitalmart.operators.associations import (
    explode_condition_means,
    compute_topic_means,
)
from vitalmart.operators.series import QUESTION_YEAR_KEY, SERIES_KEY
from vitalmart.settings import DEFAULTS, Settings

# A regressor is collinear if the others leave at most this fraction of its variance unexplained.
_COLLINEARITY_TOLERANCE = 1e-11

_YEAR_EFFECTS_SCHEMA = "Question string, YearStart int, AreaCount bigint, RawMean double, AdjustedMean double"


def fit_least_squares(
    points: DataFrame,
    keys: Sequence[str],
    target: Column,
    regressors: Mapping[str, Column],
) -> DataFrame:
    """Fit OLS per group, returning ``N``, ``Intercept``, a coefficient per regressor and ``Rmse``.

    One aggregation computes the covariance matrix of all variables, with the target last.
    Gauss-Jordan elimination turns its last column into the coefficients and the residual variance.
    Coefficients are named after their regressors. All statistics except ``N`` are null if the
    solution is not unique.
    """
    variables = [*regressors.values(), target]
    target_idx = len(regressors)
    indexes = range(target_idx + 1)

    def cell_name(row: int, column: int) -> str:
        return f"C{row}_{column}"

    system = points.groupBy(*keys).agg(
        count("*").alias("N"),
        *[avg(variable).alias(f"Mean{i}") for i, variable in enumerate(variables)],
        *[
            when(is_non_constant(v), var_pop(v)).alias(f"Var{i}")
            for i, v in enumerate(variables)
        ],
        *[
            covar_pop(variables[min(i, j)], variables[max(i, j)]).alias(cell_name(i, j))
            for i in indexes
            for j in indexes
        ],
    )
    for p in range(target_idx):
        pivot = f"CASE WHEN {cell_name(p, p)} > {_COLLINEARITY_TOLERANCE} * Var{p} THEN {cell_name(p, p)} END"
        scaled_row = {j: f"{cell_name(p, j)} / {pivot}" for j in indexes if j > p}
        system = system.withColumns(
            {
                cell_name(i, j): expr(
                    value
                    if i == p
                    else f"{cell_name(i, j)} - {cell_name(i, p)} * {value}"
                )
                for i in indexes
                for j, value in scaled_row.items()
            }
        )
    mean_contribution = sum_columns(
        [col(cell_name(i, target_idx)) * col(f"Mean{i}") for i in range(target_idx)]
    )
    return system.select(
        *keys,
        "N",
        (col(f"Mean{target_idx}") - mean_contribution).alias("Intercept"),
        *[
            col(cell_name(i, target_idx)).alias(name)
            for i, name in enumerate(regressors)
        ],
        sqrt(F.abs(cell_name(target_idx, target_idx))).alias("Rmse"),
    )


def fit_condition_regressions(
    observations: DataFrame,
    settings: Settings = DEFAULTS,
    base_year: int = 2020,
    min_points: int = 30,
) -> DataFrame:
    """Regress each disease's level on inactivity, smoking and the years since ``base_year``."""
    means = compute_topic_means(
        observations, settings, covariates={"Smoking": "Smoking"}
    )
    points = explode_condition_means(means.where(all_not_null("Smoking")))
    regressors = {
        "RiskCoef": col("Risk"),
        "SmokingCoef": col("Smoking"),
        "YearCoef": col("YearStart") - float(base_year),
    }
    fits = fit_least_squares(points, ["ConditionTopic"], col("Condition"), regressors)
    return fits.where(col("N") >= min_points)


def estimate_year_effects(area_values: DataFrame) -> DataFrame:
    """Return each question's yearly mean, both raw and adjusted for which areas report that year.

    The fixed-effects model is ``value = year level + area effect``. Demeaning by area removes the
    area effects and leaves one equation per year. Two years are linked by the areas that report
    both, so areas are first aggregated by the set of years they report. The solver receives one
    row per pair of years, regardless of the number of areas.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    by_reporting_pattern = (
        area_values.withColumns(
            {
                "Years": sort_array(collect_list("YearStart").over(series_window)),
                "Deviation": col("AreaValue") - avg("AreaValue").over(series_window),
            }
        )
        .groupBy(*QUESTION_YEAR_KEY, "Years")
        .agg(
            count("*").alias("AreaCount"),
            F.sum("AreaValue").alias("Total"),
            F.sum("Deviation").alias("Deviation"),
        )
    )
    year_pairs = (
        by_reporting_pattern.withColumn("OtherYear", explode("Years"))
        .groupBy(*QUESTION_YEAR_KEY, "OtherYear")
        .agg(
            F.sum(col("AreaCount") / size("Years")).alias("Link"),
            *[F.sum(name).alias(name) for name in ("AreaCount", "Total", "Deviation")],
        )
    )
    return year_pairs.groupBy("Question").applyInPandas(
        kernels.solve_year_levels, _YEAR_EFFECTS_SCHEMA
    )
