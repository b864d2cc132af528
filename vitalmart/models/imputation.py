"""Imputation of suppressed values, validated on a holdout set of known values."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    pmod,
    try_divide,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.text import folded
from vitalmart.operators.series import QUESTION_YEAR_KEY, SERIES_KEY, SERIES_YEAR_KEY
from vitalmart.skew import aggregate_in_bounded_tasks, lookup
from vitalmart.sources.scratch import materialize_with_metric

_STRATIFICATION_COLUMNS = ["StratificationCategory1", "Stratification1"]
_GROUP_KEY = ["Question", *_STRATIFICATION_COLUMNS]

CELL_KEY = [*SERIES_YEAR_KEY, *_STRATIFICATION_COLUMNS]

# Cap on a cell's deviation from its group mean, in units of the group's mean absolute value.
_MAX_RESIDUAL = 1.5


def impute_cells(observations: DataFrame, test_every: int = 10) -> DataFrame:
    """Return an ``Estimate`` for every missing cell and for one in ``test_every`` known cells.

    A cell's baseline is the mean of its question and population group. It is adjusted by a year
    effect and then an area effect, estimated from the relative residuals of the question's other
    cells. Each effect is a mean over training cells, shrunk toward zero for small samples. Test
    cells are excluded from the fit and keep their ``Actual`` in the result.
    """
    modulus = lit(test_every)
    is_test = (
        pmod("LocationID", modulus) + pmod("YearStart", modulus)
    ) % test_every == 0
    training_value = when(~is_test, col("Actual"))
    valid_observations = observations.filter(all_not_null(*CELL_KEY))
    actual = avg("DataValue").alias("Actual")
    # Co-locate the cells of each series so that a downstream task reads only a few series.
    cells, (mean, mean_abs) = materialize_with_metric(
        aggregate_in_bounded_tasks(
            valid_observations, SERIES_KEY, lambda df: df.groupBy(CELL_KEY).agg(actual)
        ),
        array(avg(training_value), avg(F.abs(training_value))),
    )
    cells = cells.withColumn("Known", training_value)
    cells = lookup(
        cells, _compute_group_baselines(cells, mean or 0.0, mean_abs or 0.0), _GROUP_KEY
    )

    limit = lit(_MAX_RESIDUAL)
    raw_residual = try_divide(col("Known") - col("Level"), "Scale")
    residual = when(
        isnotnull(raw_residual), greatest(least(raw_residual, limit), -limit)
    )
    year_effects = _estimate_shrunk_effect(
        cells, QUESTION_YEAR_KEY, residual, "YearEffect", prior_cells=20
    )
    cells = lookup(cells, year_effects, QUESTION_YEAR_KEY)
    area_effects = _estimate_shrunk_effect(
        cells, SERIES_KEY, residual - col("YearEffect"), "AreaEffect", prior_cells=0.5
    )
    return (
        cells.filter(isnull("Known"))
        .join(area_effects, SERIES_KEY)
        .selectExpr(
            *CELL_KEY, "Actual", "Level + Scale * (YearEffect + AreaEffect) AS Estimate"
        )
    )


def _compute_group_baselines(
    cells: DataFrame, global_mean: float, global_mean_abs: float
) -> DataFrame:
    """Return the mean and mean absolute value per group.

    Groups without training cells fall back to their question's values, then to the global ones.
    """
    aggregates = F.sum("Known"), F.sum(F.abs("Known")), count("Known")
    group_totals = (
        cells.groupBy(_GROUP_KEY)
        .agg(*aggregates)
        .toDF(*_GROUP_KEY, "Total", "Size", "Cells")
    )
    windows = Window.partitionBy(
        "Question", *map(folded, _STRATIFICATION_COLUMNS)
    ), Window.partitionBy("Question")

    def pooled_mean(sum_col: str, fallback: float) -> Column:
        means = [
            try_divide(F.sum(sum_col).over(window), F.sum("Cells").over(window))
            for window in windows
        ]
        return coalesce(*means, lit(fallback))

    level = pooled_mean("Total", global_mean)
    scale = pooled_mean("Size", global_mean_abs)
    return group_totals.select(*_GROUP_KEY, level.alias("Level"), scale.alias("Scale"))


def _estimate_shrunk_effect(
    cells: DataFrame,
    keys: Sequence[str],
    residual: Column,
    output_col: str,
    prior_cells: float,
) -> DataFrame:
    shrunk_mean = coalesce(F.sum(residual), lit(0.0)) / (count(residual) + prior_cells)
    return cells.groupBy(*keys).agg(shrunk_mean.alias(output_col))
