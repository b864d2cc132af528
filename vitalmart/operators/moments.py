"""Correlation and linear regression computed from summary statistics instead of raw points.

A summary describes ``N`` points by ``MeanX``, ``MeanY``, the population moments ``VarX``, ``VarY``
and ``CovXY``, and the bounds ``MinX``, ``MaxX``, ``MinY`` and ``MaxY``. Summaries are pooled
around their combined mean, because raw sums of squares lose precision when values are large.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, covar_pop, expr, var_pop
from pyspark.sql.window import Window

_MIN_MAX_EXPRS = (
    "min(MinX) AS MinX",
    "max(MaxX) AS MaxX",
    "min(MinY) AS MinY",
    "max(MaxY) AS MaxY",
)


def describe(x: str, y: str) -> list[Column]:
    """Return the aggregate expressions for the summary statistics of ``x`` and ``y``."""
    axis_aggs = {"Mean": avg, "Var": var_pop, "Min": F.min, "Max": F.max}
    return [
        count("*").alias("N"),
        covar_pop(x, y).alias("CovXY"),
        *[agg_func(x).alias(f"{name}X") for name, agg_func in axis_aggs.items()],
        *[agg_func(y).alias(f"{name}Y") for name, agg_func in axis_aggs.items()],
    ]


def pool_moments(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool any number of summaries into one summary per group.

    Summaries of equal size have equal weight, so Spark's unweighted aggregates can pool them before
    the shuffle. That leaves a row per distinct size: fewer than sqrt(2N) for a group of N points.
    """
    unweighted_exprs = (
        "sum(Size) AS N",
        "avg(MeanX) AS MeanX",
        "avg(MeanY) AS MeanY",
        "avg(VarX) + var_pop(MeanX) AS VarX",
        "avg(VarY) + var_pop(MeanY) AS VarY",
        "avg(CovXY) + covar_pop(MeanX, MeanY) AS CovXY",
    )
    by_size = summaries.withColumnRenamed("N", "Size").groupBy(*keys, "Size")
    return pool_small_groups(
        by_size.agg(*map(expr, unweighted_exprs + _MIN_MAX_EXPRS)), keys
    )


def pool_small_groups(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Pool summaries like ``pool_moments``, for groups known to have few summaries."""
    weighted_exprs = (
        "sum(N) AS N",
        "sum(N * MeanX) / sum(N) AS MeanX",
        "sum(N * MeanY) / sum(N) AS MeanY",
        "sum(N * (VarX + OffX * OffX)) / sum(N) AS VarX",
        "sum(N * (VarY + OffY * OffY)) / sum(N) AS VarY",
        "sum(N * (CovXY + OffX * OffY)) / sum(N) AS CovXY",
    )
    groups = _with_mean_offsets(summaries, keys).groupBy(*keys)
    return groups.agg(*map(expr, weighted_exprs + _MIN_MAX_EXPRS))


def _with_mean_offsets(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add ``OffX`` and ``OffY``, each mean's offset from the pooled mean. Assumes small groups."""
    window = Window.partitionBy(*keys)

    def mean_offset(mean: str) -> Column:
        return col(mean) - F.sum(col("N") * col(mean)).over(window) / F.sum("N").over(
            window
        )

    return summaries.withColumns(
        {"OffX": mean_offset("MeanX"), "OffY": mean_offset("MeanY")}
    )


def correlation() -> Column:
    """Return the Pearson correlation of a summary, or null if either variable is constant."""
    return expr(
        "if(MinX < MaxX AND MinY < MaxY, try_divide(CovXY, sqrt(VarX * VarY)), NULL)"
    )


def slope() -> Column:
    """Return the least-squares slope of y on x, or null if x is constant."""
    return expr("if(MinX < MaxX, if(MinY < MaxY, try_divide(CovXY, VarX), 0), NULL)")


def intercept() -> Column:
    """Return the least-squares intercept of y on x."""
    return col("MeanY") - slope() * col("MeanX")
