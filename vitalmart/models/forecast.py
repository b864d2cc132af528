"""One-year-ahead forecasts for every time series of area values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, greatest, least, lit, min_by, when
from pyspark.sql.window import Window

from vitalmart.operators.series import SERIES_KEY
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize


def forecast_year(
    area_values: DataFrame,
    year: int,
    min_history: int = 3,
    decay: float = 0.7,
    clip_ratio: float = 0.4,
) -> DataFrame:
    """Forecast ``year`` from earlier years only, alongside the last observed and actual values.

    Individual series are too short and noisy for a reliable slope. The forecast is an exponentially
    weighted mean, with weights multiplied by ``decay`` per year of age, extrapolated using the
    question's relative drift across all areas. Values are first clipped to within ``clip_ratio``
    (relative) of the series median, so that a misplaced decimal point cannot dominate a forecast.
    """
    is_history = col("YearStart") < year
    past_value = when(is_history, col("AreaValue"))
    series_window = Window.partitionBy(SERIES_KEY)
    median = col("Median")
    max_deviation = clip_ratio * F.abs("Median")
    clipped = greatest(
        least("AreaValue", median + max_deviation), median - max_deviation
    )
    age = when(is_history, float(year) - col("YearStart"))
    history = area_values.withColumns(
        {
            "Median": F.median(past_value).over(series_window),
            "Age": age,
            "LeastAge": F.min(age).over(series_window),
        }
    ).withColumns(
        {
            "Tamed": when(is_history, clipped),
            "Weight": F.pow(lit(decay), col("Age") - col("LeastAge")),
        }
    )
    levels = materialize(
        history.groupBy(SERIES_KEY)
        .agg(
            count("Age").cast("int").alias("HistoryYears"),
            min_by("AreaValue", "Age").alias("LastValue"),
            F.max(when(col("YearStart") == year, col("AreaValue"))).alias("Actual"),
            expr("sum(Weight * Tamed) / sum(Weight) AS Level"),
            expr("sum(Weight * Age) / sum(Weight) AS LevelAge"),
            expr("regr_sxy(try_divide(Tamed, abs(Median)), -Age) AS Rise"),
            expr("regr_sxx(try_divide(Tamed, abs(Median)), -Age) AS Run"),
        )
        .filter(col("HistoryYears") >= min_history)
    )
    drifts = levels.groupBy("Question").agg(
        expr("coalesce(try_divide(sum(Rise), sum(Run)), 0) AS Drift")
    )
    return lookup(levels, drifts, ["Question"]).selectExpr(
        *SERIES_KEY,
        "HistoryYears",
        "LastValue",
        "Actual",
        "Level + abs(Level) * Drift * LevelAge AS Forecast",
    )
