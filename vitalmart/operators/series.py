"""Yearly time series per indicator and area: changes, trends, streaks, gaps and turning points.

``compute_area_values`` first aggregates the observations to one value per year. Each window
partition therefore has one row per year, no matter how many observations the area has.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    last,
    lead,
    lit,
    max_by,
    min_by,
    regr_slope,
    sequence,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import rounded_mean
from vitalmart.functions.stats import pearson, is_non_constant
from vitalmart.operators.trends import with_yearly_change, prior_year_value
from vitalmart.sources.schemas import OVERALL

SERIES_KEY = ["LocationID", "Question"]
SERIES_YEAR_KEY = [*SERIES_KEY, "YearStart"]
QUESTION_YEAR_KEY = ["Question", "YearStart"]
AREA_YEAR_KEY = ["LocationID", "YearStart"]


def filter_overall_rows(observations: DataFrame, *required_cols: str) -> DataFrame:
    """Return overall-population rows with no nulls in ``DataValue`` or ``required_cols``."""
    is_overall = col("StratificationCategory1") == OVERALL
    return observations.filter(is_overall & all_not_null("DataValue", *required_cols))


def filter_overall_percentages(
    observations: DataFrame, *required_cols: str
) -> DataFrame:
    """Restrict ``filter_overall_rows`` to percentages, which can be averaged across questions."""
    return filter_overall_rows(observations, *required_cols).filter(
        col("DataValueUnit") == "%"
    )


def compute_area_values(observations: DataFrame, rounded: bool = True) -> DataFrame:
    """Compute the mean overall-population value per area, question and year as ``AreaValue``."""
    mean = rounded_mean("DataValue") if rounded else avg("DataValue")
    overall_rows = filter_overall_rows(observations, *SERIES_YEAR_KEY)
    return overall_rows.groupBy(SERIES_YEAR_KEY).agg(mean.alias("AreaValue"))


def compute_yoy_changes(area_values: DataFrame, window_years: int = 3) -> DataFrame:
    """Add the change from the previous calendar year and a moving average to rounded area values."""
    moving_window = (
        Window.partitionBy(SERIES_KEY).orderBy("Year").rangeBetween(1 - window_years, 0)
    )
    # Cast to long so that a malformed year cannot overflow the window frame bounds.
    with_year = area_values.withColumn("Year", col("YearStart").cast("long"))
    changes = with_yearly_change(
        with_year,
        SERIES_KEY,
        "AreaValue",
        "Year",
        previous_name="PrevYearValue",
        strict_calendar=True,
    )
    return changes.withColumns(
        {
            "MovingAvg": avg("AreaValue").over(moving_window),
            "WindowYears": count("*").over(moving_window).cast("int"),
        }
    ).drop("Year")


def fit_trend_slopes(area_values: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a least-squares trend to each series and return its yearly slope and R-squared."""
    slope = when(
        is_non_constant("AreaValue"), regr_slope("AreaValue", "YearStart")
    ).otherwise(0.0)
    return (
        area_values.groupBy(SERIES_KEY)
        .agg(
            count("*").cast("int").alias("YearCount"),
            F.min("YearStart").alias("FirstYear"),
            F.max("YearStart").alias("LastYear"),
            slope.alias("Slope"),
            F.pow(pearson("YearStart", "AreaValue"), 2).alias("RSquared"),
        )
        .filter(col("YearCount") >= min_years)
    )


def find_worsening_streaks(
    area_values: DataFrame, indicators: DataFrame, min_years: int = 3
) -> DataFrame:
    """Find runs of consecutive years in which a cataloged indicator strictly worsened each year."""
    yoy_change = col("AreaValue") - prior_year_value("AreaValue", SERIES_KEY)
    is_worse = when(col("HigherIsWorse"), col("Step") > 0).otherwise(col("Step") < 0)
    running_window = Window.partitionBy(SERIES_KEY).orderBy("YearStart")

    def get_streak_start(col_name: str) -> Column:
        return last(
            when(is_worse, None).otherwise(col(col_name)), ignorenulls=True
        ).over(running_window)

    return (
        area_values.join(indicators.select("Question", "HigherIsWorse"), "Question")
        .withColumn("Step", yoy_change)
        .withColumns(
            {
                "FromYear": get_streak_start("YearStart"),
                "Start": get_streak_start("AreaValue"),
            }
        )
        .filter(col("YearStart") - col("FromYear") >= min_years)
        .groupBy(*SERIES_KEY, "FromYear")
        .agg(
            F.max("YearStart").alias("ToYear"),
            F.max("Start").alias("FromValue"),
            max_by("AreaValue", "YearStart").alias("ToValue"),
            (F.max("YearStart") - col("FromYear")).alias("StreakYears"),
        )
    )


def interpolate_gaps(area_values: DataFrame, max_gap_years: int = 3) -> DataFrame:
    """Fill gaps of up to ``max_gap_years`` missing years by linear interpolation."""
    series_window = Window.partitionBy(SERIES_KEY).orderBy("YearStart")
    years_to_next = lead("YearStart").over(series_window).cast("long") - col(
        "YearStart"
    )
    change_to_next = lead("AreaValue").over(series_window) - col("AreaValue")
    years_to_fill = when(col("Span") <= max_gap_years + 1, col("Span") - 1).otherwise(0)
    return (
        area_values.withColumns({"Span": years_to_next, "Rise": change_to_next})
        .withColumn("Ahead", explode(sequence(lit(0), years_to_fill.cast("int"))))
        .selectExpr(
            *SERIES_KEY,
            "YearStart + Ahead AS YearStart",
            "if(Ahead = 0, AreaValue, AreaValue + Rise * Ahead / Span) AS AreaValue",
            "Ahead > 0 AS IsFilled",
        )
    )


def find_turning_points(
    area_values: DataFrame,
    min_years: int = 7,
    years_each_side: int = 2,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Fit a two-segment linear regression per series and return the breakpoint and both slopes.

    For breakpoint k the model is ``y = level + before * u + after * v``, with u = min(t - k, 0) and
    v = max(t - k, 0). Either u or v is always 0, so the normal equations have a closed-form
    solution, and running sums supply their terms for all candidates in one pass. Among fits within
    ``tolerance`` of the minimum squared error, the earliest year is selected.
    """
    running_window = Window.partitionBy(SERIES_KEY).orderBy("YearStart")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    centered = area_values.withColumns(
        {
            "t": col("YearStart") - avg("YearStart").over(full_window),
            "y": col("AreaValue") - avg("AreaValue").over(full_window),
            "all_n": count("*").over(full_window),
        }
    ).filter(col("all_n") >= min_years)

    running_terms = {"n": "1", "t": "t", "y": "y", "tt": "t * t", "ty": "t * y"}
    total_terms = {"tt": "t * t", "ty": "t * y", "yy": "y * y"}
    sums = centered.withColumns(
        {
            f"run_{name}": F.sum(expr(term)).over(running_window)
            for name, term in running_terms.items()
        }
        | {
            f"all_{name}": F.sum(expr(term)).over(full_window)
            for name, term in total_terms.items()
        }
    )
    candidates = sums.filter(
        f"run_n > {years_each_side} AND all_n - run_n >= {years_each_side}"
    )
    fits = candidates.selectExpr(
        *SERIES_YEAR_KEY,
        "run_t - run_n * t AS u",
        "nullif(run_tt - 2 * t * run_t + run_n * t * t, 0) AS uu",
        "run_ty - t * run_y AS uy",
        "-all_n * t - u AS v",
        "nullif(all_tt + all_n * t * t - uu, 0) AS vv",
        "all_ty - uy AS vy",
        "-try_divide(u * uy / uu + v * vy / vv, all_n - u * u / uu - v * v / vv) AS level",
        "(uy - level * u) / uu AS SlopeBefore",
        "(vy - level * v) / vv AS SlopeAfter",
        "greatest(all_yy - SlopeBefore * uy - SlopeAfter * vy, 0) AS SquaredError",
        "greatest(all_yy - all_ty * all_ty / all_tt, 0) AS StraightError",
    )
    result_cols = ("SlopeBefore", "SlopeAfter", "SquaredError", "StraightError")
    return (
        fits.withColumn("Best", F.min("SquaredError").over(full_window))
        .filter(col("SquaredError") <= col("Best") + tolerance)
        .groupBy(SERIES_KEY)
        .agg(
            F.min("YearStart").alias("TurnYear"),
            *[min_by(name, "YearStart").alias(name) for name in result_cols],
        )
    )
