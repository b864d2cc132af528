"""Associations between indicators: lagged, bootstrapped and pairwise correlations, and gradients."""

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    percentile,
    posexplode,
    sequence,
    struct,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions import kernels
from vitalmart.functions.columns import sum_columns, all_not_null, hashed_uniform
from vitalmart.functions.exact import rounded_mean
from vitalmart.functions.stats import pearson
from vitalmart.operators import moments, ordered
from vitalmart.operators.risk import is_risk
from vitalmart.operators.series import AREA_YEAR_KEY, filter_overall_percentages
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.skew import (
    SizedTable,
    with_size_hint,
    lookup,
    materialize_sized,
    materialize_with_hot_keys,
)
from vitalmart.sources.scratch import materialize

_PAIR_MOMENTS_SCHEMA = (
    "QuestionA string, QuestionB string, N bigint, MeanX double, MeanY double, VarX double, "
    "VarY double, CovXY double, MinX double, MaxX double, MinY double, MaxY double"
)


def compute_topic_means(
    observations: DataFrame,
    settings: Settings = DEFAULTS,
    covariates: dict[str, str] | None = None,
) -> DataFrame:
    """Return one row per area and year with the rounded means of its overall percentages.

    ``Risk`` averages all risk rows and ``Conditions`` maps each condition topic to its mean.
    ``covariates`` maps additional output column names to their topics. Missing means are null.
    """
    covariates = covariates or {}
    conditions = list(dict.fromkeys(settings.condition_topics))
    topics = [*conditions, *covariates.values()]
    subject = col("Subject")
    # A null subject marks the risk aggregate. A row can count toward both it and its own topic.
    subjects = array(col("Topic"), lit(None))
    means = (
        filter_overall_percentages(observations, *AREA_YEAR_KEY)
        .where(col("Topic").isin(*topics, *settings.risk_topics))
        .withColumn("Subject", explode(subjects))
        .where(when(isnull(subject), is_risk(settings)).otherwise(subject.isin(topics)))
        .groupBy(*AREA_YEAR_KEY, "Subject")
        .agg(rounded_mean("DataValue").alias("Mean"))
    )

    def get_mean(topic: str | None) -> Column:
        return F.max(when(subject.eqNullSafe(topic), col("Mean")))

    condition_means = map_from_arrays(
        lit(conditions), array(*map(get_mean, conditions))
    )
    return means.groupBy(AREA_YEAR_KEY).agg(
        get_mean(None).alias("Risk"),
        condition_means.alias("Conditions"),
        *[get_mean(topic).alias(name) for name, topic in covariates.items()],
    )


def explode_condition_means(means: DataFrame) -> DataFrame:
    """Explode ``compute_topic_means`` output to one row per area, year and ``ConditionTopic``.

    Rows with a null ``Condition`` or ``Risk`` are dropped.
    """
    return (
        means.select("*", explode("Conditions").alias("ConditionTopic", "Condition"))
        .where(all_not_null("Risk", "Condition"))
        .drop("Conditions")
    )


def compute_lagged_correlations(means: DataFrame, max_lag: int = 3) -> DataFrame:
    """Compute each condition's Pearson and Spearman correlation with risk at each yearly lag.

    Ranks are derived from counts per distinct value to avoid sorting the pairs themselves.
    """
    window = Window.partitionBy("LocationID").orderBy(col("YearStart").cast("long"))
    risk_lags = [
        F.max("Risk").over(window.rangeBetween(-lag, -lag))
        for lag in range(max_lag + 1)
    ]
    lagged = means.select("Conditions", array(*risk_lags).alias("History")).select(
        "Conditions", posexplode("History").alias("LagYears", "Risk")
    )
    pairs = materialize(explode_condition_means(lagged))

    group_key = ["ConditionTopic", "LagYears"]
    variables = ["Risk", "Condition"]
    rank_key = [*group_key, "Side"]
    counts, hot_keys = materialize_with_hot_keys(
        pairs.unpivot(group_key, variables, "Side", "Value")
        .groupBy(*rank_key, "Value")
        .count(),
        rank_key,
    )
    scans = {"Below": ordered.exclusive_prefix_sum("count")}
    ranks, size = materialize_sized(
        ordered.apply_ordered_scans(counts, rank_key, ["Value"], scans, hot_keys)
    )
    for variable in variables:
        variable_ranks = ranks.where(col("Side") == variable).selectExpr(
            *group_key,
            f"Value AS {variable}",
            f"Below + (count + 1) / 2 AS {variable}Rank",
        )
        pairs = lookup(pairs, SizedTable(variable_ranks, size), [*group_key, variable])
    return pairs.groupBy(group_key).agg(
        count("*").alias("N"),
        pearson("Risk", "Condition").alias("PearsonCorr"),
        pearson("RiskRank", "ConditionRank").alias("SpearmanCorr"),
    )


def compute_quintile_gradient(means: DataFrame) -> DataFrame:
    """Average risk and condition values per year and risk quintile. Tied areas share a quintile."""
    risk_key = ["YearStart", "Risk"]
    means, hot_keys = materialize_with_hot_keys(
        means.where(all_not_null("Risk")).select(*risk_key, "Conditions"), ["YearStart"]
    )
    counts = means.groupBy(risk_key).count()
    scans = {
        "Below": ordered.exclusive_prefix_sum("count"),
        "Areas": ordered.group_sum("count"),
    }
    quintiles = ordered.apply_ordered_scans(
        counts, ["YearStart"], ["Risk"], scans, hot_keys
    ).selectExpr(*risk_key, "CAST(1 + (5 * Below) DIV Areas AS int) AS Quintile")
    return (
        explode_condition_means(lookup(means, quintiles, risk_key))
        .groupBy("ConditionTopic", "YearStart", "Quintile")
        .agg(
            count("*").alias("AreaCount"),
            avg("Risk").alias("AvgRisk"),
            avg("Condition").alias("AvgCondition"),
        )
    )


def bootstrap_correlations(
    means: DataFrame, replicates: int = 1000, min_areas: int = 30, seed: int = 0
) -> DataFrame:
    """Correlate each condition with risk, with a 95% bootstrap interval clustered by area.

    Each replicate weights the per-area sums by a Poisson draw. Draws are aggregated map-side, so
    each task shuffles only one row per condition and replicate.
    """
    area_moments, size = materialize_sized(
        explode_condition_means(means)
        .groupBy("ConditionTopic", "LocationID")
        .agg(*moments.describe("Risk", "Condition"))
    )
    area_counts = area_moments.groupBy("ConditionTopic").agg(
        count("*").alias("AreaCount")
    )
    observed = materialize(
        moments.pool_moments(area_moments, ["ConditionTopic"]).join(
            area_counts, "ConditionTopic"
        )
    )
    pooled_means = observed.selectExpr(
        "ConditionTopic", "MeanX AS CenterX", "MeanY AS CenterY"
    )

    sum_terms = {
        "n": "N",
        "x": "N * OffX",
        "y": "N * OffY",
        "xx": "N * (VarX + OffX * OffX)",
        "yy": "N * (VarY + OffY * OffY)",
        "xy": "N * (CovXY + OffX * OffY)",
    }
    # The tolerance keeps floating-point error in a constant replicate from counting as variance.
    replicate_correlation = expr(
        """CASE WHEN xx - x * x / n > 1e-12 * xx AND yy - y * y / n > 1e-12 * yy
        THEN (xy - x * y / n) / sqrt((xx - x * x / n) * (yy - y * y / n)) END"""
    )
    bounds = (
        lookup(area_moments, with_size_hint(pooled_means, size), ["ConditionTopic"])
        .selectExpr("*", "MeanX - CenterX AS OffX", "MeanY - CenterY AS OffY")
        .repartition(means.sparkSession.sparkContext.defaultParallelism, "LocationID")
        .withColumn("Replicate", explode(sequence(lit(1), lit(replicates))))
        .withColumn("Draw", hashed_uniform(seed, "LocationID", "Replicate"))
        .withColumn("Times", _poisson_draw(col("Draw")))
        .groupBy("ConditionTopic", "Replicate")
        .agg(
            *[
                expr(f"sum(Times * {term}) AS {name}")
                for name, term in sum_terms.items()
            ]
        )
        .where("n > 0")
        .groupBy("ConditionTopic")
        .agg(percentile(replicate_correlation, [0.025, 0.975]).alias("Bounds"))
    )
    is_reliable = (col("AreaCount") >= min_areas) & isnotnull(moments.correlation())
    return observed.join(bounds, "ConditionTopic", "left").select(
        "ConditionTopic",
        "AreaCount",
        moments.correlation().alias("PearsonCorr"),
        when(is_reliable, get("Bounds", 0)).alias("LowBound"),
        when(is_reliable, get("Bounds", 1)).alias("HighBound"),
    )


def compute_correlation_matrix(values: DataFrame, min_points: int = 30) -> DataFrame:
    """Correlate each pair of questions over the area-years that have a value for both.

    A self-join would produce one row per question pair and area-year. Instead, each task uses
    matrix multiplication and emits one row of moments per pair and batch.
    """
    pair_key = ["QuestionA", "QuestionB"]
    vectors = (
        values.groupBy(AREA_YEAR_KEY)
        .agg(collect_list(struct("Question", "AreaValue")).alias("Answers"))
        .selectExpr("Answers.Question AS Questions", "Answers.AreaValue AS Values")
    )
    return (
        moments.pool_moments(
            vectors.mapInPandas(kernels.pairwise_moments, _PAIR_MOMENTS_SCHEMA),
            pair_key,
        )
        .where(col("N") >= min_points)
        .select(*pair_key, "N", moments.correlation().alias("PearsonCorr"))
    )


def _poisson_draw(uniform: Column) -> Column:
    """Convert a uniform draw to a Poisson(1) draw: the number of times an area is resampled."""
    cdf = itertools.accumulate(math.exp(-1) / math.factorial(k) for k in range(10))
    return sum_columns([(uniform > threshold).cast("int") for threshold in cdf])
