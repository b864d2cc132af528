"""Area and state comparisons: rankings, weighting, z-scores and shrinkage.

Statistics over all areas are aggregated and joined back. A window function would be more concise,
but would shuffle all areas for a question and year into a single task.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    grouping,
    lit,
    rank,
    sqrt,
    trim,
    try_divide,
    var_pop,
    var_samp,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import sum_columns, all_not_null
from vitalmart.functions.exact import (
    rounded_difference,
    exact_sum,
    pooled_mean,
    rounded_quotient,
)
from vitalmart.functions.stats import is_non_constant
from vitalmart.operators.series import (
    AREA_YEAR_KEY,
    QUESTION_YEAR_KEY,
    SERIES_YEAR_KEY,
    filter_overall_rows,
)
from vitalmart.operators.trends import prior_year_value
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize

AGE_GROUPS = ("18-44", "45-64", "65+")

# Width of a 95% confidence interval, in standard errors.
_CI_WIDTH_IN_STD_ERRORS = 3.92


def state_rankings(observations: DataFrame) -> DataFrame:
    """Rank state means per question and year, with the gap to the national mean and rank change."""
    keys = [*QUESTION_YEAR_KEY, "LocationAbbr"]
    window = Window.partitionBy(QUESTION_YEAR_KEY)
    prior_rank = prior_year_value("StateRank", ["Question", "LocationAbbr"])
    return (
        filter_overall_rows(observations, *keys)
        .groupBy(keys)
        .agg(exact_sum("DataValue").alias("Total"), count("*").alias("Records"))
        .select(
            *keys,
            rounded_quotient("Total", "Records").alias("StateAvg"),
            pooled_mean("Total", "Records", across=QUESTION_YEAR_KEY).alias(
                "NationalAvg"
            ),
        )
        .withColumn("Gap", rounded_difference("StateAvg", "NationalAvg"))
        .withColumn("StateRank", rank().over(window.orderBy(desc("StateAvg"))))
        .withColumn("RankChange", prior_rank - col("StateRank"))
    )


def get_area_weights(places: DataFrame, populations: DataFrame) -> DataFrame:
    """Return each registered area's yearly population, if positive, with its region and state."""
    return (
        populations.groupBy(AREA_YEAR_KEY)
        .agg(F.sum("Population").alias("Weight"))
        .filter(col("Weight") > 0)
        .join(places.select("LocationID", "RegionName", "StateAbbr"), "LocationID")
    )


def compute_population_weighted_means(
    values: DataFrame, places: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute population-weighted and unweighted means at state, region and national grain."""
    state_key = ["RegionName", "StateAbbr", *QUESTION_YEAR_KEY]
    state_totals = (
        values.join(get_area_weights(places, populations), AREA_YEAR_KEY)
        .groupBy(state_key)
        .agg(
            F.sum(col("AreaValue") * col("Weight")).alias("Weighted"),
            F.sum("AreaValue").alias("Plain"),
            count("*").alias("Areas"),
            F.sum("Weight").alias("Weight"),
        )
    )
    measures = {
        "WeightedValue": F.sum("Weighted") / F.sum("Weight"),
        "PlainValue": F.sum("Plain") / F.sum("Areas"),
        "AreaCount": F.sum("Areas"),
        "CoveredPopulation": F.sum("Weight"),
    }
    grain = (
        when(grouping("RegionName") == 1, "nation")
        .when(grouping("StateAbbr") == 1, "region")
        .otherwise("state")
    )
    return (
        state_totals.groupingSets(
            [state_key, ["RegionName", *QUESTION_YEAR_KEY], QUESTION_YEAR_KEY],
            *state_key,
        )
        .agg(
            grain.alias("Grain"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .select("Grain", *state_key, *measures)
    )


def compute_age_standardized_rates(
    observations: DataFrame,
    populations: DataFrame,
    standard_year: int = 2020,
    age_groups: Sequence[str] = AGE_GROUPS,
) -> DataFrame:
    """Standardize each area's rate to the national age distribution in ``standard_year``."""
    age_totals = [
        F.sum(when(trim("AgeGroup") == group, col("Population")))
        for group in age_groups
    ]
    standard_population = populations.filter(col("YearStart") == standard_year).select(
        array(*[coalesce(total, lit(0)) for total in age_totals])
    )
    age_label = trim("Stratification1")
    means = {
        f"Mean{index}": avg(when(age_label == group, col("DataValue")))
        for index, group in enumerate(age_groups)
    }
    weights = [col("Weights")[index] for index in range(len(age_groups))]
    weighted_sum = sum_columns(
        [weight * col(mean) for weight, mean in zip(weights, means, strict=True)]
    )
    return (
        observations.filter(col("StratificationCategory1") == "Age")
        .filter(all_not_null(*SERIES_YEAR_KEY, "DataValue"))
        .groupBy(SERIES_YEAR_KEY)
        .agg(*[mean.alias(name) for name, mean in means.items()])
        .filter(all_not_null(*means))
        .withColumn("Weights", standard_population.scalar())
        .select(
            *SERIES_YEAR_KEY,
            try_divide(weighted_sum, sum_columns(weights)).alias("StandardizedValue"),
        )
    )


def compute_yearly_stats(values: DataFrame) -> DataFrame:
    """Compute ``AreaCount``, ``Mean`` and ``Variance`` (null if constant) per question and year."""
    return values.groupBy(QUESTION_YEAR_KEY).agg(
        count("*").alias("AreaCount"),
        avg("AreaValue").alias("Mean"),
        when(is_non_constant("AreaValue"), var_pop("AreaValue")).alias("Variance"),
    )


def burden_index(
    values: DataFrame, indicators: DataFrame, min_scores: int = 5
) -> DataFrame:
    """Compute the mean and worst z-score per area and year, signed so that higher is worse."""
    values = materialize(values)
    direction = when(col("HigherIsWorse"), 1).otherwise(-1)
    scaling_stats = (
        compute_yearly_stats(values)
        .join(indicators, "Question")
        .select(
            *QUESTION_YEAR_KEY, "Mean", (direction * sqrt("Variance")).alias("Unit")
        )
    )
    z_score = (col("AreaValue") - col("Mean")) / col("Unit")
    return (
        lookup(values, scaling_stats, QUESTION_YEAR_KEY)
        .groupBy(AREA_YEAR_KEY)
        .agg(
            count(z_score).alias("ScoreCount"),
            avg(z_score).alias("BurdenIndex"),
            F.max(z_score).alias("WorstScore"),
        )
        .filter(col("ScoreCount") >= min_scores)
    )


def shrink_to_state_mean(observations: DataFrame) -> DataFrame:
    """Apply empirical Bayes shrinkage toward the state mean, shrinking noisier estimates more.

    Noise is the sampling variance implied by the confidence interval. Signal is the variance among
    a state's areas in excess of their mean noise. Each area's deviation from the state mean is
    scaled by signal / (signal + noise).
    """
    state_key = [*QUESTION_YEAR_KEY, "LocationAbbr"]
    ci_width = col("HighConfidenceLimit") - col("LowConfidenceLimit")
    area_stats = materialize(
        filter_overall_rows(observations, *state_key, "LocationID")
        .filter(ci_width > 0)
        .groupBy(*state_key, "LocationID")
        .agg(
            avg("DataValue").alias("RawValue"),
            avg(F.pow(ci_width / _CI_WIDTH_IN_STD_ERRORS, 2)).alias("Noise"),
        )
    )
    state_stats = area_stats.groupBy(state_key).agg(
        avg("RawValue").alias("StateMean"),
        greatest(var_samp("RawValue") - avg("Noise"), lit(0.0)).alias("Signal"),
    )
    return lookup(area_stats, state_stats, state_key).selectExpr(
        *state_key,
        "LocationID",
        "RawValue",
        "StateMean",
        "if(Signal > 0, Signal / (Signal + Noise), 0) AS Reliability",
        "StateMean + Reliability * (RawValue - StateMean) AS SmoothedValue",
    )
