"""Disease burden analysis: change decomposition, area inequality and co-occurring indicators."""

from collections.abc import Sequence
from fractions import Fraction
from itertools import product
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    avg,
    col,
    collect_list,
    concat,
    count,
    expr,
    forall,
    isnotnull,
    lag,
    lit,
    map_from_entries,
    sort_array,
    struct,
    trim,
    when,
)

from vitalmart.functions.columns import sum_columns, all_not_null
from vitalmart.functions.exact import to_hundredths
from vitalmart.operators import ordered
from vitalmart.operators.comparisons import AGE_GROUPS, get_area_weights
from vitalmart.operators.series import (
    AREA_YEAR_KEY,
    QUESTION_YEAR_KEY,
    SERIES_KEY,
    SERIES_YEAR_KEY,
)
from vitalmart.skew import (
    with_size_hint,
    lookup,
    materialize_sized,
    materialize_with_hot_keys,
)
from vitalmart.sources.scratch import materialize, materialize_with_count


def decompose_cases(
    observations: DataFrame,
    populations: DataFrame,
    places: DataFrame,
    age_groups: Sequence[str] = AGE_GROUPS,
) -> DataFrame:
    """Decompose each state's yearly change in adult cases into growth, ageing and rate effects.

    This is a Shapley decomposition: each effect is the change from advancing one factor to the
    current year, averaged over all orderings of the three, so the effects sum to the total change.
    An area is included only if it has a rate and a population for every age group in both years.
    """

    def aggregate_by_age(agg_func, label: Column, value_column: str) -> Column:
        return array(
            *(agg_func(when(label == group, col(value_column))) for group in age_groups)
        )

    rates = (
        observations.filter("StratificationCategory1 = 'Age' AND DataValueUnit = '%'")
        .filter(all_not_null(*SERIES_YEAR_KEY, "DataValue"))
        .groupBy(SERIES_YEAR_KEY)
        .agg(
            aggregate_by_age(avg, trim("Stratification1"), "DataValue").alias(
                "Percents"
            )
        )
    )
    age_populations = (
        populations.filter("Population > 0")
        .groupBy(AREA_YEAR_KEY)
        .agg(aggregate_by_age(avg, col("AgeGroup"), "Population").alias("Heads"))
    )
    window = Window.partitionBy(SERIES_KEY).orderBy("YearStart")
    consecutive_years = (
        rates.join(age_populations, AREA_YEAR_KEY)
        .filter(forall(concat("Percents", "Heads"), isnotnull))
        .withColumn("Now", struct("YearStart", "Percents", "Heads"))
        .withColumn("Before", lag("Now").over(window))
        .filter("YearStart = Before.YearStart + 1L")
        .join(places.select("LocationID", "StateAbbr"), "LocationID")
    )

    years = (col("Before"), col("Now"))
    age_indices = range(len(age_groups))
    adult_totals = [sum_columns([year.Heads[i] for i in age_indices]) for year in years]

    def estimate_cases(size_year: int, age_year: int, rate_year: int) -> Column:
        """Estimate cases with each factor taken from the previous (0) or current (1) year."""
        weighted_rates = sum_columns(
            [
                years[age_year].Heads[i] * years[rate_year].Percents[i]
                for i in age_indices
            ]
        )
        return adult_totals[size_year] * weighted_rates / adult_totals[age_year] / 100

    def compute_effect(factor: int) -> Column:
        """Average a factor's marginal contribution over the six orderings.

        It comes first or last in two orderings each (weight 1/3), and after only one given factor
        in one ordering each (weight 1/6).
        """
        contributions = []
        for others in ([0, 0], [0, 1], [1, 0], [1, 1]):
            before, after = (
                [*others[:factor], year, *others[factor:]] for year in (0, 1)
            )
            contributions.append(
                (case_totals[*after] - case_totals[*before])
                / (3 if others[0] == others[1] else 6)
            )
        return sum_columns(contributions)

    case_totals = {
        scenario: F.sum(estimate_cases(*scenario))
        for scenario in product((0, 1), repeat=3)
    }
    return consecutive_years.groupBy("StateAbbr", *QUESTION_YEAR_KEY).agg(
        count("*").alias("AreaCount"),
        case_totals[0, 0, 0].alias("PrevCases"),
        case_totals[1, 1, 1].alias("Cases"),
        compute_effect(0).alias("GrowthEffect"),
        compute_effect(1).alias("AgeingEffect"),
        compute_effect(2).alias("RateEffect"),
    )


def compute_inequality_metrics(
    values: DataFrame, places: DataFrame, populations: DataFrame
) -> DataFrame:
    """Compute population-weighted P10, P90, Gini coefficient and between-state variance share.

    The Gini coefficient is derived from the cumulative weight below each distinct value, avoiding
    a self-join of areas. Values have two decimals and are summed as integer hundredths.
    """
    histogram, size = materialize_sized(
        values.join(get_area_weights(places, populations), AREA_YEAR_KEY)
        .groupBy(
            *QUESTION_YEAR_KEY, "StateAbbr", to_hundredths("AreaValue").alias("Level")
        )
        .agg(F.sum("Weight").alias("Weight"), count("*").alias("Areas"))
    )
    weighted_mean = expr("sum(Weight * Level) / sum(Weight)")
    national_means = histogram.groupBy(QUESTION_YEAR_KEY).agg(
        weighted_mean.alias("Mean")
    )
    histogram = lookup(
        histogram, with_size_hint(national_means, size), QUESTION_YEAR_KEY
    )
    between_state_squares = (
        histogram.groupBy(*QUESTION_YEAR_KEY, "StateAbbr")
        .agg(expr("pow(sum(Weight * (Level - Mean)), 2) / sum(Weight) AS Squares"))
        .groupBy(QUESTION_YEAR_KEY)
        .agg(F.sum("Squares").alias("StateSquares"))
    )
    value_weights, hot_keys = materialize_with_hot_keys(
        histogram.groupBy(*QUESTION_YEAR_KEY, "Mean", "Level").agg(
            F.sum("Weight").alias("Weight"), F.sum("Areas").alias("Areas")
        ),
        QUESTION_YEAR_KEY,
    )
    scans = {
        "Below": ordered.exclusive_prefix_sum("Weight"),
        "Whole": ordered.group_sum("Weight"),
    }
    return (
        ordered.apply_ordered_scans(
            value_weights, QUESTION_YEAR_KEY, ["Level"], scans, hot_keys
        )
        .groupBy(*QUESTION_YEAR_KEY, "Mean", "Whole")
        .agg(
            F.sum("Areas").alias("AreaCount"),
            expr("min(if(10 * (Below + Weight) >= Whole, Level, NULL)) / 100 AS P10"),
            expr(
                "min(if(10 * (Below + Weight) >= 9 * Whole, Level, NULL)) / 100 AS P90"
            ),
            expr("sum((Level - Mean) * Weight * (2 * Below + Weight - Whole)) AS Gaps"),
            expr(
                "if(count(*) > 1, sum(Weight * pow(Level - Mean, 2)), NULL) AS Squares"
            ),
        )
        .join(between_state_squares, QUESTION_YEAR_KEY)
        .selectExpr(
            *QUESTION_YEAR_KEY,
            "AreaCount",
            "P10",
            "P90",
            "if(Mean > 0, Gaps / Whole / Whole / Mean, NULL) AS Gini",
            "StateSquares / Squares AS BetweenStateShare",
        )
    )


def find_frequent_itemsets(
    values: DataFrame,
    indicators: DataFrame,
    min_area_years: int = 10,
    min_support: Fraction = Fraction(1, 100),
) -> DataFrame:
    """Find sets of questions on which areas often rank in the worst quartile in the same year.

    ``Lift`` is the ratio of observed support to the support expected for independent questions.
    """
    baskets, basket_count = materialize_with_count(
        _with_worst_quartile_flag(values, indicators)
        .groupBy(AREA_YEAR_KEY)
        .agg(collect_list(when(col("IsBad"), col("Question"))).alias("items"))
    )
    min_count = max(min_area_years, ceil(min_support * basket_count))
    # FPGrowth rounds minSupport up to a count, so subtract 0.5 to avoid overshooting min_count.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(basket_count, 1)))
    itemsets = materialize(
        fp_growth.fit(baskets).freqItemsets.filter(col("freq") >= min_count)
    )

    support = col("freq") / max(basket_count, 1)
    item_supports = itemsets.filter("size(items) = 1").select(
        map_from_entries(collect_list(struct(col("items")[0], support)))
    )
    expected_support = aggregate(
        "items", lit(1.0), lambda acc, item: acc * col("Singles")[item]
    )
    return (
        itemsets.filter("size(items) > 1")
        .withColumn("Singles", item_supports.scalar())
        .select(
            array_join(sort_array("items"), " | ").alias("Questions"),
            F.size("items").alias("SetSize"),
            col("freq").alias("AreaYears"),
            support.alias("Support"),
            (support / expected_support).alias("Lift"),
        )
    )


def _with_worst_quartile_flag(values: DataFrame, indicators: DataFrame) -> DataFrame:
    """Add ``IsBad``, true when at least 75% of the year's areas are strictly better."""
    directions = indicators.select("Question", "HigherIsWorse")
    values = materialize(
        lookup(values, directions, ["Question"]).selectExpr(
            *SERIES_YEAR_KEY, "if(HigherIsWorse, AreaValue, -AreaValue) AS Level"
        )
    )
    level_key = [*QUESTION_YEAR_KEY, "Level"]
    counts, hot_keys = materialize_with_hot_keys(
        values.groupBy(level_key).count(), QUESTION_YEAR_KEY
    )
    scans = {
        "Better": ordered.exclusive_prefix_sum("count"),
        "Areas": ordered.group_sum("count"),
    }
    ranks = ordered.apply_ordered_scans(
        counts, QUESTION_YEAR_KEY, ["Level"], scans, hot_keys
    )
    return lookup(
        values,
        ranks.selectExpr(*level_key, "4 * Better >= 3 * Areas AS IsBad"),
        level_key,
    )
