"""Join risk factors to conditions in the same area and year.

The join is many-to-many, so the number of pairs per key grows quadratically. Only
``join_risk_condition_pairs`` produces the pairs. Counts, correlations and coverage are derived
from ``summarize_join_sides``, which scans the input once and pre-aggregates before the shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    isnotnull,
    lit,
    struct,
    var_pop,
    when,
)

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.text import contains_any
from vitalmart.operators import moments
from vitalmart.operators.pairing import join_many_to_many
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.skew import SizedTable, lookup, materialize_sized

PAIR_KEY = ["LocationID", "LocationAbbr", "YearStart"]
TOPIC_PAIR_KEY = ["RiskTopic", "ConditionTopic"]
STATE_TOPIC_PAIR_KEY = ["LocationAbbr", *TOPIC_PAIR_KEY]

_SUMMARY_AGGREGATES = {
    "N": count,
    "Mean": avg,
    "Var": var_pop,
    "Min": F.min,
    "Max": F.max,
}


def is_risk(settings: Settings = DEFAULTS) -> Column:
    """Match risk-topic rows with a value whose question contains a risk term, if any are set."""
    in_topics = all_not_null("DataValue") & col("Topic").isin(*settings.risk_topics)
    if not settings.risk_terms:
        return in_topics
    return in_topics & contains_any("Question", settings.risk_terms)


def is_condition(settings: Settings = DEFAULTS) -> Column:
    """Match condition-topic rows with a non-null value."""
    return all_not_null("DataValue") & col("Topic").isin(*settings.condition_topics)


def risk_rows(observations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the risk factor measurements."""
    return _select_side_columns(observations.filter(is_risk(settings)), "Risk")


def condition_rows(observations: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the measurements for the configured conditions."""
    return _select_side_columns(
        observations.filter(is_condition(settings)), "Condition"
    )


def summarize_join_sides(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate risk and condition rows to one row per area, state and year.

    ``RiskRows`` and ``ConditionRows`` are row counts. ``Risks`` and ``Conditions`` are arrays of
    per-topic count, mean, variance, min and max, so the configured topics bound their length.
    """
    risk_filter = is_risk(settings)
    # Implied by the risk and condition predicates, but unlike them it can be pushed down to the scan.
    in_topics = col("Topic").isin(*settings.condition_topics, *settings.risk_topics)
    topic_stats = (
        observations.filter(in_topics & (is_condition(settings) | risk_filter))
        .groupBy(*PAIR_KEY, "Topic", risk_filter.alias("IsRisk"))
        .agg(
            *[
                agg_fn("DataValue").alias(name)
                for name, agg_fn in _SUMMARY_AGGREGATES.items()
            ]
        )
    )
    side_filters = {
        "Risk": col("IsRisk"),
        "Condition": col("Topic").isin(*settings.condition_topics),
    }
    topic_struct = struct("Topic", *_SUMMARY_AGGREGATES)
    agg_exprs = []
    for side, predicate in side_filters.items():
        agg_exprs.append(
            F.sum(when(predicate, col("N")).otherwise(0)).alias(f"{side}Rows")
        )
        agg_exprs.append(collect_list(when(predicate, topic_struct)).alias(f"{side}s"))
    return topic_stats.groupBy(PAIR_KEY).agg(*agg_exprs)


def join_risk_condition_pairs(
    observations: DataFrame, summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join risk and condition rows on ``PAIR_KEY`` for states that meet the minimum pair count.

    ``summary``, the stored output of ``summarize_join_sides``, provides pair counts per key and
    state up front. These size the join, so its output is never counted or shuffled.
    """
    risks = risk_rows(observations, settings)
    conditions = condition_rows(observations, settings)
    key_counts = summary.selectExpr(
        *PAIR_KEY, "RiskRows AS LeftRows", "ConditionRows AS RightRows"
    )
    pairs = join_many_to_many(risks, conditions, PAIR_KEY, key_counts)
    state_pair_counts = _count_eligible_pairs(summary, settings)
    return lookup(pairs, state_pair_counts, STATE_TOPIC_PAIR_KEY).select(
        *pairs.columns, "StatePairCount"
    )


def compute_topic_correlations(
    summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the pair count and correlation per risk and condition topic across eligible states."""
    pooled = moments.pool_small_groups(
        _summarize_eligible_states(summary, settings), TOPIC_PAIR_KEY
    )
    return pooled.select(
        *TOPIC_PAIR_KEY, "N", F.round(moments.correlation(), 4).alias("PearsonCorr")
    )


def compute_state_correlations(
    summary: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the correlation and linear regression of condition on risk per eligible state."""
    return _summarize_eligible_states(summary, settings).select(
        *STATE_TOPIC_PAIR_KEY,
        "N",
        moments.correlation().alias("PearsonCorr"),
        moments.slope().alias("Slope"),
        moments.intercept().alias("Intercept"),
    )


def build_join_report(summary: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Report key and row counts for both join inputs and for the pairs in eligible states."""
    pair_moments = _compute_pair_moments(summary)
    eligible_states = _count_eligible_pairs(summary, settings)
    input_metrics = summary.selectExpr(
        "count_if(RiskRows > 0) AS risk_keys",
        "coalesce(sum(RiskRows), 0) AS risk_rows",
        "count_if(ConditionRows > 0) AS condition_keys",
        "coalesce(sum(ConditionRows), 0) AS condition_rows",
    )
    output_metrics = pair_moments.join(
        eligible_states, STATE_TOPIC_PAIR_KEY, "left_semi"
    ).select(
        count_distinct(*PAIR_KEY).alias("joined_keys"),
        expr("coalesce(sum(N), 0) AS joined_rows"),
    )
    return _unpivot_metrics(input_metrics).unionByName(_unpivot_metrics(output_metrics))


def compute_key_coverage(summary: DataFrame) -> DataFrame:
    """Flag whether each condition key has a matching risk row. Keys with nulls never match."""
    has_risk = all_not_null(*PAIR_KEY) & (col("RiskRows") > 0)
    condition_keys = summary.filter(col("ConditionRows") > 0)
    return condition_keys.select(*PAIR_KEY, "ConditionRows", has_risk.alias("HasRisk"))


def unmatched_condition_keys(summary: DataFrame) -> DataFrame:
    """Return the join keys that have condition rows but no matching risk row."""
    return compute_key_coverage(summary).filter(~col("HasRisk")).drop("HasRisk")


def enrich_conditions_with_risk(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the area-year mean risk to condition rows, falling back to state-year, then global."""
    totals, size = materialize_sized(
        risk_rows(observations, settings)
        .groupBy(PAIR_KEY)
        .agg(F.sum("RiskValue").alias("Total"), count("*").alias("Records"))
    )
    state_year_key = ["LocationAbbr", "YearStart"]
    mean_risk = F.sum("Total") / F.sum("Records")
    area_means = SizedTable(
        totals.selectExpr(*PAIR_KEY, "Total / Records AS area"), size
    )
    state_means = totals.groupBy(state_year_key).agg(mean_risk.alias("state_year"))
    fallback_cols = ["area", "state_year", "global"]
    conditions = condition_rows(observations, settings)
    return (
        conditions.transform(lookup, area_means, PAIR_KEY, "left")
        .transform(lookup, state_means, state_year_key, "left")
        .withColumn("global", totals.select(mean_risk).scalar())
        .select(
            *conditions.columns,
            coalesce(*fallback_cols).alias("RiskValue"),
            coalesce(*[when(isnotnull(name), name) for name in fallback_cols]).alias(
                "RiskSource"
            ),
        )
    )


def _select_side_columns(df: DataFrame, side: str) -> DataFrame:
    return df.selectExpr(
        *PAIR_KEY,
        f"Topic AS {side}Topic",
        f"Question AS {side}Question",
        f"DataValue AS {side}Value",
    )


def _compute_pair_moments(summary: DataFrame) -> DataFrame:
    """Compute the moments of the pairs for each join key and topic pair.

    Within a key the pairs are a Cartesian product, so each side keeps its own mean and variance,
    and the covariance is zero.
    """
    stat_names = ("Mean", "Var", "Min", "Max")
    return (
        summary.filter(all_not_null(*PAIR_KEY))
        .withColumn("Risk", explode("Risks"))
        .withColumn("Condition", explode("Conditions"))
        .select(
            *PAIR_KEY,
            col("Risk.Topic").alias("RiskTopic"),
            col("Condition.Topic").alias("ConditionTopic"),
            expr("Risk.N * Condition.N AS N"),
            *[expr(f"Risk.{name} AS {name}X") for name in stat_names],
            *[expr(f"Condition.{name} AS {name}Y") for name in stat_names],
            lit(0.0).alias("CovXY"),
        )
    )


def _count_eligible_pairs(summary: DataFrame, settings: Settings) -> DataFrame:
    return (
        _compute_pair_moments(summary)
        .groupBy(STATE_TOPIC_PAIR_KEY)
        .agg(F.sum("N").alias("StatePairCount"))
        .filter(col("StatePairCount") >= settings.min_state_pairs)
    )


def _summarize_eligible_states(summary: DataFrame, settings: Settings) -> DataFrame:
    state_moments = moments.pool_moments(
        _compute_pair_moments(summary), STATE_TOPIC_PAIR_KEY
    )
    return state_moments.filter(col("N") >= settings.min_state_pairs)


def _unpivot_metrics(metrics_row: DataFrame) -> DataFrame:
    return metrics_row.unpivot([], metrics_row.columns, "Metric", "Value")
