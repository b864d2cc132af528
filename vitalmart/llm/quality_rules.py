"""Quality filtering with interpretable rules: two fixed rules, then a learned decision list.

Counts and rules are evaluated using only built-in Spark functions and require no shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, when

from vitalmart.functions.columns import with_column_no_inline
from vitalmart.llm.decision_list import DecisionList, learn_decision_list
from vitalmart.llm.labelled import MAX_EXAMPLES, sample_examples
from vitalmart.llm.text_stats import compute_quality_signals, text_counts

MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DecisionList:
    """Learn rules for cases the fixed rules miss, from up to ``max_examples`` labelled docs."""
    passes_fixed_rules = isnull(_fixed_rule_failure_reason(col("counts")))
    return learn_decision_list(
        sample_examples(docs, labels, max_examples, passes_fixed_rules)
    )


def apply_rules(
    docs: DataFrame, rules: DecisionList, text_col: str = "text"
) -> DataFrame:
    """Add ``counts`` (computed over the full text), ``base_failed``, ``reason`` and ``kept``.

    ``base_failed`` is true if a fixed rule rejects the text, and ``reason`` describes the first
    rule, fixed or learned, that rejects it. Null or empty text fails the minimum word count. Text
    exactly at a fixed threshold passes. Preserves the row count, including duplicates.
    """
    counts = col("counts")
    fixed_reason = _fixed_rule_failure_reason(counts)
    reason = coalesce(fixed_reason, rules.first_match(compute_quality_signals(counts)))
    return with_column_no_inline(docs, "counts", text_counts(text_col)).withColumns(
        {
            "base_failed": isnotnull(fixed_reason),
            "reason": reason,
            "kept": isnull(reason),
        }
    )


def _fixed_rule_failure_reason(counts: Column) -> Column:
    is_repetitive = 100 * counts.n_repeat_words > MAX_REPEATED_PERCENT * counts.n_words
    return when(counts.n_words < MIN_WORDS, "too few words").when(
        is_repetitive, "too repetitive"
    )
