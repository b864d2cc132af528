"""Sample a bounded training set of labelled documents for the quality models."""

from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, crc32, xxhash64

from vitalmart.functions.columns import with_column_no_inline
from vitalmart.llm.text_stats import compute_quality_signals, text_counts

MAX_EXAMPLES = 20_000


class LabelledExamples(NamedTuple):
    """A feature matrix (one row per document, one column per name) with boolean ``good`` labels."""

    names: list[str]
    signals: np.ndarray
    good: np.ndarray


def held_out(doc_id: Column) -> Column:
    """Return whether a document is in the 20% holdout set used for model evaluation."""
    return crc32(doc_id.cast("string")) % 5 == 0


def sample_examples(
    docs_df: DataFrame,
    labels_df: DataFrame,
    max_examples: int,
    where: Column | None = None,
) -> LabelledExamples:
    """Collect quality signals for up to ``max_examples`` documents with a ``quality`` of 0 or 1.

    Sampling uses a hash of ``doc_id``, so it is independent of row order and partitioning. Other
    labels, null ids and labels with no matching document are ignored, and rows are deduplicated.
    ``where`` is an optional filter on ``counts``, applied after sampling.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id", "quality"]
    valid_df = labels_df.filter("doc_id IS NOT NULL AND quality IN (0, 1)").select(
        "doc_id", "quality"
    )
    sampled_df = valid_df.distinct().orderBy(*sort_keys).limit(max_examples)
    texts_df = docs_df.select("doc_id", "text").join(broadcast(sampled_df), "doc_id")
    counts_df = with_column_no_inline(texts_df, "counts", text_counts("text"))
    if where is not None:
        counts_df = counts_df.filter(where)
    signals = compute_quality_signals(col("counts"))
    rows = (
        counts_df.select("doc_id", "quality", array(*signals.values()).alias("signals"))
        .distinct()
        .orderBy(*sort_keys, "signals")
        .limit(max_examples)
        .collect()
    )
    matrix = np.array([row.signals for row in rows], float).reshape(
        len(rows), len(signals)
    )
    return LabelledExamples(
        list(signals), matrix, np.array([row.quality == 1 for row in rows], bool)
    )
