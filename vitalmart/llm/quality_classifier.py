"""Document quality scoring with an additive model over text statistics."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from vitalmart.functions.columns import with_column_no_inline
from vitalmart.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.expressions import temp_column_name
from vitalmart.llm.labelled import MAX_EXAMPLES, sample_examples
from vitalmart.llm.text_stats import compute_quality_signals, text_counts


def train_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    boosting_params: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit a model to the ``quality`` labels of at most ``max_examples`` documents."""
    return fit_additive_model(
        sample_examples(docs, labels, max_examples), boosting_params
    )


def score_quality(
    docs: DataFrame, model: AdditiveModel, text_col: str = "text"
) -> DataFrame:
    """Add a ``score`` column with the probability (0 to 1) that a document is high quality.

    The score depends only on the full text, so duplicates get equal scores. Null text is scored as
    an empty string. Preserves the row count and requires no shuffle.
    """

    def score_batch(batch: pa.ListArray) -> pa.Array:
        return pa.array(
            model.score(
                batch.flatten().to_numpy().reshape(len(batch), len(model.names))
            )
        )

    counts_col = temp_column_name()
    signals = compute_quality_signals(col(counts_col))
    score = apply_arrow_udf(
        score_batch, "double", array(*(signals[name] for name in model.names))
    )
    docs_with_counts = with_column_no_inline(docs, counts_col, text_counts(text_col))
    return with_column_no_inline(docs_with_counts, "score", score).drop(counts_col)
