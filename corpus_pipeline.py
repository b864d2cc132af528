"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the corpus directory. All stages but
the last preserve their input columns, including any extra ones. Nulls in columns other than
``doc_id`` and ``text`` pass through, texts are never truncated, and empty input produces empty
output.

The quality models are trained on the directory's labelled documents rather than a stage's input,
because most negative examples have been filtered out by the second stage.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, struct, when

from vitalmart.llm import (
    quality_classifier,
    quality_rules,
    queries,
    secret_scan,
    simhash,
    tables,
)
from vitalmart.llm.packing import assemble_sequences
from vitalmart.llm.spans import redact
from vitalmart.session import session_builder
from vitalmart.sources.scratch import materialize, create_scratch_folder, scratch_scope


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the fixed or learned rules, including null and empty texts.

    Duplicate rows get the same verdict, and a null id does not affect it.
    """
    labels = tables.training_labels(spark, sf_dir)
    rules = quality_rules.learn_rules(tables.documents(spark, sf_dir), labels)
    return (
        quality_rules.apply_rules(_set_aside(docs), rules)
        .filter("kept")
        .select("given.*")
    )


def filter_by_score(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose classifier score is below the threshold. Null text is scored as empty.

    Duplicate rows get the same verdict, and a null id does not affect it.
    """
    labels = tables.training_labels(spark, sf_dir)
    model = quality_classifier.train_classifier(tables.documents(spark, sf_dir), labels)
    scored_df = quality_classifier.score_quality(_set_aside(docs), model)
    return scored_df.filter(col("score") >= queries.MIN_QUALITY_SCORE).select("given.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, from each group of near duplicates.

    Null and empty texts form one group. Rows with a null id are deduplicated by text.
    """
    return simhash.drop_near_duplicates(docs, queries.SHINGLE_WORDS, queries.GRID)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with ``[REDACTED]`` and update ``n_chars`` where the text changes.

    No rows are dropped. Null texts and texts without secrets are left unchanged.
    """
    scanned_df = secret_scan.find_secrets(
        _set_aside(docs), secret_scan.learn_corpus_formats(docs)
    )
    spans, text = col("spans"), col("text")
    masked_df = scanned_df.withColumn(
        "text", redact(text, spans.value_start, spans.end)
    )
    row = col("given").withField("text", text)
    if "n_chars" in docs.columns:
        length = when(size(spans) > 0, F.length(text)).otherwise(col("given.n_chars"))
        row = row.withField("n_chars", length)
    return masked_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack, returning one row per piece with ``ids``, ``sequence_id`` and ``offset``.

    ``packing.assemble_sequences`` concatenates the pieces into full sequences. Null or empty text
    yields only the end token. Duplicate rows and rows with a null id are packed like any other.
    """
    packed_df = queries.PACKER.pack(queries.token_pieces(docs.select("doc_id", "text")))
    return packed_df.select(
        *(name for name in packed_df.columns if name != "ids"), "ids"
    )


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_score),
    ("simhash_near_dedup", drop_near_duplicates),
    ("secret_scan", mask_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus, materializing each result in the shared scratch directory."""
    docs = tables.documents(spark, sf_dir)
    for name, stage in STAGES:
        stage_dir = create_scratch_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), stage_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and write the assembled sequences to Parquet."""
    parser = argparse.ArgumentParser(
        description="Turn documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("result", help="a new folder for the sequences")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder("corpus").getOrCreate()
    with scratch_scope():
        assemble_sequences(run(spark, args.data_dir)).write.parquet(args.result)


def _set_aside(docs: DataFrame) -> DataFrame:
    """Select ``text`` and nest the input row in ``given``, so operators cannot overwrite it."""
    return docs.select("text", struct("*").alias("given"))


if __name__ == "__main__":
    main()
