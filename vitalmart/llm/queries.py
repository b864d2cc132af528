"""Queries that run each corpus operator with production settings on a full table in a directory.

The results are audit reports. They contain counts and digests instead of tokens and matched text,
so that two runs can be compared without storing or exposing that content.
"""

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    transform,
)

from vitalmart.llm import (
    bpe,
    license_scan,
    pii,
    prefix_forest,
    quality_classifier,
    quality_rules,
    secret_scan,
    simhash,
    tables,
)
from vitalmart.llm.labelled import held_out
from vitalmart.llm.license_texts import BASE_PHRASES, TEMPLATES
from vitalmart.llm.packing import Packer
from vitalmart.llm.url_filter import classify_pages
from vitalmart.llm.url_rules import UrlRule

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 1
PACKER = Packer(capacity=4096)
SHINGLE_WORDS = 3
GRID = simhash.PopcountGrid(max_distance=3)
MIN_QUALITY_SCORE = 0.3
NUM_NEIGHBORS = 5
QUERY_ID_MODULUS = 50
URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def load_tokenizer(tokenizer_dir: str | None = None) -> bpe.BpeTokenizer:
    """Load the production tokenizer from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return bpe.BpeTokenizer(os.path.join(directory, TOKENIZER_FILE))


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Split documents into pieces that fit a sequence, with position, checksum and token ids."""
    pieces = PACKER.cut(
        docs, END_OF_DOCUMENT_ID, load_tokenizer(tokenizer_dir).ids_of("text")
    )
    return pieces.select("doc_id", "piece", "start", "length", "ids_crc32", "ids")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return PACKER.pack(
        token_pieces(tables.documents(spark, data_dir), tokenizer_dir).drop("ids")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.near_duplicate_groups(
        tables.documents(spark, data_dir), SHINGLE_WORDS, GRID
    )
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    tokenizer = load_tokenizer(tokenizer_dir)
    return tokenizer.decode(tokenizer.encode(tables.documents(spark, data_dir))).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(bpe.as_bytes(col("ids")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's email, IP address, card and phone counts, and all its PII spans."""
    scanned_docs = pii.find_pii(tables.documents(spark, data_dir))
    return _summarize_spans(
        scanned_docs, [recognizer.kind for recognizer in pii.BASE_RECOGNIZERS]
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow or block verdict and the rule matching its own URL, if any."""
    classified_pages = classify_pages(tables.pages(spark, data_dir), URL_RULES)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 5 nearest neighbors of those whose id is a multiple of 50."""
    vectors = tables.embeddings(spark, data_dir)
    queries = vectors.filter(col("vec_id") % QUERY_ID_MODULUS == 0)
    return prefix_forest.nearest_neighbors(queries, vectors, NUM_NEIGHBORS)


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret pattern counts and all its spans, including format matches."""
    docs = tables.documents(spark, data_dir)
    scanned_docs = secret_scan.find_secrets(
        docs, secret_scan.learn_corpus_formats(docs)
    )
    return _summarize_spans(scanned_docs, list(secret_scan.PATTERNS))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the fixed and learned rules and return each document's counts, verdict and reason."""
    docs = tables.documents(spark, data_dir)
    rules = quality_rules.learn_rules(docs, tables.training_labels(spark, data_dir))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality_rules.apply_rules(docs, rules).select(
        "doc_id",
        *(f"counts.{name}" for name in count_fields),
        "base_failed",
        "kept",
        "reason",
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base phrase positions, license labels and highest coverage."""
    base_template_ids = [TEMPLATES.index(phrase) for phrase in BASE_PHRASES]
    all_findings = col("licenses")
    base_findings = F.filter(
        all_findings, lambda finding: finding.template.isin(base_template_ids)
    )

    def format_labels(findings: Column) -> Column:
        return array_join(sort_array(array_distinct(findings.label)), ",")

    return license_scan.find_licenses(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_findings).cast("long").alias("n_base"),
        array_min(base_findings.start).alias("first_word"),
        array_max(base_findings.start).alias("last_word"),
        format_labels(base_findings).alias("base_labels"),
        format_labels(all_findings).alias("labels"),
        coalesce(array_max(all_findings.coverage), lit(0.0)).alias("score"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and holdout flag."""
    docs = tables.documents(spark, data_dir)
    model = quality_classifier.train_classifier(
        docs, tables.training_labels(spark, data_dir)
    )
    return quality_classifier.score_quality(docs, model).select(
        "doc_id",
        held_out(col("doc_id")).alias("held_out"),
        "score",
        (col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted"),
    )


def _summarize_spans(scanned_docs: DataFrame, base_kinds: Sequence[str]) -> DataFrame:
    """Return counts per base kind, a digest of their spans, and all spans as ``kind:start:end``."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", parts)

    return scanned_docs.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )
