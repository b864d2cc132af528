"""Readers for corpus tables, stored in a single directory as ``<name>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from vitalmart.llm.labelled import held_out
from vitalmart.sources.files import Folder

# A single file in this size range usually has one row group, which only one task can read.
_REPARTITION_BYTES_RANGE = range(2**20, 256 * 2**20)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``.

    A corpus stored as one small file is repartitioned across all cores, because processing the text
    costs more than shuffling it.
    """
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    match docs.inputFiles():
        case [path] if Folder(spark, unquote(path)).size() in _REPARTITION_BYTES_RANGE:
            return docs.repartition(spark.sparkContext.defaultParallelism, "doc_id")
    return docs


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels, excluding the holdout set: ``doc_id`` and ``quality`` (1 good, 0 bad)."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    return labels.filter(~held_out(col("doc_id"))).select("doc_id", "quality")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled web pages: ``page_id``, ``url`` and ``html``."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
