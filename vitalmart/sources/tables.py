"""Readers for the input tables, stored in a single directory as ``<name>.parquet``."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalmart.sources import schemas


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze table, with one row per published observation."""
    return _read(spark, data_dir, "observations", schemas.OBSERVATIONS)


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read an archived CSV delivery, with one row per line of each file."""
    return _read(spark, data_dir, "export_lines", schemas.EXPORT_LINES)


def reissue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the reissued delivery, whose schema varies by file, with one row per line."""
    return _read(spark, data_dir, "reissue_lines", schemas.EXPORT_LINES)


def revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed of corrections, deletions and late submissions."""
    return _read(spark, data_dir, "revisions", schemas.REVISIONS)


def places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the area reference table, with one row per area."""
    return _read(spark, data_dir, "places", schemas.PLACES)


def borders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read pairs of adjacent areas, which may be listed in one or both directions."""
    return _read(spark, data_dir, "borders", schemas.BORDERS)


def populations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read adult population counts by area, year and age group."""
    return _read(spark, data_dir, "populations", schemas.POPULATIONS)


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the catalogue of questions with their topic, unit and valid range."""
    return _read(spark, data_dir, "indicators", schemas.INDICATORS)


def stream_inbox(
    spark: SparkSession, inbox_dir: str, schema: StructType | str
) -> DataFrame:
    """Stream Parquet files as they arrive in ``inbox_dir`` or any of its subdirectories."""
    return spark.readStream.schema(schema).parquet(inbox_dir, recursiveFileLookup=True)


def _read(
    spark: SparkSession, data_dir: str, name: str, schema: Mapping[str, str]
) -> DataFrame:
    return spark.read.schema(schemas.to_ddl(schema)).parquet(
        f"{data_dir}/{name}.parquet"
    )
