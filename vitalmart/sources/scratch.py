"""Intermediate tables in the cluster's shared folder, ``spark.checkpoint.dir``.

A result that several steps read is written there as Parquet. That cuts its lineage, survives the
loss of any executor, and tells the planner its true size, so that Spark broadcasts it only while
it is under ``spark.sql.autoBroadcastJoinThreshold`` and shuffles it otherwise.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from vitalmart.sources.files import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the application or enclosing ``scratch_scope`` exits."""
    folder = _create_in_shared_storage(spark, f"vitalmart-{label}")
    folder.remove_at_exit()
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder.path


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new scratch folder."""
    return f"{output_dir or create_scratch_folder(spark, 'output')}/{name}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block when it exits.

    Jobs that persist their results use this so that a stream can run for months without filling
    shared storage. DataFrames backed by those folders must not outlive the block.
    """
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write the rows as Parquet to a new scratch folder or an unused path, and read them back."""
    spark = rows.sparkSession
    path = path or create_scratch_folder(spark, "step")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metric(
    rows: DataFrame, metric: Column, path: str | None = None
) -> tuple[DataFrame, Any]:
    """Materialize the rows and return them with an aggregate metric observed during the write."""
    observation = Observation()
    materialized = materialize(rows.observe(observation, metric.alias("value")), path)
    return materialized, observation.get["value"]


def materialize_with_count(
    rows: DataFrame, path: str | None = None
) -> tuple[DataFrame, int]:
    """Materialize the rows and return them with the row count."""
    return materialize_with_metric(rows, count("*"), path)


def _create_in_shared_storage(spark: SparkSession, name: str) -> ManagedFolder:
    """Create a folder in the checkpoint directory, or else the warehouse if executors share it."""
    spark_context = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None)
        or spark_context.getCheckpointDir()
    ):
        return ManagedFolder(spark, f"{checkpoint_dir}/{name}")
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if not warehouse_dir.startswith("file:"):
        return ManagedFolder(spark, f"{warehouse_dir}/{name}")
    if not spark_context.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    try:
        return ManagedFolder(spark, f"{warehouse_dir}/{name}")
    except OSError:
        # The default warehouse is in the working directory, which may be read-only.
        return ManagedFolder(spark, f"{SparkFiles.getRootDirectory()}/{name}")
