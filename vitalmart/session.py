"""Recommended Spark session configuration. The jobs also run in any other session."""

from pyspark.sql import SparkSession

OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if it adds a shuffle downstream.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let each task keep one writer open per year partition to avoid sorting before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Observations compress to a few bytes each, so split even small files across several tasks.
    "spark.sql.files.openCostInBytes": "1m",
    # Streaming state grows with areas and revisions, so keep it off-heap in RocksDB.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording the Python call site of every column takes longer than planning a small query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A gold build or a micro-batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def session_builder(app_name: str = "vitalmart") -> SparkSession.Builder:
    """A builder to which the caller adds the master, memory and ``spark.checkpoint.dir``."""
    return SparkSession.builder.appName(app_name).config(map=OPTIONS)
