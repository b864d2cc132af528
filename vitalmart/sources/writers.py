"""Support for partitioned writes that skip the per-task sort on partition columns."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import SparkSession

from vitalmart.session import OPTIONS

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

_lock = Lock()
_running_writes: Counter[SparkSession] = Counter()


@contextmanager
def file_per_partition(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers, unless the session already configures them.

    Each task keeps one file open per output partition, up to a limit. Sorting instead would buffer
    its rows uncompressed and spill many times their Parquet size. The setting is session-wide, so
    it stays in effect until the last concurrent write finishes.
    """
    with _lock:
        uses_override = (
            spark in _running_writes
            or spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
        )
        if uses_override:
            spark.conf.set(_MAX_FILE_WRITERS_KEY, OPTIONS[_MAX_FILE_WRITERS_KEY])
            _running_writes[spark] += 1
    try:
        yield
    finally:
        if uses_override:
            with _lock:
                _running_writes[spark] -= 1
                if not _running_writes[spark]:
                    del _running_writes[spark]
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)
