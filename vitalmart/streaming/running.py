"""Base class and shared helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from vitalmart.sources.files import Folder

_session_options_lock = threading.Lock()


class StreamingJob(ABC):
    """Maintains tables under ``path`` from a stream, with its checkpoint stored alongside them.

    A job restarted with the same path resumes from its checkpoint. By default it processes all
    available data and stops, which suits scheduled runs. With a trigger ``interval`` such as
    ``"1 minute"`` it keeps running.
    """

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        self.spark = spark
        self.path = path
        self.interval = interval
        self._progress = Folder(spark, f"{path}/_progress")

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    def has_progress(self) -> bool:
        """Return whether a checkpoint from a previous run exists under this path."""
        return self._progress.exists()

    def start(
        self, stream: DataFrame, state_partitions: int | None = None
    ) -> StreamingQuery:
        """Start the streaming query.

        The first run permanently fixes the number of state partitions. Spark uses the session's
        shuffle partition count unless ``state_partitions`` is given. Each partition commits a file
        per micro-batch, so a count tuned for batch jobs is usually far too high.
        """
        options = {}
        if state_partitions:
            options["spark.sql.shuffle.partitions"] = str(state_partitions)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = self._define(stream).trigger(**trigger)
        with _session_options(self.spark, options):
            return writer.start(checkpointLocation=self._progress.path)

    def run(self, stream: DataFrame, state_partitions: int | None = None) -> None:
        """Start the query and block until it terminates, stopping it if the wait is interrupted."""
        query = self.start(stream, state_partitions)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    @abstractmethod
    def _define(self, stream: DataFrame) -> DataStreamWriter:
        """Define the job's transformations and sink."""


@contextmanager
def _session_options(spark: SparkSession, options: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session options. Queries started in the block keep their own copy."""
    with _session_options_lock:
        original_options = {name: spark.conf.get(name) for name in options}
        try:
            for name, value in options.items():
                spark.conf.set(name, value)
            yield
        finally:
            for name, value in original_options.items():
                spark.conf.set(name, value)
