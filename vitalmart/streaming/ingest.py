"""Streaming ingestion of CSV files into the bronze table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, isnull
from pyspark.sql.streaming import DataStreamWriter

from vitalmart.functions.text import quote_identifier
from vitalmart.sources.delivery import (
    STANDARD_COLUMN_NAMES,
    Delivery,
    extra_column_name,
    parse_lines,
)
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.schemas import OBSERVATIONS, to_ddl
from vitalmart.sources.scratch import scratch_scope
from vitalmart.streaming.running import StreamingJob

_FILES_SCHEMA = "SourceFile string, Names array<string>, Reason string, Batch bigint"


class BronzeIngest(StreamingJob):
    """Appends each file from ``stream_delivery`` to a bronze table exactly once.

    Columns are mapped by each file's header unless ``by_position`` is set. The schema evolves: a
    string column is added when it first appears in an accepted file. Existing rows are not
    rewritten and read as null in that column. A manifest lists every file with its header and
    rejection reason, if any. Both tables are partitioned by batch, so a retried batch overwrites
    its own partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        by_position: bool = False,
    ):
        super().__init__(spark, path, interval)
        self._files = PartitionedTable(spark, f"{path}/files", _FILES_SCHEMA, "Batch")
        self._by_position = by_position

    def _define(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._append)

    def read(self) -> DataFrame:
        return self.stored().rows

    def stored(self) -> Delivery:
        """Return all ingested rows, the file manifest and the extra column names."""
        files_df = self._files.read().drop("Batch")
        header_names_df = (
            files_df.filter(isnull("Reason")).select(explode("Names")).distinct()
        )
        extra_columns = sorted(
            {name for (name,) in header_names_df.collect()}
            - {"", *STANDARD_COLUMN_NAMES}
        )
        return Delivery(
            self._bronze(extra_columns).read().drop("Batch"), files_df, extra_columns
        )

    def _append(self, lines_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            delivery = parse_lines(lines_df, self._by_position)
            self._files.replace_partition(delivery.files, batch_id)
            self._bronze(delivery.further).replace_partition(delivery.rows, batch_id)

    def _bronze(self, extra_columns: Sequence[str]) -> PartitionedTable:
        extra_schema = {
            quote_identifier(extra_column_name(name)): "string"
            for name in extra_columns
        }
        schema = to_ddl(
            {**OBSERVATIONS, **extra_schema, "SourceFile": "string", "Batch": "bigint"}
        )
        return PartitionedTable(self.spark, f"{self.path}/bronze", schema, "Batch")
