"""Parquet tables updated through staged partition overwrites."""

from collections import defaultdict
from collections.abc import Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from vitalmart.functions.columns import union_all
from vitalmart.sources import staged
from vitalmart.sources.files import Folder
from vitalmart.sources.writers import file_per_partition

_CREATED_MARKER = "_created"


@dataclass(frozen=True)
class PartitionedTable:
    """A stored table partitioned by an integer column, such as a year, load or batch."""

    spark: SparkSession
    path: str
    schema: str
    column: str

    def read(self) -> DataFrame:
        """Read all current rows. The result is empty before the first write."""
        folders_by_base_path = defaultdict(list)
        for folders in self.folders().values():
            for folder in folders:
                folders_by_base_path[folder.rpartition("/")[0]].append(folder)
        dfs = [
            self.spark.read.schema(self.schema)
            .option("basePath", base_path)
            .parquet(*folders)
            for base_path, folders in folders_by_base_path.items()
        ]
        return union_all(dfs or [empty_dataframe(self.spark, self.schema)])

    def in_partitions(self, values: Collection[int | None]) -> Column:
        """Build a filter that selects the given partitions and prunes all others."""
        predicate = col(self.column).isin(
            [value for value in values if value is not None]
        )
        return predicate | isnull(self.column) if None in values else predicate

    def folders(self) -> dict[str, list[str]]:
        """Map each partition name to the folders containing its files."""
        return staged.locate_partitions(self.spark, self.path, f"{self.column}=*")

    def has_partition(self, value: int | None) -> bool:
        """Return whether the partition has been written, even if it is empty."""
        return bool(
            staged.locate_partitions(
                self.spark, self.path, staged.partition_name(self.column, value)
            )
        )

    def create_once(self, rows: DataFrame) -> None:
        """Write the initial rows, unless a previous run already completed the initial load."""
        folder = Folder(self.spark, self.path)
        if not folder.names(_CREATED_MARKER):
            self.replace_partitions(rows, [])
            folder.touch(_CREATED_MARKER)

    def settle(self) -> None:
        """Complete any interrupted commit. Only the table's writer may call this."""
        staged.recover_pending_commits(self.spark, self.path, self.column)

    def append(self, rows: DataFrame) -> None:
        """Append the rows to their partitions as new files."""
        self.settle()
        with file_per_partition(rows.sparkSession):
            rows.write.parquet(self.path, "append", self.column)

    def replace_partitions(
        self, rows: DataFrame, values: Collection[int | None], **options: Any
    ) -> None:
        """Atomically overwrite the given partitions with ``rows``."""
        staged.replace_partitions(rows, self.path, self.column, values, **options)

    def replace_partition(self, rows: DataFrame, value: int | None) -> None:
        """Overwrite a single partition with ``rows``."""
        self.replace_partitions(
            rows.withColumn(self.column, lit(value).cast("long")), [value]
        )


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
