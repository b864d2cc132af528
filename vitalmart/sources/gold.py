"""Gold layer storage, with one folder of Parquet files per published table."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession

from vitalmart.sources import staged
from vitalmart.sources.files import Folder
from vitalmart.sources.partitioned import empty_dataframe


@dataclass(frozen=True)
class GoldFolder:
    """Saves and reads tables at ``<path>/table=<name>``, where any Parquet reader can open them.

    A new version is staged first and swapped in once complete, so a failed save leaves the
    previous version in place.
    """

    spark: SparkSession
    path: str
    compression: str = "snappy"

    def table_path(self, name: str) -> str:
        """Return the path of the table's folder."""
        return staged.table_path(self.path, name)

    def save(self, name: str, rows: DataFrame) -> DataFrame:
        """Overwrite the table's data and schema, preserving order, and return the saved table."""
        target_path = staged.replace_table(
            rows, self.path, name, compression=self.compression
        )
        return self.spark.read.schema(rows.schema).parquet(target_path)

    def read(self, name: str, schema: str | None = None) -> DataFrame:
        """Read the table's current version. If a schema is given, a missing table is empty."""
        partition = staged.partition_name(staged.NAME_COLUMN, name)
        folders = staged.locate_partitions(self.spark, self.path, partition).get(
            partition
        )
        if schema is None:
            return self.spark.read.parquet(*folders or [self.table_path(name)])
        if folders is None:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def folder_of(self, name: str) -> Folder:
        """Recover any interrupted save and return the table's folder. For the writer only."""
        staged.recover_pending_commits(self.spark, self.path, name)
        return Folder(self.spark, self.table_path(name))

    def names(self) -> list[str]:
        """List the names of the stored tables."""
        prefix = f"{staged.NAME_COLUMN}="
        partitions = staged.locate_partitions(self.spark, self.path, f"{prefix}*")
        return sorted(partition.removeprefix(prefix) for partition in partitions)

    def reports(self) -> "GoldFolder":
        """Return the folder for job reports, which are kept separate from the published tables."""
        return replace(self, path=f"{self.path}/reports")

    def create_views(self) -> None:
        """Register the current version of each table as a temporary view with the same name."""
        for name in self.names():
            self.read(name).createOrReplaceTempView(name)
