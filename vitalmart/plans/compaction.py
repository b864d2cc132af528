"""A bronze table with incremental appends and small-file compaction, clustered by location."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    expr,
    lag,
    lit,
    when,
    xxhash64,
)

from vitalmart.functions.columns import join_null_safe
from vitalmart.functions.exact import sum_totals, exact_sum, total_to_double
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.schemas import OBSERVATIONS, to_ddl
from vitalmart.sources.scratch import materialize


class BronzeTable:
    """Observations partitioned by year. A compacted file has at most ``rows_per_file`` rows."""

    def __init__(self, spark: SparkSession, path: str, rows_per_file: int = 500_000):
        self._table = PartitionedTable(spark, path, to_ddl(OBSERVATIONS), "YearStart")
        self._rows_per_file = rows_per_file

    def append(self, observations: DataFrame) -> None:
        """Append a batch of observations as new files."""
        self._table.append(observations.select(*OBSERVATIONS))

    def read(self) -> DataFrame:
        """Read the current table contents."""
        return self._table.read().select(*OBSERVATIONS)

    def layout(self) -> DataFrame:
        """Return ``RowCount``, ``Files``, ``LargestFileRows`` and ``IsCompact`` for each year.

        A partition is compact if no file exceeds the row limit, it has at most twice the minimum
        number of files, and their ``LocationID`` ranges overlap only at the boundaries, if at all.
        """
        file_stats = (
            self._files()
            .groupBy("YearStart", "_metadata.file_path")
            .agg(expr("count(*) AS Size"), F.min("LocationID"), F.max("LocationID"))
            .toDF("YearStart", "File", "Size", "Low", "High")
        )
        location_window = Window.partitionBy("YearStart").orderBy("Low", "High")
        overlaps = coalesce(lag("High").over(location_window) > col("Low"), lit(False))
        is_compact = (
            (F.max("Size") <= self._rows_per_file)
            & (count("*") <= 2 * ceil(F.sum("Size") / self._rows_per_file))
            & ~bool_or("Overlaps")
        )
        return (
            file_stats.withColumn("Overlaps", overlaps)
            .groupBy("YearStart")
            .agg(
                F.sum("Size").alias("RowCount"),
                count("*").alias("Files"),
                F.max("Size").alias("LargestFileRows"),
                is_compact.alias("IsCompact"),
            )
        )

    def compact(self) -> None:
        """Atomically rewrite all year partitions that are not compact.

        Each task gets a range of at least two files' worth of rows, so at most half of a year's
        files are undersized. The range key is salted to spread a skewed location across tasks.
        """
        fragmented = (
            self.layout().filter("NOT IsCompact").select("YearStart", "RowCount")
        )
        if not (rows_per_year := dict(fragmented.collect())):
            return
        num_partitions = max(
            1, sum(rows_per_year.values()) // (2 * self._rows_per_file)
        )
        salt = xxhash64("_metadata.file_path", "_metadata.row_index")
        clustered = (
            self._files()
            .filter(self._table.in_partitions(rows_per_year))
            .repartitionByRange(num_partitions, "YearStart", "LocationID", salt)
            .sortWithinPartitions("YearStart", "LocationID")
        )
        self._table.replace_partitions(
            clustered,
            rows_per_year,
            presorted=True,
            maxRecordsPerFile=self._rows_per_file,
        )

    def control_totals(self) -> DataFrame:
        """Return each year's location count and exact value sum, which compaction must preserve."""
        return (
            self.read()
            .groupBy("YearStart", "LocationID")
            .agg(
                exact_sum("DataValue").alias("Total"),
                count("DataValue").alias("Values"),
            )
            .groupBy("YearStart")
            .agg(
                count("LocationID").alias("LocationCount"),
                when(F.sum("Values") > 0, sum_totals("Total")).alias("ValueSum"),
            )
            .withColumn("ValueSum", total_to_double("ValueSum"))
        )

    def _files(self) -> DataFrame:
        """Read the rows with their file ``_metadata``. Requires at least one prior load."""
        self._table.settle()
        return self._table.spark.read.schema(self._table.schema).parquet(
            self._table.path
        )


def compact_and_describe(bronze: BronzeTable) -> DataFrame:
    """Compact the table and return each year's control totals and before/after file counts."""
    before = materialize(
        bronze.layout().selectExpr("YearStart", "Files AS FilesBefore")
    )
    bronze.compact()
    after = join_null_safe(bronze.layout(), bronze.control_totals(), ["YearStart"])
    return join_null_safe(after, before, ["YearStart"]).selectExpr(
        "YearStart",
        "RowCount",
        "LocationCount",
        "ValueSum",
        "FilesBefore",
        "Files AS FilesAfter",
        "LargestFileRows",
    )
