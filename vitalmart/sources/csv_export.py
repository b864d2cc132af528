"""CSV exports for reporting tools and archives that round-trip without loss."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitalmart.sources.staged import replace_table

# Standard quoting, with whitespace preserved. Null is an empty field and an empty string is "".
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    rows: DataFrame, path: str, name: str, rows_per_file: int = 1_000_000
) -> str:
    """Write a CSV export under ``path`` and return its folder.

    An existing export with the same name is replaced only once the write is complete. Fields may
    contain line breaks, so the files are not splittable; ``rows_per_file`` keeps each one small
    enough for a single task.
    """
    return replace_table(
        rows, path, name, "csv", maxRecordsPerFile=rows_per_file, **_CSV_OPTIONS
    )


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a CSV export, failing on any record that does not match the schema."""
    # Spark reads any string equal to nullValue as null. With the default, that includes "".
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
    return reader.csv(path, multiLine=True, nullValue=null_sentinel, mode="FAILFAST")
