"""Parse raw CSV deliveries into typed bronze rows and restore archived deliveries.

Each record is one line terminated by LF or CRLF, so files of any size can be split across tasks.
Line 1 is always treated as the header, and every other non-blank line produces one row: short
lines are padded with nulls, extra fields are ignored, and unparseable numbers become null.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_position,
    array_remove,
    arrow_udf,
    asc_nulls_first,
    coalesce,
    col,
    concat,
    expr,
    floor,
    isnotnull,
    isnull,
    lit,
    lower,
    ltrim,
    nvl,
    posexplode,
    regexp_extract,
    replace,
    size,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.window import Window

from vitalmart.functions import csv_fields, kernels
from vitalmart.functions.columns import with_column_no_inline
from vitalmart.functions.text import folded
from vitalmart.skew import lookup
from vitalmart.sources.schemas import GOLD_INPUT_COLUMNS, OBSERVATIONS
from vitalmart.sources.scratch import materialize, create_scratch_folder

STANDARD_COLUMN_NAMES = [name.lower() for name in OBSERVATIONS]

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# An archived line may contain quoted line breaks. Restored files encode them as two code points
# that Unicode reserves for internal use, and they are decoded on read.
_NEWLINE_PLACEHOLDERS = {"\n": "\ufdd0", "\r": "\ufdd1"}

# Columns that jobs add alongside a delivery's extra columns.
_RESERVED_COLUMN_NAMES = (
    "sourcefile",
    "batch",
    "stratificationcategory",
    "stratification",
)


class Delivery(NamedTuple):
    """The parsed rows and file metadata of a CSV delivery.

    Attributes:
        rows: the bronze columns, then any extra columns as strings, then ``SourceFile``.
        files: the header ``Names`` of each ``SourceFile``, and the ``Reason`` if it was rejected.
        further: the extra (non-bronze) column names in accepted headers, lowercased and sorted.
    """

    rows: DataFrame
    files: DataFrame
    further: list[str]

    def refused(self) -> DataFrame:
        """Return the files rejected for an invalid header, each with its reason."""
        return self.files.filter(isnotnull("Reason")).select("SourceFile", "Reason")


def read_delivery(
    spark: SparkSession, path: str, by_position: bool = False
) -> DataFrame:
    """Read a CSV file, or all files under a folder, as observations plus any extra columns.

    Columns are mapped by each file's own header, and an invalid header raises ``ValueError``;
    ``open_delivery`` skips and reports such files instead. ``by_position`` ignores the headers and
    maps fields in bronze column order.
    """
    delivery = open_delivery(spark, path, by_position)
    if not by_position and (rejected_file := delivery.refused().first()):
        raise ValueError(f"{rejected_file.SourceFile} {rejected_file.Reason}")
    return delivery.rows.drop("SourceFile")


def open_delivery(
    spark: SparkSession, path: str, by_position: bool = False
) -> Delivery:
    """Parse a CSV file, or all files under a folder, with ``parse_lines``."""
    return parse_lines(
        _flag_header_lines(spark.read.options(**_TEXT_OPTIONS).text(path)), by_position
    )


def stream_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from arriving CSV files. Micro-batches hold whole files for ``parse_lines``."""
    return _flag_header_lines(spark.readStream.options(**_TEXT_OPTIONS).text(path))


def parse_lines(lines: DataFrame, by_position: bool = False) -> Delivery:
    """Parse the lines (``SourceFile``, ``IsHeader``, ``LineText``) of whole files into typed rows.

    Header names are trimmed and lowercased, and empty ones are ignored. A file is rejected if its
    header is blank, has duplicate names or is missing a column required by the gold layer.
    """
    headers = lines.filter("IsHeader")
    data_lines = lines.filter(~col("IsHeader") & ~csv_fields.is_blank("LineText"))
    if by_position:
        metadata_columns = lit(STANDARD_COLUMN_NAMES).alias("Names"), lit(None).cast(
            "string"
        ).alias("Reason")
        parsed = with_column_no_inline(
            data_lines, "Fields", csv_fields.parse_line("LineText", OBSERVATIONS)
        )
        columns = _bronze_columns([col("Fields")[name] for name in OBSERVATIONS])
        files = headers.select("SourceFile", *metadata_columns)
        return Delivery(parsed.select(*columns, "SourceFile"), files, [])

    files = headers.select("SourceFile", _header_names().alias("Names"))
    files = materialize(files.withColumn("Reason", _rejection_reason()))
    accepted_files = files.filter(isnull("Reason"))
    max_positions = dict(
        accepted_files.select(posexplode("Names")).groupBy("col").max("pos").collect()
    )
    extra_names = sorted(max_positions.keys() - {"", *STANDARD_COLUMN_NAMES})
    names = STANDARD_COLUMN_NAMES + extra_names
    num_fields = max(max_positions.values(), default=0) + 1

    positions = transform(
        lit(names), lambda name: array_position("Names", name).cast("int") - 1
    )
    with_positions = lookup(
        data_lines,
        accepted_files.select("SourceFile", positions.alias("Places")),
        ["SourceFile"],
    )
    fields_struct = csv_fields.parse_line(
        "LineText", [f"Field{i}" for i in range(num_fields)]
    )
    parsed = with_column_no_inline(with_positions, "Fields", fields_struct).withColumn(
        "Fields", array("Fields.*")
    )
    fields = [expr(f"get(Fields, Places[{i}])") for i in range(len(names))]
    bronze_fields = fields[: len(OBSERVATIONS)]
    extra_fields = fields[len(OBSERVATIONS) :]
    extra_columns = [
        field.alias(extra_column_name(name))
        for name, field in zip(extra_names, extra_fields, strict=True)
    ]
    return Delivery(
        parsed.select(*_bronze_columns(bronze_fields), *extra_columns, "SourceFile"),
        files,
        extra_names,
    )


def extra_column_name(name: str) -> str:
    """Return the column name for an extra header field.

    Reserved names get a trailing space, which cannot collide because header names are trimmed.
    """
    return f"{name} " if name in _RESERVED_COLUMN_NAMES else name


def restore_files(
    lines: DataFrame,
    path: str,
    outer_partition_cols: Sequence[str] = (),
    lines_per_file: int = 250_000,
) -> None:
    """Write archived lines back to CSV files under ``<path>/FileID=<id>/Part=<n>``.

    A large file is split into parts that each start with its header, so that no task writes more
    than ``lines_per_file`` lines of it. A file whose header was not archived gets a blank one.
    ``outer_partition_cols`` lists additional partition columns that precede ``FileID``.
    """
    partition_cols = [*outer_partition_cols, "FileID", "Part"]
    is_header = col("LineNo") == 1
    parts = lines.withColumn("Part", floor(col("LineNo") / lines_per_file))
    file_header = F.min("LineText").over(Window.partitionBy("FileID"))
    headers = (
        parts.groupBy(partition_cols)
        .agg(F.min(when(is_header, col("LineText"))).alias("LineText"))
        .withColumn("LineText", coalesce(file_header, lit("")))
    )
    (
        parts.filter(~is_header)
        .select(*partition_cols, "LineNo", "LineText")
        .unionByName(headers, allowMissingColumns=True)
        .repartition(*partition_cols)
        .sortWithinPartitions(*partition_cols, asc_nulls_first("LineNo"))
        .select(
            *partition_cols,
            _replace_all(col("LineText"), _NEWLINE_PLACEHOLDERS).alias("LineText"),
        )
        .write.partitionBy(partition_cols)
        .text(path)
    )


def restore_to_scratch(lines: DataFrame) -> str:
    """Restore archived lines to CSV files in a new scratch folder and return its path."""
    path = f"{create_scratch_folder(lines.sparkSession, 'delivery')}/raw"
    restore_files(lines, path)
    return path


def restored_file_id() -> Column:
    """Extract the archived ``FileID`` from a restored ``SourceFile`` path."""
    return (
        regexp_extract("SourceFile", r"/FileID=(-?\d+)/Part=", 1)
        .cast("long")
        .alias("FileID")
    )


def _flag_header_lines(raw_lines: DataFrame) -> DataFrame:
    """Flag the first row of each file's first split, as the text source has no line numbers."""
    file_path = col("_metadata.file_path")
    first_split_id = when(col("_metadata.file_block_start") == 0, xxhash64(file_path))
    # The result depends on the previous row, so filters must not be pushed below this UDF.
    is_file_start = arrow_udf(kernels.run_starts, "boolean").asNondeterministic()
    line = _replace_all(
        col("value"),
        {placeholder: char for char, placeholder in _NEWLINE_PLACEHOLDERS.items()},
    )
    without_trailing_cr = expr(
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value)"
    )
    return raw_lines.select(
        file_path.alias("SourceFile"),
        is_file_start(first_split_id).alias("IsHeader"),
        without_trailing_cr.alias("value"),
    ).select("SourceFile", "IsHeader", line.alias("LineText"))


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def _header_names() -> Column:
    fields = csv_fields.split_fields(ltrim("LineText", lit(csv_fields.BYTE_ORDER_MARK)))
    return transform(
        fields, lambda field: nvl(folded(csv_fields.unquote_field(field)), lit(""))
    )


def _rejection_reason() -> Column:
    non_empty_names = array_remove("Names", "")
    missing_columns = F.filter(
        lit(GOLD_INPUT_COLUMNS), lambda name: ~array_contains("Names", lower(name))
    )
    return (
        when(size(non_empty_names) == 0, "has no header")
        .when(
            size(missing_columns) > 0,
            concat(lit("lacks "), array_join(missing_columns, ", ")),
        )
        .when(
            size(array_distinct(non_empty_names)) < size(non_empty_names),
            "names a column twice",
        )
    )


def _bronze_columns(fields: Sequence[Column]) -> list[Column]:
    return [
        csv_fields.try_cast_text(field, data_type).alias(name)
        for field, (name, data_type) in zip(fields, OBSERVATIONS.items(), strict=True)
    ]
