"""Pre-load validation and schema inference for the archived raw lines of a CSV delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    isnotnull,
    isnull,
    lit,
    posexplode,
    regexp_replace,
    when,
)

from vitalmart.functions import csv_fields
from vitalmart.sources.schemas import EXPORT_LINES, OBSERVATIONS

# Fields that must be blank or numeric, mapped to the reject reason used when they are not.
_NUMERIC_REJECT_REASONS = {
    "YearStart": "bad_year",
    "LocationID": "bad_location",
    "DataValue": "bad_value",
}

_TYPES_NARROW_TO_WIDE = ("integer", "double", "string")
_INTEGER, _DOUBLE, _STRING = range(len(_TYPES_NARROW_TO_WIDE))


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Drop header and blank lines."""
    return lines.filter((col("LineNo") != 1) & ~csv_fields.is_blank("LineText"))


def check_lines(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed bronze columns and add its reject ``Reason``, if any."""

    def is_unparseable(name: str) -> Column:
        return ~csv_fields.is_blank(f"Fields.{name}") & isnull(name)

    bronze_columns = {
        name: csv_fields.try_cast_text(f"Fields.{name}", dtype)
        for name, dtype in OBSERVATIONS.items()
    }
    reason = coalesce(
        when(isnotnull(f"Fields.{csv_fields.MALFORMED}"), "field_count"),
        *[
            when(is_unparseable(name), code)
            for name, code in _NUMERIC_REJECT_REASONS.items()
        ],
    )
    return (
        _repartition_across_cores(filter_data_lines(lines))
        .withColumn(
            "Fields",
            csv_fields.parse_line("LineText", [*OBSERVATIONS, csv_fields.MALFORMED]),
        )
        .withColumns(bronze_columns)
        .select(*EXPORT_LINES, *OBSERVATIONS, reason.alias("Reason"))
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Return each column's name, non-blank count and narrowest type per file, using all lines.

    A single footnote marker widens a numeric column to string, which is why loading uses an
    explicit schema. Fields are pre-aggregated by file and position before the shuffle.
    """
    is_header = col("LineNo") == 1
    column_key = ["FileID", "Position"]

    def explode_fields(df: DataFrame, line: Column) -> DataFrame:
        exploded = posexplode(csv_fields.split_fields(line)).alias("Position", "Field")
        return df.select("FileID", exploded).withColumn(
            "Field", csv_fields.unquote_field("Field")
        )

    header = regexp_replace("LineText", f"^{csv_fields.BYTE_ORDER_MARK}", "")
    # Fast path: a field that starts with a letter is a string, so most fields skip the regex.
    type_rank = (
        when(F.ascii("Field") > ord("9"), _STRING)
        .when(isnull("Field") | csv_fields.is_blank("Field"), None)
        .when(~csv_fields.is_decimal("Field"), _STRING)
        .when(col("Field").contains("."), _DOUBLE)
        .otherwise(_INTEGER)
    )
    column_stats = (
        explode_fields(
            _repartition_across_cores(filter_data_lines(lines)), col("LineText")
        )
        .withColumn("Width", type_rank)
        .groupBy(column_key)
        .agg(count("Width").alias("FilledCount"), F.max("Width").alias("Width"))
    )
    return (
        explode_fields(lines.filter(is_header), header)
        .join(column_stats, column_key, "left")
        .fillna({"FilledCount": 0, "Width": _STRING})
        .select(
            "FileID",
            (col("Position") + 1).alias("FieldNo"),
            col("Field").alias("ColumnName"),
            "FilledCount",
            get(lit(list(_TYPES_NARROW_TO_WIDE)), "Width").alias("InferredType"),
        )
    )


def _repartition_across_cores(lines: DataFrame) -> DataFrame:
    """Repartition when there are fewer input files than cores.

    Lines compress well, so parsing them costs more than shuffling them.
    """
    num_cores = lines.sparkSession.sparkContext.defaultParallelism
    return (
        lines.repartition(num_cores, "LineID")
        if len(lines.inputFiles()) < num_cores
        else lines
    )
