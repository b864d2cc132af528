"""Raw CSV ingestion: permissive loading, strict loading with quarantine, and schema inference."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import raw_lines
from vitalmart.plans.intake import load_lines_strictly
from vitalmart.queries import sql_parts as sql
from vitalmart.sources import tables
from vitalmart.sources.delivery import read_delivery, restore_to_scratch
from vitalmart.sources.schemas import GOLD_INPUT_COLUMNS
from vitalmart.sources.scratch import output_path

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?[0-9]+([.][0-9]+)?"
_SPLIT_LINES_SQL = sql.split_lines("export_lines")

TYPED_LINES_SQL = f"""
SELECT *,
    {sql.cast_field("Fields[1]", "int")} AS YearStart, {sql.cast_field("Fields[2]", "bigint")} AS LocationID,
    Fields[3] AS LocationAbbr, Fields[4] AS LocationDesc, Fields[6] AS Topic, Fields[7] AS Question,
    {sql.cast_field("Fields[9]", "double")} AS DataValue,
    Fields[12] AS StratificationCategory1, Fields[13] AS Stratification1
FROM ({_SPLIT_LINES_SQL})
WHERE LineNo <> 1 AND trim(LineText, ' ') <> ''
"""


def bronze_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the raw CSV files as typed rows; unparseable numbers become null."""
    raw_path = restore_to_scratch(tables.export_lines(spark, data_dir))
    return read_delivery(spark, raw_path, by_position=True).select(GOLD_INPUT_COLUMNS)


BRONZE_CSV_LOAD_SQL = f"""
SELECT * EXCLUDE (LineID, FileID, LineNo, LineText, Fields) FROM ({TYPED_LINES_SQL})
"""


def bronze_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's column names and inferred data types."""
    return raw_lines.infer_column_types(tables.export_lines(spark, data_dir))


BRONZE_SCHEMA_INFERENCE_SQL = f"""
WITH fields AS (
    SELECT FileID, LineNo, CAST(generate_subscripts(Fields, 1) AS INTEGER) AS FieldNo,
        unnest(Fields) AS Field
    FROM ({_SPLIT_LINES_SQL})
), filled AS (
    SELECT FileID, FieldNo, trim(Field, ' ') AS Content
    FROM fields
    WHERE LineNo <> 1 AND Content <> ''
)
SELECT FileID, FieldNo, Field AS ColumnName, count(Content) AS FilledCount,
    CASE
        WHEN bool_and(regexp_full_match(Content, '{_INTEGER_PATTERN}')) THEN 'integer'
        WHEN bool_and(regexp_full_match(Content, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string'
    END AS InferredType
FROM (FROM fields WHERE LineNo = 1)
LEFT JOIN filled USING (FileID, FieldNo)
GROUP BY ALL
"""


def bronze_csv_quarantine(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the raw CSV lines with strict validation and return the quarantined lines."""
    path = output_path(spark, output_dir, "checked_lines")
    return load_lines_strictly(tables.export_lines(spark, data_dir), path).quarantined


BRONZE_CSV_QUARANTINE_SQL = f"""
SELECT LineID, FileID, LineNo, LineText,
    CASE
        WHEN len(Fields) <> 14 THEN 'field_count'
        WHEN trim(Fields[1], ' ') <> '' AND YearStart IS NULL THEN 'bad_year'
        WHEN trim(Fields[2], ' ') <> '' AND LocationID IS NULL THEN 'bad_location'
        WHEN trim(Fields[9], ' ') <> '' AND DataValue IS NULL THEN 'bad_value'
    END AS Reason
FROM ({TYPED_LINES_SQL})
WHERE Reason IS NOT NULL
"""
