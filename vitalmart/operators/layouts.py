"""Profiling and unpivoting for deliveries whose schema is known only from their file headers."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    expr,
    inline,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    struct,
)

from vitalmart.functions.text import quote_identifier
from vitalmart.sources.delivery import Delivery, extra_column_name
from vitalmart.sources.schemas import OBSERVATIONS

_CELL_ARRAY_TYPE = "array<struct<ColumnName: string, CellText: string>>"


def unpivot_extra_columns(
    df: DataFrame, id_columns: Sequence[str], extra_names: Sequence[str]
) -> DataFrame:
    """Return one row per non-null extra cell. An input row with none appears once, with nulls."""
    non_null_cells = F.filter(
        _to_cell_array(_get_extra_columns(extra_names)),
        lambda cell: isnotnull(cell.CellText),
    )
    return df.select(*id_columns, inline_outer(non_null_cells))


def profile_column_usage(delivery: Delivery, file_id: Column) -> DataFrame:
    """Count each column's non-null, null and distinct values, and accepted files containing it."""
    # Adding 0 normalizes -0.0 to 0.0, so they count as one distinct value.
    string_columns = {
        name.lower(): (
            col(name) if data_type == "string" else (col(name) + 0).cast("string")
        )
        for name, data_type in OBSERVATIONS.items()
    } | _get_extra_columns(delivery.further)
    value_stats = (
        delivery.rows.select(inline(_to_cell_array(string_columns)))
        .groupBy("ColumnName", "CellText")
        .count()
        .groupBy("ColumnName")
        .agg(
            expr("sum(if(CellText IS NULL, 0, count)) AS FilledCount"),
            expr("sum(if(CellText IS NULL, count, 0)) AS NullCount"),
            count("CellText").alias("DistinctCount"),
        )
    )
    file_counts = (
        delivery.files.filter(isnull("Reason"))
        .select(file_id.alias("File"), explode("Names").alias("ColumnName"))
        .groupBy("ColumnName")
        .agg(count_distinct("File").alias("FileCount"))
    )
    names = delivery.rows.sparkSession.tvf.explode(lit(list(string_columns))).toDF(
        "ColumnName"
    )
    return (
        names.join(file_counts, "ColumnName", "left")
        .join(value_stats, "ColumnName", "left")
        .fillna(0)
    )


def _get_extra_columns(extra_names: Sequence[str]) -> dict[str, Column]:
    return {
        name: col(quote_identifier(extra_column_name(name))) for name in extra_names
    }


def _to_cell_array(columns: Mapping[str, Column]) -> Column:
    cells = [
        struct(lit(name), column.alias("CellText")) for name, column in columns.items()
    ]
    return array(*cells).cast(_CELL_ARRAY_TYPE)
