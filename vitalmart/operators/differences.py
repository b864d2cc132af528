"""Change detection between two deliveries or two versions of a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from vitalmart.functions.text import quote_identifier
from vitalmart.sources.schemas import MEASUREMENT_KEY


def compare_value_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count rows per measurement and value in each delivery, as ``OldRows`` and ``NewRows``."""
    columns = [*MEASUREMENT_KEY, "DataValue"]
    counts = _compare_row_counts(old.select(columns), new.select(columns))
    return counts.toDF(*columns, "OldRows", "NewRows")


def find_changed_measurements(counts: DataFrame) -> DataFrame:
    """Return the measurements in ``compare_value_counts`` output whose sets of values differ.

    Null is treated as a distinct value.
    """
    return (
        counts.groupBy(MEASUREMENT_KEY)
        .agg(
            expr("bool_or(OldRows = 0 OR NewRows = 0) AS Differs"),
            expr("count_if(OldRows > 0) AS OldCount"),
            expr("count_if(NewRows > 0) AS NewCount"),
            expr("max(if(OldRows > 0, DataValue, NULL)) AS OldValue"),
            expr("max(if(NewRows > 0, DataValue, NULL)) AS NewValue"),
        )
        .filter("Differs")
        .selectExpr(
            *MEASUREMENT_KEY,
            """CASE WHEN OldCount = 0 THEN 'insert' WHEN NewCount = 0 THEN 'delete'
            ELSE 'update' END AS ChangeType""",
            "OldCount",
            "NewCount",
            "OldValue",
            "NewValue",
        )
    )


def summarize_table_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return one row with the old, new, added and removed row counts, including duplicates."""
    return _compare_row_counts(old, new).selectExpr(
        "coalesce(sum(OldRows), 0) AS OldRows",
        "coalesce(sum(NewRows), 0) AS NewRows",
        "coalesce(sum(greatest(NewRows - OldRows, 0)), 0) AS AddedRows",
        "coalesce(sum(greatest(OldRows - NewRows, 0)), 0) AS RemovedRows",
    )


def _compare_row_counts(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences in both inputs, treating missing columns as null.

    Columns are aliased by position because their names may come from the data.
    """
    names = dict.fromkeys([*old.columns, *new.columns])
    aliases = {name: f"Column{index}" for index, name in enumerate(names)}

    def tag_version(df: DataFrame, is_new: bool) -> DataFrame:
        columns = [
            col(quote_identifier(name)).alias(aliases[name]) for name in df.columns
        ]
        return df.select(*columns, lit(is_new).alias("IsNew"))

    return (
        tag_version(old, False)
        .unionByName(tag_version(new, True), allowMissingColumns=True)
        .groupBy(*aliases.values())
        .agg(expr("count_if(NOT IsNew) AS OldRows"), expr("count_if(IsNew) AS NewRows"))
    )
