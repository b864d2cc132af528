"""Silver layer: standardize spellings and labels, and deduplicate to one row per measurement."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    first,
    isnotnull,
    lit,
    when,
    xxhash64,
)

from vitalmart.functions.text import folded
from vitalmart.operators import ordered
from vitalmart.skew import (
    SizedTable,
    aggregate_in_bounded_tasks,
    lookup,
    materialize_sized,
    materialize_with_hot_keys,
    split_by_key_filter,
)
from vitalmart.sources.schemas import MEASUREMENT_KEY, OBSERVATIONS
from vitalmart.sources.scratch import materialize

_STRING_KEY_COLUMNS = [
    name for name in MEASUREMENT_KEY if OBSERVATIONS[name] == "string"
]
_LABEL_COLUMNS = ["Topic", "DataValueUnit"]


def standardize_key_spelling(df: DataFrame) -> DataFrame:
    """Replace case and padding variants in string key columns with their most frequent spelling.

    Ties are broken by choosing the lexicographically smallest spelling.
    """
    variant_window = Window.partitionBy("Column", folded("Text")).orderBy(
        desc("count"), "Text"
    )
    replacements, size = materialize_sized(
        df.groupBy(_STRING_KEY_COLUMNS)
        .count()
        .unpivot("count", _STRING_KEY_COLUMNS, "Column", "Text")
        .groupBy("Column", "Text")
        .agg(F.sum("count").alias("count"))
        .select("Column", "Text", first("Text").over(variant_window).alias("Standard"))
        .filter("Text != Standard")
    )
    for name in _STRING_KEY_COLUMNS:
        mapping = replacements.filter(col("Column") == name).selectExpr(
            f"Text AS {name}", "Standard"
        )
        df = lookup(df, SizedTable(mapping, size), [name], "left")
        df = df.withColumn(name, coalesce("Standard", name)).drop("Standard")
    return df


def deduplicate_measurements(
    observations: DataFrame, locations: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Deduplicate observations to one row per measurement. Key columns must be non-null.

    The value is the median of the distinct values within the indicator's allowed range. Names,
    topics and units come from ``locations`` and ``indicators``, not from the observations.
    """
    catalog = materialize_sized(indicators.drop("HigherIsWorse"))
    is_out_of_range = expr("DataValue < LowestAllowed OR DataValue > HighestAllowed")

    def enrich_and_validate(df: DataFrame) -> DataFrame:
        valid_value = (
            when(is_out_of_range, None).otherwise(col("DataValue")).alias("DataValue")
        )
        enriched = lookup(df, catalog, ["Question"], "left")
        return enriched.select(*MEASUREMENT_KEY, *_LABEL_COLUMNS, valid_value)

    standardized = standardize_key_spelling(
        observations.select(*MEASUREMENT_KEY, "DataValue")
    )
    duplicate_candidates, unique_rows = map(
        enrich_and_validate, _split_duplicate_candidates(standardized)
    )
    single_row_stats = {
        # Adding zero normalizes -0.0 to 0.0, matching groupBy.
        "DataValue": col("DataValue") + 0.0,
        "ValueCount": isnotnull("DataValue").cast("bigint"),
        "SourceRows": lit(1).cast("bigint"),
    }
    medians = unique_rows.withColumns(single_row_stats).unionByName(
        _compute_medians(duplicate_candidates)
    )
    renames = {"StateAbbr": "LocationAbbr", "LocationName": "LocationDesc"}
    location_labels = locations.select("LocationID", *renames).withColumnsRenamed(
        renames
    )
    return lookup(medians, location_labels, ["LocationID"], "left").select(
        *MEASUREMENT_KEY,
        *renames.values(),
        *_LABEL_COLUMNS,
        "DataValue",
        "ValueCount",
        "SourceRows",
    )


def _split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible duplicates and rows whose measurement key is known to be unique.

    Only 8-byte key hashes are shuffled. Hash collisions are treated as possible duplicates.
    """
    hashed = df.withColumn("Fingerprint", xxhash64(*MEASUREMENT_KEY))
    key = ["Fingerprint"]
    counts = aggregate_in_bounded_tasks(
        hashed.select(key), key, lambda part: part.groupBy(key).count()
    )
    return split_by_key_filter(
        hashed, materialize(counts.filter("count > 1").select(key)), key
    )


def _compute_medians(df: DataFrame) -> DataFrame:
    """Compute the median and count of distinct values, and the source row count, per measurement."""
    df, hot_keys = materialize_with_hot_keys(df, MEASUREMENT_KEY)
    value_counts = (
        df.groupBy(*MEASUREMENT_KEY, *_LABEL_COLUMNS, "DataValue")
        .count()
        .withColumn("Usable", isnotnull("DataValue").cast("int"))
    )
    scans = {
        "Before": ordered.exclusive_prefix_sum("Usable"),
        "Size": ordered.group_sum("Usable"),
    }
    middle_value = when(expr("2 * Before BETWEEN Size - 2 AND Size"), col("DataValue"))
    return (
        ordered.apply_ordered_scans(
            value_counts, MEASUREMENT_KEY, ["DataValue"], scans, hot_keys
        )
        .groupBy(*MEASUREMENT_KEY, *_LABEL_COLUMNS)
        .agg(
            (F.min(middle_value) / 2 + F.max(middle_value) / 2).alias("DataValue"),
            F.max("Size").alias("ValueCount"),
            F.sum("count").alias("SourceRows"),
        )
    )
