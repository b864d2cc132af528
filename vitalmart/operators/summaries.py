"""Approximate summaries of large datasets: quantiles, distinct-count sketches and weighted samples."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    log,
    percentile_approx,
    row_number,
    sequence,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import all_not_null, hashed_uniform, join_null_safe
from vitalmart.skew import lookup, materialize_sized

STRATUM_KEY = ["LocationAbbr", "Topic"]
SAMPLED_COLUMNS = [
    *STRATUM_KEY,
    "YearStart",
    "LocationID",
    "DataSource",
    "Question",
    "StratificationCategory1",
    "Stratification1",
    "DataValue",
]

# A sketch retains at most 2^14 hashes (128 KiB). Counts are exact up to that and within 1% above it.
_SKETCH_SIZE_LOG2 = 14


def compute_value_quantiles(
    observations: DataFrame,
    percentiles: Sequence[int] = (5, 25, 50, 75, 95),
    accuracy: int = 1000,
) -> DataFrame:
    """Compute the count, min, max and approximate quantiles per question and year.

    The relative rank error of the quantiles is 1 / ``accuracy``.
    """
    quantiles = percentile_approx(
        "DataValue", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        observations.filter(all_not_null("DataValue"))
        .groupBy("Question", "YearStart")
        .agg(
            count("*").alias("ValueCount"),
            F.min("DataValue").alias("LowestValue"),
            *[
                quantiles[index].alias(f"P{pct:02}")
                for index, pct in enumerate(percentiles)
            ],
            F.max("DataValue").alias("HighestValue"),
        )
    )


def coverage_sketches(observations: DataFrame) -> DataFrame:
    """Compute the value count and a mergeable theta sketch of distinct areas per topic and year."""
    return (
        observations.filter(
            all_not_null("Topic", "YearStart", "LocationID", "DataValue")
        )
        .groupBy("Topic", "YearStart")
        .agg(
            count("*").alias("RecordCount"),
            theta_sketch_agg("LocationID", _SKETCH_SIZE_LOG2).alias("Areas"),
        )
    )


def estimate_cumulative_coverage(sketches: DataFrame) -> DataFrame:
    """Estimate yearly and cumulative distinct areas per topic using only ``coverage_sketches``."""
    running_window = Window.partitionBy("Topic").orderBy("YearStart")
    merged_sketch = theta_union_agg("Areas", _SKETCH_SIZE_LOG2).over(running_window)
    return sketches.withColumns(
        {
            "AreasInYear": theta_sketch_estimate("Areas"),
            "AreasToDate": theta_sketch_estimate(merged_sketch),
        }
    ).drop("Areas")


def estimate_coverage_between(
    sketches: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Estimate distinct areas per topic over a range of years using only ``coverage_sketches``."""
    merged_sketch = theta_union_agg("Areas", _SKETCH_SIZE_LOG2)
    return (
        sketches.filter(col("YearStart").between(first_year, last_year))
        .groupBy("Topic")
        .agg(theta_sketch_estimate(merged_sketch).alias("Areas"))
    )


def draw_stratified_sample(
    observations: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Randomly sample up to ``sample_size`` rows per state and topic, with sampling weights.

    Each row gets an exponentially distributed arrival time and the earliest are selected. Times
    are derived from a row hash, so the sample does not depend on order, partitioning or retries.
    Duplicate rows share a hash; with n duplicates remaining, the next interarrival time has rate
    n. Only hashes are shuffled, and the few sampled rows are looked up afterwards.
    """
    hashed = observations.select(
        *SAMPLED_COLUMNS,
        _fingerprint(STRATUM_KEY).alias("Stratum"),
        _fingerprint(SAMPLED_COLUMNS).alias("Row"),
    )

    def draw_interarrival(copy_index: Column) -> Column:
        return -log(hashed_uniform(seed, "Row", copy_index)) / (
            col("count") - copy_index
        )

    copy_index, first_index = col("Copy"), lit(0)
    copy_arrival = aggregate(
        sequence(first_index, copy_index),
        lit(0.0),
        lambda acc, i: acc + draw_interarrival(i),
    )
    copy_indices = sequence(
        first_index, least("count", lit(sample_size)).cast("int") - 1
    )

    def select_earliest(df: DataFrame, arrival_time: Column) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy("Stratum").orderBy("Arrival", "Row")
        )
        ranked = df.withColumn("Arrival", arrival_time).withColumn("Place", rank)
        return ranked.filter(col("Place") <= sample_size)

    candidates = select_earliest(
        hashed.groupBy("Stratum", "Row").count(), draw_interarrival(first_index)
    )
    sampled = select_earliest(
        candidates.withColumn("Copy", explode(copy_indices)), copy_arrival
    )
    hash_cols = ["Stratum", "Row"]
    sampled_keys = materialize_sized(sampled.select(hash_cols))
    sampled_rows = lookup(hashed, sampled_keys, hash_cols, "left_semi").dropDuplicates(
        hash_cols
    )
    stratum_weights = observations.groupBy(STRATUM_KEY).agg(
        count("*").alias("StratumRows"),
        (count("*") / least(count("*"), lit(sample_size))).alias("SampleWeight"),
    )
    return join_null_safe(
        sampled_keys.rows.join(sampled_rows, hash_cols), stratum_weights, STRATUM_KEY
    ).drop(*hash_cols)


def _fingerprint(columns: Sequence[str]) -> Column:
    # xxhash64 skips nulls, so also hash a null flag per column to distinguish their positions.
    return xxhash64(*columns, *map(isnull, columns))
