"""Topic averages and missing-value rates per area."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, when
from pyspark.sql.window import Window

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import rounded_mean, rounded_percent
from vitalmart.settings import DEFAULTS, Settings

AREA_TOPIC_KEY = ["LocationID", "Topic"]


def compute_topic_averages(observations: DataFrame) -> DataFrame:
    """Compute the mean per area, name variant and topic, across all years and stratifications."""
    return observations.groupBy("LocationDesc", *AREA_TOPIC_KEY).agg(
        rounded_mean("DataValue").alias("AvgPrevalence")
    )


def compute_missing_rates(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the missing rate per area and topic, flagging rounded rates above the threshold.

    This is a single aggregation, so it also supports streaming DataFrames.
    """
    counts = _summarize(observations, AREA_TOPIC_KEY).drop("AvgPrevalence")
    return _with_missing_flag(counts, settings)


def summarize_by_name_variant(observations: DataFrame) -> DataFrame:
    """Compute the mean and row counts per area, topic, name variant and state code."""
    return _summarize(observations, [*AREA_TOPIC_KEY, "LocationDesc", "LocationAbbr"])


def flag_averages(summary: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Add the missing rate and flag per area and topic to ``summarize_by_name_variant`` output.

    Rows with a null area or topic are kept with a null rate. They are also partitioned by name,
    because rows with a null area would otherwise skew the window partitions.
    """
    has_key = all_not_null(*AREA_TOPIC_KEY)
    window = Window.partitionBy(*AREA_TOPIC_KEY, when(~has_key, col("LocationDesc")))
    counts = {
        c: when(has_key, F.sum(c).over(window)) for c in ("TotalRows", "MissingRows")
    }
    return _with_missing_flag(summary.withColumns(counts), settings).drop(*counts)


def get_top_areas(
    observations: DataFrame,
    places: DataFrame,
    top_n: int = 10,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the ``top_n`` registered areas per state and topic, excluding flagged areas.

    Spark applies the rank limit in every task before the shuffle, so a large state sends only a
    few rows per task to the final ranking.
    """
    summary = _summarize(
        observations.filter(all_not_null(*AREA_TOPIC_KEY)), AREA_TOPIC_KEY
    )
    rank_window = Window.partitionBy("StateAbbr", "Topic").orderBy(
        desc("AvgPrevalence"), "LocationID"
    )
    return (
        _with_missing_flag(summary, settings)
        .filter(~col("FlagMissingGt20Pct"))
        .join(places, "LocationID")
        .select(
            "StateAbbr",
            "Topic",
            row_number().over(rank_window).alias("AreaRank"),
            "LocationID",
            "LocationName",
            "AvgPrevalence",
            "MissingPct",
        )
        .filter(col("AreaRank") <= top_n)
    )


def _summarize(observations: DataFrame, keys: list[str]) -> DataFrame:
    return observations.groupBy(keys).agg(
        rounded_mean("DataValue").alias("AvgPrevalence"),
        count("*").alias("TotalRows"),
        (count("*") - count("DataValue")).alias("MissingRows"),
    )


def _with_missing_flag(counts: DataFrame, settings: Settings) -> DataFrame:
    rates = counts.withColumn("MissingPct", rounded_percent("MissingRows", "TotalRows"))
    return rates.withColumn(
        "FlagMissingGt20Pct", col("MissingPct") > settings.missing_pct_limit
    )
