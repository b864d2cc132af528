"""Data-quality checks: row validation, duplicates, column profiling and referential integrity."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    get,
    inline,
    isnull,
    length,
    lit,
    stack,
    struct,
    when,
    xxhash64,
)

from vitalmart.functions.columns import all_not_null, union_all
from vitalmart.functions.text import folded
from vitalmart.operators import disparities, star
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.skew import lookup, sparse_lookup
from vitalmart.sources.schemas import MEASUREMENT_KEY
from vitalmart.sources.scratch import materialize

# Failure conditions in evaluation order. A comparison with null is not a failure.
_VALIDATION_RULES = {
    "missing_key": "YearStart IS NULL OR LocationID IS NULL OR Question IS NULL",
    "unknown_location": "Place IS NULL",
    "wrong_state": "LocationAbbr != Place.StateAbbr",
    "unknown_question": "Indicator IS NULL",
    "wrong_topic": "Topic != Indicator.Topic",
    "wrong_unit": "DataValueUnit != Indicator.DataValueUnit",
    "out_of_range": "DataValue < Indicator.LowestAllowed OR DataValue > Indicator.HighestAllowed",
    "outside_interval": "DataValue < LowConfidenceLimit OR DataValue > HighConfidenceLimit",
}

# Unpivoted values go into one column (slot) per type, so none is cast to string or rounded.
_SLOT_TYPES = {"Text": "string", "Whole": "bigint", "Real": "double"}
_SLOT_BY_TYPE = {"string": "Text", "int": "Whole", "bigint": "Whole"}


def check_observations(
    observations: DataFrame, places: DataFrame, indicators: DataFrame
) -> DataFrame:
    """Validate observations against the reference tables; ``Reason`` is the first failed rule."""
    place_lookup = places.select("LocationID", struct("StateAbbr").alias("Place"))
    indicator_lookup = indicators.select("Question", struct("*").alias("Indicator"))
    reason = coalesce(
        *[when(expr(condition), rule) for rule, condition in _VALIDATION_RULES.items()]
    )
    with_place = lookup(observations, place_lookup, ["LocationID"], "left")
    enriched = lookup(with_place, indicator_lookup, ["Question"], "left")
    return enriched.select(*observations.columns, reason.alias("Reason"))


def find_duplicate_measurements(observations: DataFrame) -> DataFrame:
    """Find duplicate measurement keys and flag conflicting values. Null counts as a distinct value.

    Duplicates are rare, so the first pass counts 64-bit key hashes and only rows with a repeated
    hash are grouped by the long string keys. That second pass eliminates hash collisions.
    """
    hashed = observations.withColumn("Fingerprint", xxhash64(*MEASUREMENT_KEY))
    duplicate_hashes = (
        hashed.groupBy("Fingerprint").count().filter("count > 1").drop("count")
    )
    return (
        sparse_lookup(hashed, duplicate_hashes, ["Fingerprint"], "left_semi")
        .groupBy(*MEASUREMENT_KEY, "DataValue")
        .count()
        .groupBy(MEASUREMENT_KEY)
        .agg(
            F.sum("count").alias("RowCount"),
            count("*").alias("ValueCount"),
            F.min("DataValue").alias("LowestValue"),
            F.max("DataValue").alias("HighestValue"),
        )
        .filter(col("RowCount") > 1)
        .withColumn("IsConflict", col("ValueCount") > 1)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Profile string and numeric columns: nulls, exact distinct counts, and max length or min/max.

    The columns are unpivoted in a single scan. Values are counted map-side, so only distinct
    values are shuffled.
    """
    stack_args = []
    for position, (name, dtype) in enumerate(df.dtypes):
        slots = dict.fromkeys(_SLOT_TYPES, lit(None)) | {
            _SLOT_BY_TYPE.get(dtype, "Real"): col(name)
        }
        stack_args += [
            lit(position),
            *[value.cast(_SLOT_TYPES[slot]) for slot, value in slots.items()],
        ]
    unpivoted = df.select(
        stack(lit(len(df.columns)), *stack_args).alias("Position", *_SLOT_TYPES)
    )
    zero_counts = df.sparkSession.range(len(df.columns), numPartitions=1).selectExpr(
        "int(id) AS Position", "0L AS count"
    )
    value_counts = unpivoted.groupBy(unpivoted.columns).count()

    def get_by_position(values: list) -> Column:
        return get(lit(values), "Position")

    numeric_value = coalesce("Real", col("Whole").cast("double"))
    is_null = isnull("Text") & isnull(numeric_value)
    is_text = get_by_position([dtype == "string" for _, dtype in df.dtypes])
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("Position")
        .agg(
            get_by_position(df.columns).alias("ColumnName"),
            F.sum("count").alias("RowCount"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("NullCount"),
            count_if(~is_null).alias("DistinctCount"),
            when(is_text, count_distinct(folded("Text"))).alias("FoldedCount"),
            F.max(length("Text")).alias("MaxLength"),
            F.min(numeric_value).alias("LowestValue"),
            F.max(numeric_value).alias("HighestValue"),
        )
        .drop("Position")
    )


def check_star_integrity(
    observations: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count orphans, fan-out and unused rows for each core fact-to-dimension relationship.

    Observations are first aggregated by their distinct labels. Each aggregated row represents
    ``Facts`` fact rows and has a non-null ``DataValue`` if any of them does, so dimensions built
    from the aggregate match those built from the observations.
    """

    def summarize(*keys: str) -> DataFrame:
        measures = count("DataValue").alias("Facts"), F.max("DataValue").alias(
            "DataValue"
        )
        return materialize(observations.groupBy(*keys).agg(*measures))

    areas = summarize("LocationID", "LocationDesc", "LocationAbbr")
    labels = summarize(*star.LABELS)
    area_facts = areas.withColumn("LocationID", col("LocationID").cast("string"))
    facts = labels.withColumnsRenamed(
        {"YearStart": "Year", **star.STRATIFICATION_NAMES}
    )
    stratification_key = list(star.STRATIFICATION_NAMES.values())
    demographic = disparities.dim_demographic(
        disparities.demographic_rows(labels, settings)
    )
    return check_referential_integrity(
        {
            "location": (area_facts, star.dim_location(areas), ["LocationID"]),
            "year": (facts, star.dim_year(labels), ["Year"]),
            "question": (facts, star.dim_topic(labels), ["Topic", "Question"]),
            "topic": (facts, star.dim_topic(labels), ["Topic"]),
            "stratification": (
                facts,
                star.dim_stratification(labels),
                stratification_key,
            ),
            "demographic": (facts, demographic, stratification_key),
        }
    )


def check_referential_integrity(
    relationships: dict[str, tuple[DataFrame, DataFrame, list[str]]],
) -> DataFrame:
    """Return one row of integrity metrics per named relationship.

    Each relationship is a tuple of fact counts (column ``Facts``), a dimension and their join key.
    Both sides are counted per key instead of joined, so fan-out adds no cost.
    """

    def project_counts(
        name: str, df: DataFrame, key: list[str], fact_count: Column, dim_count: int
    ) -> DataFrame:
        key_values = array(*[col(column).cast("string") for column in key])
        return df.select(
            lit(name).alias("Link"),
            when(all_not_null(*key), key_values).alias("Key"),
            fact_count.alias("Facts"),
            lit(dim_count).alias("Dims"),
        )

    def build_metrics(name: str) -> Column:
        def sum_if(column: str, condition: str) -> Column:
            is_match = (col("Link") == name) & expr(condition)
            return coalesce(F.sum(when(is_match, col(column))), lit(0))

        return struct(
            lit(name).alias("Relationship"),
            sum_if("Facts", "true").alias("FactRows"),
            sum_if("Facts", "Key IS NULL OR Dims = 0").alias("OrphanRows"),
            sum_if("Facts", "Key IS NOT NULL AND Dims > 1").alias("AmbiguousRows"),
            sum_if("Dims", "Key IS NULL OR Facts = 0").alias("UnusedDimRows"),
        )

    count_dfs = []
    for name, (facts, dimension, key) in relationships.items():
        count_dfs.append(project_counts(name, facts, key, col("Facts"), 0))
        count_dfs.append(project_counts(name, dimension, key, lit(0), 1))
    return (
        union_all(count_dfs)
        .groupBy("Link", "Key")
        .agg(F.sum("Facts").alias("Facts"), F.sum("Dims").alias("Dims"))
        .agg(array(*map(build_metrics, relationships)).alias("Findings"))
        .select(inline("Findings"))
    )
