"""Build the star schema: the core fact table, its dimensions and the dashboard rollup.

Each dimension needs only its own source columns, so it can be built from the observations or from
any aggregate grouped by those columns.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    grouping,
    isnull,
    length,
    lit,
    make_date,
    row_number,
    when,
)
from pyspark.sql.window import Window

from vitalmart.functions.columns import all_not_null
from vitalmart.functions.exact import (
    sum_totals,
    exact_sum,
    pooled_mean,
    total_to_double,
)
from vitalmart.skew import lookup

STRATIFICATION_NAMES = {
    "StratificationCategory1": "StratificationCategory",
    "Stratification1": "Stratification",
}

# Source columns of all dimensions except location. Their cardinality does not grow with area count.
LABELS = ["YearStart", "Topic", "Question", *STRATIFICATION_NAMES]


def fact_observations(observations: DataFrame) -> DataFrame:
    """Return observations with a non-null value, using the star schema's column names."""
    return observations.filter(all_not_null("DataValue")).selectExpr(
        "YearStart AS Year",
        "LocationID",
        "Topic",
        "Question",
        "DataValue AS Prevalence",
        "StratificationCategory1 AS StratificationCategory",
        "Stratification1 AS Stratification",
    )


def dim_location(observations: DataFrame, key_type: str = "string") -> DataFrame:
    """Build the location dimension, taking each area's name and state from its most complete row.

    Rows are ranked by non-null name, non-null state, longest name, then lexicographic order. An
    area with no name falls back to its ID. The key defaults to a string, as dashboards expect;
    use ``key_type="bigint"`` to join directly to the fact table.
    """
    location_id = col("LocationID")
    priority_window = Window.partitionBy(location_id).orderBy(
        isnull("LocationDesc"),
        isnull("LocationAbbr"),
        length("LocationDesc").desc(),
        "LocationDesc",
        "LocationAbbr",
    )
    # Deduplicate first so the window ranks each variant once, regardless of the area's row count.
    variants = observations.select(
        location_id, "LocationDesc", "LocationAbbr"
    ).distinct()
    return (
        variants.withColumn("Place", row_number().over(priority_window))
        .filter(location_id.isNotNull() & (col("Place") == 1))
        .select(
            location_id.cast(key_type).alias("LocationID"),
            coalesce("LocationDesc", location_id.cast("string")).alias("LocationDesc"),
            col("LocationAbbr").alias("StateAbbr"),
        )
    )


def dim_topic(observations: DataFrame) -> DataFrame:
    """Return the distinct topic and question pairs, preserving the source spelling."""
    return observations.select("Topic", "Question").distinct()


def dim_stratification(observations: DataFrame) -> DataFrame:
    """Return the distinct population groups, preserving the source spelling."""
    groups = observations.select(*STRATIFICATION_NAMES).distinct()
    return groups.withColumnsRenamed(STRATIFICATION_NAMES)


def dim_year(observations: DataFrame) -> DataFrame:
    """Return each distinct year with its start date, which is null unless the year has four digits."""
    year = col("YearStart")
    first_day = make_date(when(year.between(1000, 9999), year), lit(1), lit(1))
    return (
        observations.select("YearStart")
        .distinct()
        .select("YearStart", first_day.alias("Date"), F.year(first_day).alias("Year"))
    )


def denormalize_facts(observations: DataFrame) -> DataFrame:
    """Add each area's name and state to the fact table, for tools that do not support joins."""
    locations = dim_location(observations, key_type="bigint")
    return lookup(
        fact_observations(observations), locations, ["LocationID"], "left"
    ).select(
        "Year",
        *locations.columns,
        "Topic",
        "Question",
        "Prevalence",
        *STRATIFICATION_NAMES.values()
    )


def control_totals(facts: DataFrame) -> DataFrame:
    """Compute row counts and exact value sums per year and topic to reconcile a stored fact table."""
    return (
        facts.groupBy("Year", "Topic")
        .agg(count("*").alias("RowCount"), exact_sum("Prevalence").alias("ValueSum"))
        .withColumn("ValueSum", total_to_double("ValueSum"))
    )


def build_dashboard_rollup(observations: DataFrame) -> DataFrame:
    """Compute each topic's mean by state and year, with subtotals over states, years and both.

    The location dimension maps each area to one state, so area counts are additive across states.
    They are not additive across years, so all-year totals count an area only in its first year
    for the topic.
    """
    area_topic_window = Window.partitionBy("LocationID", "Topic").orderBy("Year")
    area_states = dim_location(observations, key_type="bigint").drop("LocationDesc")
    base_grain = ["Topic", "StateAbbr", "Year"]
    base_totals = (
        fact_observations(observations)
        .groupBy("LocationID", "Topic", "Year")
        .agg(exact_sum("Prevalence").alias("Total"), count("*").alias("Records"))
        .join(area_states, "LocationID", "left")
        .withColumn(
            "NewArea",
            when(row_number().over(area_topic_window) == 1, col("LocationID")),
        )
        .groupBy(base_grain)
        .agg(
            sum_totals("Total").alias("Total"),
            F.sum("Records").alias("Records"),
            count("LocationID").alias("Areas"),
            count("NewArea").alias("NewAreas"),
        )
    )
    all_states = grouping("StateAbbr") == 1
    all_years = grouping("Year") == 1
    grain = (
        when(all_states & all_years, "all")
        .when(all_states, "year")
        .when(all_years, "state")
        .otherwise("state_year")
    )
    measures = {
        "AvgPrevalence": pooled_mean("Total", "Records"),
        "RecordCount": F.sum("Records"),
        "LocationCount": when(all_years, F.sum("NewAreas")).otherwise(F.sum("Areas")),
    }
    return (
        base_totals.groupingSets(
            [base_grain, ["Topic", "StateAbbr"], ["Topic", "Year"], ["Topic"]],
            *base_grain
        )
        .agg(
            grain.alias("Grain"),
            *[measure.alias(name) for name, measure in measures.items()]
        )
        .select("Grain", *base_grain, *measures)
    )
