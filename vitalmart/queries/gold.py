"""Jobs that publish gold tables. Each returns its main result from the written output."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import star
from vitalmart.operators.disparities import unpivot_groups
from vitalmart.plans.gold_build import (
    Tables,
    build_gold_layer,
    publish,
    compute_table_sizes,
)
from vitalmart.queries import delivery, disparities, overview, risk, trends
from vitalmart.sources import tables
from vitalmart.sources.csv_export import read_csv, write_csv
from vitalmart.sources.delivery import restore_to_scratch
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.scratch import create_scratch_folder

GOLD_TABLES_SQL = {
    "fact_observations": overview.FACT_OBSERVATIONS_SQL,
    "dim_location": overview.DIM_LOCATION_SQL,
    "dim_topic": overview.DIM_TOPIC_SQL,
    "dim_stratification": overview.DIM_STRATIFICATION_SQL,
    "dim_year": overview.DIM_YEAR_SQL,
    "fact_county_prevalence": overview.FACT_COUNTY_PREVALENCE_SQL,
    "fact_state_trends": trends.FACT_STATE_TRENDS_SQL,
    "fact_national_trends": trends.FACT_NATIONAL_TRENDS_SQL,
    "data_quality_report": trends.DATA_QUALITY_REPORT_SQL,
    "fact_disparities_pivot": disparities.FACT_DISPARITIES_PIVOT_SQL,
    "dim_demographic": disparities.DIM_DEMOGRAPHIC_SQL,
    "quality_disparities_report": disparities.QUALITY_DISPARITIES_REPORT_SQL,
    "fact_risk_condition_pairs": risk.FACT_RISK_CONDITION_PAIRS_SQL,
    "risk_condition_correlation": risk.RISK_CONDITION_CORRELATION_SQL,
    "quality_risk_join_report": risk.QUALITY_RISK_JOIN_REPORT_SQL,
}


def gold_layer_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all fifteen gold tables from the raw CSV files and return their sizes."""
    raw_path = restore_to_scratch(tables.export_lines(spark, data_dir))
    gold_path = output_dir or create_scratch_folder(spark, "gold")
    return compute_table_sizes(
        build_gold_layer(spark, raw_path, gold_path, by_position=True)
    )


_FIXED_TABLE_SIZES = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS TableName, RowCount, CAST(len(Filled) AS INTEGER) AS ColumnCount,
        CAST(RowCount * len(Filled) - list_sum(Filled) AS BIGINT) AS NullCells
    FROM (
        SELECT RowCount, list_value(*COLUMNS(* EXCLUDE (RowCount))) AS Filled
        FROM (SELECT count(*) AS RowCount, count(COLUMNS(*)) FROM ({table_sql}))
    )
    """
    for name, table_sql in GOLD_TABLES_SQL.items()
    if name != "fact_disparities_pivot"
)

GOLD_LAYER_BUILD_SQL = f"""
WITH observations AS MATERIALIZED ({delivery.BRONZE_CSV_LOAD_SQL}),
cells AS ({disparities.PIVOT_CELLS_SQL}),
pivot_size AS (
    SELECT count(*) AS RowCount,
        (SELECT CAST(3 + count(DISTINCT ColumnName) AS INTEGER) FROM cells) AS ColumnCount,
        count(Topic) + count(LocationAbbr) + count(YearStart)
            + (SELECT count(*) FROM cells) AS Filled
    FROM (SELECT DISTINCT Topic, LocationAbbr, YearStart FROM cells)
)
{_FIXED_TABLE_SIZES}
UNION ALL
SELECT 'fact_disparities_pivot', RowCount, ColumnCount, RowCount * ColumnCount - Filled
FROM pivot_size
"""


def overview_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the star schema and return topic averages per area with missing-data flags."""
    return _publish_analysis(spark, data_dir, output_dir, "overview")[
        "fact_county_prevalence"
    ]


OVERVIEW_JOB_SQL = overview.FACT_COUNTY_PREVALENCE_SQL


def trends_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the trend tables and their quality report, and return the state trends."""
    return _publish_analysis(spark, data_dir, output_dir, "trends")["fact_state_trends"]


TRENDS_JOB_SQL = trends.FACT_STATE_TRENDS_SQL


def disparities_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the demographic tables and return the pivot's non-null values in long format."""
    published_tables = _publish_analysis(spark, data_dir, output_dir, "disparities")
    return unpivot_groups(published_tables["fact_disparities_pivot"])


DISPARITIES_JOB_SQL = disparities.PIVOT_CELLS_SQL


def risk_factors_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the risk and condition pairs with their reports, and return the correlations."""
    return _publish_analysis(spark, data_dir, output_dir, "risk_factors")[
        "risk_condition_correlation"
    ]


RISK_FACTORS_JOB_SQL = risk.RISK_CONDITION_CORRELATION_SQL


def gold_csv_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export facts denormalized with area names to CSV, then read back and return the export."""
    facts_df = star.denormalize_facts(tables.observations(spark, data_dir))
    path = write_csv(
        facts_df, output_dir or create_scratch_folder(spark, "export"), "facts_csv"
    )
    return read_csv(spark, path, facts_df.schema)


GOLD_CSV_EXPORT_SQL = overview.FACTS_WITH_NAMES_SQL


def _publish_analysis(
    spark: SparkSession, data_dir: str, output_dir: str | None, analysis: str
) -> Tables:
    gold_folder = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    return publish(
        tables.observations(spark, data_dir), gold_folder, analyses=[analysis]
    )
