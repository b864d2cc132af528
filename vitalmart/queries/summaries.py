"""Approximate and sampling queries. They have no SQL equivalent; tests check error bounds."""

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import summaries
from vitalmart.sources import tables
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.scratch import create_scratch_folder


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles per indicator and year, for box plots and map color classes."""
    return summaries.compute_value_quantiles(tables.observations(spark, data_dir))


def approx_location_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write sketches of the reporting areas per topic and year, then estimate distinct counts."""
    gold = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    sketches = summaries.coverage_sketches(tables.observations(spark, data_dir))
    return summaries.estimate_cumulative_coverage(
        gold.save("coverage_sketches", sketches)
    )


def stratified_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of 20 rows per state and topic, with sampling weights."""
    return summaries.draw_stratified_sample(tables.observations(spark, data_dir))
