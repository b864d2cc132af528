"""Point-in-time national aggregates as of the end of each month in which revisions arrived."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    desc,
    explode,
    expr,
    lead,
    row_number,
    struct,
    trunc,
)

from vitalmart.functions.exact import rounded_difference, exact_sum, pooled_mean
from vitalmart.operators.revisions import ISSUE_ORDER, is_delete, utc_day
from vitalmart.operators.trends import PERIOD
from vitalmart.skew import with_size_hint, materialize_sized, sparse_lookup
from vitalmart.sources.schemas import MEASUREMENT_KEY


def trend_vintages(observations: DataFrame, revisions: DataFrame) -> DataFrame:
    """Compute the mean per year, topic and vintage month, and its change from the original mean.

    Every row, original or revised, is valid for one interval of months. Rows are pre-aggregated by
    interval, so only the small set of totals is exploded by month, never the observations.
    """
    month = trunc(utc_day("ReceivedAt"), "month")
    intervals, size = materialize_sized(
        _compute_validity_intervals(revisions.withColumn("Since", month))
    )
    first_revision_months = intervals.groupBy(MEASUREMENT_KEY).agg(
        F.min("Since").alias("Until")
    )
    expiry_lookup = with_size_hint(first_revision_months, size)
    originals = sparse_lookup(observations, expiry_lookup, MEASUREMENT_KEY, "left")
    interval_totals = (
        originals.unionByName(intervals.filter(~is_delete()), allowMissingColumns=True)
        .groupBy(*PERIOD, "Since", "Until")
        .agg(exact_sum("DataValue").alias("Total"), count("DataValue").alias("Records"))
    )

    def mask_measures(condition: str, prefix: str) -> dict[str, Column]:
        measures = "Total", "Records"
        return {
            prefix + name: expr(f"if({condition}, {name}, NULL)") for name in measures
        }

    is_effective = (
        "coalesce(Since <= VintageMonth, true) AND coalesce(VintageMonth < Until, true)"
    )
    return (
        interval_totals.withColumn(
            "Months", revisions.select(collect_set(month)).scalar()
        )
        .withColumn("VintageMonth", explode("Months"))
        .withColumns(
            mask_measures(is_effective, "Known")
            | mask_measures("Since IS NULL", "Original")
        )
        .groupBy("VintageMonth", *PERIOD)
        .agg(
            F.sum("KnownRecords").alias("TotalRecords"),
            pooled_mean("KnownTotal", "KnownRecords").alias("NationalAvgPrevalence"),
            pooled_mean("OriginalTotal", "OriginalRecords").alias("Original"),
        )
        .filter("TotalRecords IS NOT NULL")
        .withColumn(
            "Restatement", rounded_difference("NationalAvgPrevalence", "Original")
        )
        .drop("Original")
    )


def _compute_validity_intervals(revisions: DataFrame) -> DataFrame:
    """Return the revisions in effect at the end of month ``Since``, superseded in month ``Until``.

    Revisions are first deduplicated to one per measurement and month to avoid skew from hot keys.
    """
    newest_first = Window.partitionBy(*MEASUREMENT_KEY, "Since").orderBy(
        *map(desc, ISSUE_ORDER)
    )
    month_window = Window.partitionBy(MEASUREMENT_KEY).orderBy("Since")
    issue_order = struct(*ISSUE_ORDER)
    valid_until = lead("Since").over(month_window).alias("Until")
    return (
        revisions.withColumn("Place", row_number().over(newest_first))
        .filter("Place = 1")
        .withColumn("Leads", issue_order == F.max(issue_order).over(month_window))
        .filter("Leads")
        .select(
            *MEASUREMENT_KEY, "Topic", "DataValue", "ChangeType", "Since", valid_until
        )
    )
