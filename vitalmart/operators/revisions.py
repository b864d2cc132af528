"""Revision feed operators: latest records, version history, daily counts and jump detection."""

from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    desc,
    floor,
    isnull,
    row_number,
    struct,
    unix_micros,
    unix_seconds,
)
from pyspark.sql.window import Window

from vitalmart.functions.exact import to_fixed_point, scale_exponent
from vitalmart.operators import ordered
from vitalmart.skew import SizedTable, find_hot_keys, lookup
from vitalmart.sources.schemas import MEASUREMENT_KEY

# Sort keys for event time (issued by the publisher) and ingestion time (received by us).
ISSUE_ORDER = ["IssuedAt", "RevisionID"]
ARRIVAL_ORDER = ["ReceivedAt", "RevisionID"]


def is_delete() -> Column:
    """Return true for deletes. Any other change type, including null, is an upsert."""
    return col("ChangeType").eqNullSafe("delete")


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_day = floor(unix_seconds(timestamp_col) / timedelta(days=1).total_seconds())
    return date_from_unix_date(epoch_day.cast("int"))


def is_late_arrival(max_delay: timedelta) -> Column:
    """Return true for revisions received more than ``max_delay`` after they were issued."""
    delay_micros = unix_micros("ReceivedAt") - unix_micros("IssuedAt")
    return delay_micros > max_delay // timedelta(microseconds=1)


def get_latest_revisions(
    revisions: DataFrame, order_by: Sequence[str] = ISSUE_ORDER
) -> DataFrame:
    """Return the latest revision per measurement. Each task shuffles only its local latest rows."""
    latest_first = Window.partitionBy(MEASUREMENT_KEY).orderBy(*map(desc, order_by))
    ranked = revisions.withColumn("_Place", row_number().over(latest_first))
    return ranked.filter("_Place = 1").drop("_Place")


def join_known_revisions(
    revisions: DataFrame,
    known: DataFrame,
    order_by: Sequence[str],
    skewed: bool = False,
) -> DataFrame:
    """Left join ``known`` (one row per measurement) as the ``Known`` struct and add ``IsNewer``.

    ``IsNewer`` is true if the revision sorts after the known row or has no match. Set ``skewed``
    to use a more expensive, skew-aware join when a measurement has very many revisions.
    """
    non_key_cols = [name for name in known.columns if name not in MEASUREMENT_KEY]
    known_structs = known.select(*MEASUREMENT_KEY, struct(*non_key_cols).alias("Known"))
    is_later = struct(*order_by) > struct(
        *[col(f"Known.{name}").alias(name) for name in order_by]
    )
    join_fn = partial(lookup, revisions) if skewed else revisions.join
    return join_fn(known_structs, MEASUREMENT_KEY, "left").withColumn(
        "IsNewer", isnull("Known") | is_later
    )


def filter_newer_revisions(
    revisions: DataFrame, known: DataFrame, order_by: Sequence[str] = ISSUE_ORDER
) -> DataFrame:
    """Apply ``join_known_revisions`` and drop redelivered and stale revisions."""
    return (
        join_known_revisions(revisions, known, order_by)
        .filter("IsNewer")
        .drop("IsNewer")
    )


def build_version_history(revisions: DataFrame) -> DataFrame:
    """Build each measurement's SCD Type 2 history, with versions valid from issue to next change."""
    changes = revisions.select(
        *ISSUE_ORDER,
        *MEASUREMENT_KEY,
        "DataValue",
        (~is_delete()).cast("int").alias("Sets"),
    ).distinct()
    scans = {
        "Earlier": ordered.exclusive_prefix_sum("Sets"),
        "ValidTo": ordered.lead_value("IssuedAt"),
    }
    hot_keys = find_hot_keys(revisions, MEASUREMENT_KEY)
    return (
        ordered.apply_ordered_scans(
            changes, MEASUREMENT_KEY, ISSUE_ORDER, scans, hot_keys
        )
        .filter("Sets = 1")
        .selectExpr(
            "RevisionID",
            *MEASUREMENT_KEY,
            "DataValue",
            "int(Earlier + 1) AS VersionNo",
            "IssuedAt AS ValidFrom",
            "ValidTo",
            "ValidTo IS NULL AS IsCurrent",
        )
    )


def daily_counts(
    revisions: DataFrame, late_after: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Count revisions, deletes and late arrivals per topic and UTC issue date.

    The result does not depend on the session time zone.
    """
    return revisions.groupBy(utc_day("IssuedAt").alias("IssueDay"), "Topic").agg(
        count("*").alias("RevisionCount"),
        count_if(is_delete()).alias("DeleteCount"),
        count_if(is_late_arrival(late_after)).alias("LateCount"),
    )


def value_jumps(
    new_revisions: DataFrame,
    hot_keys: SizedTable | None,
    share: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Return revisions whose relative change from ``PreviousValue`` exceeds ``share``.

    ``new_revisions`` is the output of ``filter_newer_revisions``; the first revision of each
    measurement is compared with ``Known``. ``hot_keys`` is ``find_hot_keys`` of those revisions.
    """
    scans = {"Preceding": ordered.lag_value("DataValue")}
    current = to_fixed_point("DataValue", "Exponent")
    previous = to_fixed_point("PreviousValue", "Exponent")
    return (
        ordered.apply_ordered_scans(
            new_revisions, MEASUREMENT_KEY, ARRIVAL_ORDER, scans, hot_keys
        )
        .withColumn("PreviousValue", coalesce("Preceding", "Known.DataValue"))
        .withColumn(
            "Exponent", scale_exponent("greatest(abs(DataValue), abs(PreviousValue))")
        )
        .filter(
            F.abs(current - previous) * share.denominator
            > F.abs(previous) * share.numerator
        )
        .select(
            "RevisionID", "ReceivedAt", *MEASUREMENT_KEY, "PreviousValue", "DataValue"
        )
    )
