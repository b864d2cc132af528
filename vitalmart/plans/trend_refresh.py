"""Incremental refresh of state trends from the revision feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, isnotnull, isnull, struct, when

from vitalmart.functions.columns import all_not_null, union_all
from vitalmart.functions.exact import TOTAL_TYPE, sum_totals, as_total, negate_total
from vitalmart.operators import trends
from vitalmart.operators.revisions import (
    ISSUE_ORDER,
    is_delete,
    get_latest_revisions,
    filter_newer_revisions,
)
from vitalmart.operators.series import AREA_YEAR_KEY
from vitalmart.skew import SizedTable, materialize_sized, sparse_lookup
from vitalmart.sources.layered import LayeredTable, build_pushdown_filter
from vitalmart.sources.schemas import MEASUREMENT_KEY, REVISIONS
from vitalmart.sources.scratch import materialize_with_count, scratch_scope

_COUNT_COLUMN_TYPES = {"RecordCount": "bigint", "RowCount": "bigint"}
_JOURNAL_SCHEMA = {
    **{
        name: REVISIONS[name]
        for name in [*MEASUREMENT_KEY, *trends.STATE_SERIES_KEY, *ISSUE_ORDER]
    },
    "TotalOf": "array<string>",
    "Total": TOTAL_TYPE,
    **_COUNT_COLUMN_TYPES,
}
_TRENDS_SCHEMA = {
    "YearStart": "int",
    "Topic": "string",
    "LocationAbbr": "string",
    "YearlyAvgPrevalence": "double",
    "RecordCount": "bigint",
    "YoY_Change": "double",
}


class IncrementalTrendTable:
    """An incrementally maintained trend table, derived from a journal of sums and counts.

    The journal has one entry for the latest revision of each measurement, and one running total per
    year, topic and state, with the topic and state in ``TotalOf``. Each batch adds its latest
    revisions to the totals and reverses the earlier revisions or original rows they supersede. The
    observations are never rewritten, and only changed entries and trend rows are written.
    Each batch is committed to the journal atomically, so a refresh can be retried after any failure.
    """

    def __init__(self, spark: SparkSession, path: str):
        key = [*MEASUREMENT_KEY, "TotalOf"]
        self._journal = LayeredTable(spark, f"{path}/journal", _JOURNAL_SCHEMA, key)
        self._trends = LayeredTable(
            spark, f"{path}/state_trends", _TRENDS_SCHEMA, trends.STATE_PERIOD_KEY
        )

    def publish(self, observations: DataFrame) -> None:
        """Initialize the journal and trend table if they do not already exist."""
        with scratch_scope():
            self._journal.create_once(
                _totals_to_entries(trends.compute_state_totals(observations))
            )
            self._trends.create_once(self._from_journal())

    def refresh(self, observations: DataFrame, revisions: DataFrame) -> None:
        """Apply revisions to these observations' trends, skipping stale or already applied ones."""
        with scratch_scope():
            self._enter(observations, revisions)
            updated = self._from_journal()
            existing = self._trends.read()
            measures = struct(
                *(
                    name
                    for name in _TRENDS_SCHEMA
                    if name not in trends.STATE_PERIOD_KEY
                )
            )
            changed = (
                updated.select(*trends.STATE_PERIOD_KEY, measures.alias("Now"))
                .unionByName(
                    existing.select(*trends.STATE_PERIOD_KEY, measures.alias("Before")),
                    True,
                )
                .groupBy(trends.STATE_PERIOD_KEY)
                .agg(F.max("Now").alias("Now"), F.max("Before").alias("Before"))
                .filter("NOT Now <=> Before")
            )
            self._trends.upsert(changed.select("*", "Now.*"), deleted=isnull("Now"))

    def read(self) -> DataFrame:
        """Read the current trend table."""
        return self._trends.read()

    def _enter(self, observations: DataFrame, revisions: DataFrame) -> None:
        latest_entries = materialize_sized(
            _revisions_to_entries(get_latest_revisions(revisions))
        )
        applied = self._journal.matching(latest_entries, AREA_YEAR_KEY)
        changes, change_count = materialize_with_count(
            filter_newer_revisions(latest_entries.rows, applied)
        )
        if change_count == 0:
            return
        superseded = changes.filter(all_not_null("Known")).select(
            "YearStart", "Known.*"
        )
        first_revision_keys = changes.filter(isnull("Known")).select(MEASUREMENT_KEY)
        candidates = observations.filter(
            build_pushdown_filter(first_revision_keys, AREA_YEAR_KEY)
        )
        lookup_keys = SizedTable(first_revision_keys, latest_entries.size)
        originals = sparse_lookup(candidates, lookup_keys, MEASUREMENT_KEY, "semi")
        reversals = map(
            _to_reversal_entries, [superseded, trends.compute_state_totals(originals)]
        )
        deltas = union_all([_to_journal_entries(changes), *reversals])
        totals = (
            deltas.unionByName(self._totals())
            .groupBy(trends.STATE_PERIOD_KEY)
            .agg(
                sum_totals("Total").alias("Total"),
                *[F.sum(name).alias(name) for name in _COUNT_COLUMN_TYPES],
                bool_or(isnull("TotalOf")).alias("Moved"),
            )
            .filter("Moved")
        )
        self._journal.upsert(
            _to_journal_entries(changes).unionByName(_totals_to_entries(totals))
        )

    def _totals(self) -> DataFrame:
        return self._journal.where_key(isnull("LocationID"))

    def _from_journal(self) -> DataFrame:
        averages = trends.compute_state_averages(
            self._totals().filter(col("RowCount") > 0)
        )
        changes = trends.with_yearly_change(
            averages, trends.STATE_SERIES_KEY, "YearlyAvgPrevalence"
        )
        return changes.select(*_TRENDS_SCHEMA)


def _to_journal_entries(rows: DataFrame) -> DataFrame:
    """Cast rows to the journal schema, filling missing columns with null."""
    input_cols = set(rows.columns)
    return rows.selectExpr(
        *[
            f"CAST({name if name in input_cols else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in _JOURNAL_SCHEMA.items()
        ]
    )


def _totals_to_entries(totals: DataFrame) -> DataFrame:
    return _to_journal_entries(
        totals.withColumn("TotalOf", array(*trends.STATE_SERIES_KEY))
    )


def _revisions_to_entries(revisions: DataFrame) -> DataFrame:
    """Compute each revision's contribution to its group. Deletes are tombstones that add nothing."""
    masked = revisions.withColumn("DataValue", when(~is_delete(), col("DataValue")))
    measures = {
        "Total": as_total("DataValue"),
        "RecordCount": isnotnull("DataValue"),
        "RowCount": ~is_delete(),
    }
    return _to_journal_entries(masked.withColumns(measures))


def _to_reversal_entries(rows: DataFrame) -> DataFrame:
    measures = {"Total": negate_total("Total")} | {
        name: -col(name) for name in _COUNT_COLUMN_TYPES
    }
    return _to_journal_entries(rows.withColumns(measures))
