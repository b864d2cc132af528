"""Streaming jobs that consume the revisions feed."""

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import DataStreamWriter

from vitalmart.functions.columns import all_not_null
from vitalmart.operators import revisions
from vitalmart.operators.series import AREA_YEAR_KEY
from vitalmart.plans.stored_facts import RevisedTable
from vitalmart.skew import SizedTable, find_hot_keys, materialize_sized
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.layered import LayeredTable
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.schemas import MEASUREMENT_KEY, REVISIONS, to_ddl
from vitalmart.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)
from vitalmart.streaming.running import StreamingJob

_DAILY_KEY_SCHEMA = {"IssueDay": "date", "Topic": "string"}
_COUNTS_SCHEMA = dict.fromkeys(["RevisionCount", "DeleteCount", "LateCount"], "bigint")
_ARRIVAL_SCHEMA = {
    name: REVISIONS[name] for name in ["RevisionID", "ReceivedAt", *MEASUREMENT_KEY]
}
_LAST_VALUES_SCHEMA = {**_ARRIVAL_SCHEMA, "DataValue": "double"}
_JUMPS_SCHEMA = {**_ARRIVAL_SCHEMA, "PreviousValue": "double", "DataValue": "double"}


class LatestValues(StreamingJob):
    """Maintains the latest value of each revised measurement, however late revisions arrive."""

    def _define(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self._merge)

    def read(self) -> DataFrame:
        return (
            self._table()
            .read()
            .select(*MEASUREMENT_KEY, "RevisionID", "IssuedAt", "DataValue")
        )

    def _merge(self, batch_df: DataFrame, _batch_id: int) -> None:
        self._table().merge(batch_df)

    def _table(self) -> RevisedTable:
        return RevisedTable(self.spark, f"{self.path}/latest_values")


class DailyRevisionCounts(StreamingJob):
    """Counts revisions by issue date and topic, and quarantines those that arrive too late.

    Each revision is either counted or quarantined exactly once, regardless of arrival order. Daily
    counts are published immediately and can be updated by any later batch. The stored counts record
    the last applied batch ID, so a retried batch is not double-counted.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        allowed_lateness: timedelta = timedelta(hours=720),
    ):
        super().__init__(spark, path, interval)
        self._gold = GoldFolder(spark, path)
        self._seen = _RevisionDeduplicator(spark, f"{path}/seen")
        self._set_aside = _batch_partitioned_table(
            spark, f"{path}/set_aside", REVISIONS
        )
        self._is_very_late = revisions.is_late_arrival(allowed_lateness)

    def _define(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select(*REVISIONS).writeStream.foreachBatch(self._apply)

    def read(self) -> DataFrame:
        return self._stored_counts().drop("Batch")

    def read_set_aside(self) -> DataFrame:
        """Return the deduplicated revisions quarantined for arriving too late."""
        return self._set_aside.read().drop("Batch")

    def _stored_counts(self) -> DataFrame:
        return self._gold.read(
            "daily_counts",
            to_ddl({**_DAILY_KEY_SCHEMA, **_COUNTS_SCHEMA, "Batch": "bigint"}),
        )

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            new_df = self._seen.first_arrivals(batch_df, batch_id).rows
            self._set_aside.replace_partition(
                new_df.filter(self._is_very_late), batch_id
            )
            self._add(
                revisions.daily_counts(new_df.filter(~self._is_very_late)), batch_id
            )

    def _add(self, counts_df: DataFrame, batch_id: int) -> None:
        stored_df = self._stored_counts()
        is_retry = stored_df.select(F.max("Batch")).scalar().eqNullSafe(batch_id)
        increments_df = counts_df.filter(~is_retry).withColumn("Batch", lit(batch_id))
        agg_exprs = [
            *[F.sum(name).alias(name) for name in _COUNTS_SCHEMA],
            F.max("Batch").alias("Batch"),
        ]
        self._gold.save(
            "daily_counts",
            stored_df.unionByName(increments_df)
            .groupBy(*_DAILY_KEY_SCHEMA)
            .agg(*agg_exprs),
        )


class ValueJumpAlerts(StreamingJob):
    """Emits an alert when a revision differs sharply from the previously received value.

    Each batch is joined to a table holding the last value of each measurement. Per-key streaming
    state would route all revisions of a hot key through a single task. A batch's alerts are
    committed before its values and never rewritten, so a retry adds no alerts.

    The feed is expected in arrival order. A new revision that precedes one already processed cannot
    be evaluated without retracting alerts, so it is written to a separate out-of-order table.
    """

    def __init__(self, spark: SparkSession, path: str, interval: str | None = None):
        super().__init__(spark, path, interval)
        self._seen = _RevisionDeduplicator(spark, f"{path}/seen")
        self._alerts = _batch_partitioned_table(spark, f"{path}/alerts", _JUMPS_SCHEMA)
        self._out_of_order = _batch_partitioned_table(
            spark, f"{path}/out_of_order", _LAST_VALUES_SCHEMA
        )
        self._values = LayeredTable(
            spark, f"{path}/values", _LAST_VALUES_SCHEMA, MEASUREMENT_KEY
        )

    def _define(self, stream: DataFrame) -> DataStreamWriter:
        updates_df = stream.filter(~revisions.is_delete() & all_not_null("DataValue"))
        return updates_df.select(*_LAST_VALUES_SCHEMA).writeStream.foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return self._alerts.read().drop("Batch")

    def read_out_of_order(self) -> DataFrame:
        """Return the deduplicated revisions that arrived out of order for their measurement."""
        return self._out_of_order.read().drop("Batch")

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        order_by = revisions.ARRIVAL_ORDER
        with scratch_scope():
            new_revisions = self._seen.first_arrivals(batch_df, batch_id)
            hot_keys = find_hot_keys(new_revisions.rows, MEASUREMENT_KEY)
            lookup_keys = SizedTable(
                new_revisions.rows.select(MEASUREMENT_KEY).distinct(),
                new_revisions.size,
            )
            last_values_df = self._values.matching(lookup_keys, AREA_YEAR_KEY)
            joined_df, out_of_order_count = materialize_with_metric(
                revisions.join_known_revisions(
                    new_revisions.rows,
                    last_values_df,
                    order_by,
                    skewed=hot_keys is not None,
                ),
                count_if(~col("IsNewer")),
            )
            in_order_df = joined_df.filter("IsNewer")
            if not self._alerts.has_partition(batch_id):
                if out_of_order_count:
                    out_of_order_df = joined_df.filter("NOT IsNewer").select(
                        *_LAST_VALUES_SCHEMA
                    )
                    self._out_of_order.replace_partition(out_of_order_df, batch_id)
                self._alerts.replace_partition(
                    revisions.value_jumps(in_order_df, hot_keys), batch_id
                )
            self._values.upsert(revisions.get_latest_revisions(in_order_df, order_by))


class _RevisionDeduplicator:
    """Deduplicates revisions by storing the batch in which each was first seen, with no expiry."""

    def __init__(self, spark: SparkSession, path: str):
        schema = {"RevisionID": "bigint", "Batch": "bigint"}
        self._table = LayeredTable(spark, path, schema, ["RevisionID"])

    def first_arrivals(self, batch_df: DataFrame, batch_id: int) -> SizedTable:
        """Record and return revisions not seen in earlier batches. Retries return the same rows."""
        deduplicated = materialize_sized(batch_df.distinct())
        seen_df = self._table.matching(
            deduplicated, ["RevisionID"], col("Batch") < batch_id
        )
        new_df = materialize(deduplicated.rows.join(seen_df, "RevisionID", "anti"))
        self._table.upsert(new_df.withColumn("Batch", lit(batch_id).cast("long")))
        return SizedTable(new_df, deduplicated.size)


def _batch_partitioned_table(
    spark: SparkSession, path: str, schema: Mapping[str, str]
) -> PartitionedTable:
    return PartitionedTable(spark, path, to_ddl({**schema, "Batch": "bigint"}), "Batch")
