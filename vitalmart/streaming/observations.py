"""Streaming jobs that aggregate incoming observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from vitalmart.functions.columns import all_not_null
from vitalmart.operators import locations, trends
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.layered import LayeredTable
from vitalmart.streaming.running import StreamingJob

_STATE_AVERAGES_SCHEMA = (
    "YearStart int, Topic string, LocationAbbr string, YearlyAvgPrevalence double, "
    "RecordCount bigint"
)
_ALERTS_SCHEMA = {
    "LocationID": "bigint",
    "Topic": "string",
    "LocationName": "string",
    "StateAbbr": "string",
    "TotalRows": "bigint",
    "MissingPct": "double",
}


class LiveStateTrends(StreamingJob):
    """Maintains the running mean for each year, topic and state.

    There is no watermark because observations can arrive years late. Streaming state stays small,
    with one exact total per group, and the output table is overwritten after each batch.
    """

    def _define(self, stream: DataFrame) -> DataStreamWriter:
        averages_df = trends.compute_state_averages(trends.compute_state_totals(stream))
        return averages_df.writeStream.outputMode("complete").foreachBatch(self._save)

    def read(self) -> DataFrame:
        return GoldFolder(self.spark, self.path).read(
            "state_trends", _STATE_AVERAGES_SCHEMA
        )

    def _save(self, averages_df: DataFrame, _batch_id: int) -> None:
        GoldFolder(self.spark, self.path).save("state_trends", averages_df)


class MissingValueMonitor(StreamingJob):
    """Maintains alerts for areas and topics whose missing-value rate exceeds the threshold.

    Spark keeps running counts in streaming state and emits the groups that each batch changed.
    Their alerts are upserted or deleted based on cumulative totals, so retries are idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        places: DataFrame,
        interval: str | None = None,
        settings: Settings = DEFAULTS,
    ):
        super().__init__(spark, path, interval)
        self._alerts = LayeredTable(
            spark, f"{path}/alerts", _ALERTS_SCHEMA, locations.AREA_TOPIC_KEY
        )
        self._names = places.select("LocationID", "LocationName", "StateAbbr")
        self._settings = settings

    def _define(self, stream: DataFrame) -> DataStreamWriter:
        valid_df = stream.filter(all_not_null(*locations.AREA_TOPIC_KEY))
        missing_rates_df = locations.compute_missing_rates(valid_df, self._settings)
        return missing_rates_df.writeStream.outputMode("update").foreachBatch(
            self._apply
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _apply(self, missing_rates_df: DataFrame, _batch_id: int) -> None:
        enriched_df = missing_rates_df.join(self._names, "LocationID", "left")
        self._alerts.upsert(enriched_df, deleted=~col("FlagMissingGt20Pct"))
