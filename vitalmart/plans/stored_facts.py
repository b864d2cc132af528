"""Maintenance of stored observations and facts: merging revisions and reloading a year."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from vitalmart.functions.columns import all_not_null
from vitalmart.operators import star
from vitalmart.operators.revisions import (
    ISSUE_ORDER,
    is_delete,
    get_latest_revisions,
    filter_newer_revisions,
)
from vitalmart.operators.series import AREA_YEAR_KEY
from vitalmart.skew import aggregate_in_bounded_tasks, materialize_sized
from vitalmart.sources.layered import LayeredTable
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.schemas import MEASUREMENT_KEY, OBSERVATIONS, REVISIONS
from vitalmart.sources.scratch import scratch_scope

# The columns that observations and revisions share.
MEASUREMENT_COLUMNS = [name for name in OBSERVATIONS if name in REVISIONS]

_CHANGE_COLUMNS = [*ISSUE_ORDER, "ChangeType"]
_FACTS_SCHEMA = (
    "Year int, LocationID bigint, Topic string, Question string, Prevalence double, "
    "StratificationCategory string, Stratification string"
)


class RevisedTable:
    """A measurement table that is updated by merging revisions.

    Revised rows record their source revision, and deletes are retained as tombstones. A stale,
    late-arriving revision therefore cannot overwrite or restore a row, and the result does not
    depend on how revisions are batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = {
            name: REVISIONS[name] for name in [*MEASUREMENT_COLUMNS, *_CHANGE_COLUMNS]
        }
        self._table = LayeredTable(spark, path, schema, MEASUREMENT_KEY)

    def create_once(self, observations: DataFrame) -> None:
        """Write the initial rows unless already loaded. Without them, the table starts empty."""
        null_change_cols = [
            lit(None).cast(REVISIONS[name]).alias(name) for name in _CHANGE_COLUMNS
        ]
        self._table.create_once(
            observations.select(*MEASUREMENT_COLUMNS, *null_change_cols)
        )

    def merge(self, revisions: DataFrame) -> None:
        """Apply updates, inserts and deletes, writing each key's latest revision only if newer."""
        with scratch_scope():
            latest_revisions = materialize_sized(get_latest_revisions(revisions))
            applied = self._table.matching(
                latest_revisions, AREA_YEAR_KEY, all_not_null("RevisionID")
            )
            self._table.upsert(filter_newer_revisions(latest_revisions.rows, applied))

    def compact(self) -> None:
        """Compact all merged revisions into the base table so that reads are a plain scan again."""
        self._table.fold()

    def read(self) -> DataFrame:
        """Read the current rows, with ``IssuedAt`` and ``RevisionID`` set on revised rows."""
        return (
            self._table.read()
            .filter(~is_delete())
            .select(*MEASUREMENT_COLUMNS, *ISSUE_ORDER)
        )


class YearlyFactTable:
    """The core fact table, partitioned by year so that each year can be reloaded independently."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = PartitionedTable(spark, path, _FACTS_SCHEMA, "Year")

    def create_once(self, observations: DataFrame) -> None:
        """Write the initial facts for all years, including null years, unless already loaded."""
        self._table.create_once(star.fact_observations(observations))

    def reload_year(self, observations: DataFrame, year: int) -> None:
        """Overwrite only the given year's partition with its deduplicated observations."""
        year_rows = observations.filter(col("YearStart") == year)
        with scratch_scope():
            deduplicated = aggregate_in_bounded_tasks(
                year_rows, MEASUREMENT_KEY, lambda df: df.distinct()
            )
            self._table.replace_partition(star.fact_observations(deduplicated), year)

    def read(self) -> DataFrame:
        """Read the current fact table."""
        return self._table.read()
