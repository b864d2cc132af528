"""Ingestion jobs that accept valid rows and quarantine invalid ones with a rejection reason."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, isnull, when

from vitalmart.functions.columns import all_not_null
from vitalmart.operators import differences, quality, raw_lines, silver
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.schemas import EXPORT_LINES, MEASUREMENT_KEY, OBSERVATIONS
from vitalmart.sources.scratch import materialize, scratch_scope
from vitalmart.sources.staged import (
    NAME_COLUMN,
    replace_partitions,
    replace_table,
    table_path,
)

log = logging.getLogger(__name__)

_ACCEPTED, _QUARANTINE = "accepted", "quarantine"


class IntakeResult(NamedTuple):
    """The accepted and quarantined tables written by an ingestion job, with their row counts."""

    accepted: DataFrame
    quarantined: DataFrame
    accepted_rows: int
    rows_per_reason: dict[str, int]


def load_lines_strictly(lines: DataFrame, path: str) -> IntakeResult:
    """Write valid lines as typed observations; quarantine the rest with their source and text."""
    is_malformed = isnotnull("Reason")
    checked = raw_lines.check_lines(lines).withColumn(
        "LineText", when(is_malformed, col("LineText"))
    )
    return _write_accepted_and_quarantined(
        checked,
        path,
        expected_rows=raw_lines.filter_data_lines(lines).count(),
        accepted_columns=["LineID", *OBSERVATIONS],
        quarantined_columns=[*EXPORT_LINES, "Reason"],
    )


def validate_observations(
    observations: DataFrame, places: DataFrame, indicators: DataFrame, path: str
) -> IntakeResult:
    """Write observations that match the place and indicator reference data; quarantine the rest."""
    checked = quality.check_observations(observations, places, indicators)
    return _write_accepted_and_quarantined(
        checked,
        path,
        expected_rows=observations.count(),
        accepted_columns=observations.columns,
        quarantined_columns=checked.columns,
    )


def build_silver(
    observations: DataFrame,
    places: DataFrame,
    indicators: DataFrame,
    folder: GoldFolder,
) -> DataFrame:
    """Write deduplicated measurements, routing rows with a null key column to a separate table."""
    has_key = all_not_null(*MEASUREMENT_KEY)
    with scratch_scope():
        deduplicated = silver.deduplicate_measurements(
            observations.filter(has_key), places, indicators
        )
        written = folder.save("silver_observations", deduplicated)
    null_key_count = folder.save(
        "keyless_observations", observations.filter(~has_key)
    ).count()
    processed_count = written.select(F.sum("SourceRows")).first()[0] or 0
    input_count = observations.count()
    if processed_count + null_key_count != input_count:
        raise RuntimeError(
            f"of {input_count} rows, {processed_count} were used and {null_key_count} set aside"
        )
    return written


def write_change_feed(old: DataFrame, new: DataFrame, folder: GoldFolder) -> DataFrame:
    """Write the diff between two full deliveries and report the null-key row count of each."""
    has_key = all_not_null(*MEASUREMENT_KEY)
    with scratch_scope():
        counts = materialize(differences.compare_value_counts(old, new))
        totals = [
            expr(f"coalesce(sum({name}), 0) AS {name}")
            for name in ("OldRows", "NewRows")
        ]
        null_key_counts = folder.reports().save(
            "rows_set_aside", counts.filter(~has_key).select(totals)
        )
        log.info(
            "%d old and %d new rows have a null in their key", *null_key_counts.first()
        )
        changes = differences.find_changed_measurements(counts.filter(has_key))
        return folder.save("delivery_changes", changes)


def _write_accepted_and_quarantined(
    checked: DataFrame,
    path: str,
    expected_rows: int,
    accepted_columns: Sequence[str],
    quarantined_columns: Sequence[str],
) -> IntakeResult:
    """Write both tables in one pass and one commit, then reconcile row counts with the input."""
    destination = when(isnull("Reason"), _ACCEPTED).otherwise(_QUARANTINE)
    routed = checked.withColumn(NAME_COLUMN, destination)
    replace_partitions(routed, path, NAME_COLUMN, [_ACCEPTED, _QUARANTINE])
    reader = checked.sparkSession.read.schema(checked.schema)
    accepted = reader.parquet(table_path(path, _ACCEPTED)).select(*accepted_columns)
    quarantined = reader.parquet(table_path(path, _QUARANTINE)).select(
        *quarantined_columns
    )

    written = accepted.unionByName(quarantined, allowMissingColumns=True)
    counts = dict(written.groupBy("Reason").count().collect())
    if sum(counts.values()) != expected_rows:
        raise RuntimeError(
            f"{expected_rows} rows were checked but {sum(counts.values())} stored"
        )
    accepted_rows = counts.pop(None, 0)
    for name, count in {_ACCEPTED: accepted_rows, _QUARANTINE: len(counts)}.items():
        if count == 0:
            # Write an empty file so downstream readers can infer the schema.
            replace_table(checked.limit(0), path, name)
    level = logging.WARNING if counts else logging.INFO
    log.log(
        level,
        "accepted %d rows and quarantined %s",
        accepted_rows,
        sorted(counts.items()),
    )
    return IntakeResult(accepted, quarantined, accepted_rows, counts)
