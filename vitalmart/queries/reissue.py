"""Load a reissued delivery with per-file schemas and compare it with the original."""

import logging

from pyspark.sql import DataFrame, SparkSession

from vitalmart.operators import disparities, layouts
from vitalmart.plans.intake import write_change_feed
from vitalmart.plans.releases import ReleaseStore
from vitalmart.queries import sql_parts as sql
from vitalmart.queries.delivery import BRONZE_CSV_LOAD_SQL, TYPED_LINES_SQL
from vitalmart.queries.disparities import PIVOT_CELLS_SQL
from vitalmart.queries.gold import GOLD_TABLES_SQL
from vitalmart.queries.trends import INCOMPLETE_PERIODS_SQL
from vitalmart.sources import tables
from vitalmart.sources.delivery import (
    STANDARD_COLUMN_NAMES,
    Delivery,
    open_delivery,
    read_delivery,
    restore_to_scratch,
    restored_file_id,
)
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.schemas import GOLD_INPUT_COLUMNS, OBSERVATIONS
from vitalmart.sources.scratch import create_scratch_folder, output_path
from vitalmart.streaming.ingest import BronzeIngest
from vitalmart.streaming.replay import replay_files

log = logging.getLogger(__name__)

_COLUMNS_BY_HEADER_SQL = ", ".join(
    f"{sql.cast_field(f'Fields[list_position(Names, {name.lower()!r})]', dtype)} AS {name}"
    for name, dtype in OBSERVATIONS.items()
)

_REISSUE_CTES_SQL = f"""
split AS MATERIALIZED ({sql.split_lines("reissue_lines")}),
headers AS MATERIALIZED (
    SELECT FileID, list_transform(Fields, lambda f: nullif(lower(trim(f, ' ')), '')) AS Names
    FROM split
    WHERE LineNo = 1 AND list_unique(Names) = list_count(Names)
        AND list_has_all(Names, {[name.lower() for name in GOLD_INPUT_COLUMNS]})
),
reissue AS MATERIALIZED (
    SELECT LineID, FileID, Names, Fields, {_COLUMNS_BY_HEADER_SQL}
    FROM split JOIN headers USING (FileID)
    WHERE LineNo <> 1 AND trim(LineText, ' ') <> ''
),
further AS (
    FROM (SELECT LineID, unnest(Names) AS ColumnName, unnest(Fields) AS CellText FROM reissue)
    WHERE ColumnName NOT IN {tuple(STANDARD_COLUMN_NAMES)} AND CellText IS NOT NULL
)
"""


def bronze_csv_by_header(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the reissued files as typed rows, mapping columns by each file's header."""
    gold = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    return _load_reissued_delivery(spark, data_dir, gold).rows.select(
        restored_file_id(), *OBSERVATIONS
    )


BRONZE_CSV_BY_HEADER_SQL = (
    f"WITH {_REISSUE_CTES_SQL} SELECT * EXCLUDE (LineID, Names, Fields) FROM reissue"
)


def demographic_further_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the demographic rows with all extra columns and return those columns unpivoted."""
    gold = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    delivery = _load_reissued_delivery(spark, data_dir, gold)
    demographic_df = disparities.demographic_rows(delivery.rows.drop("SourceFile"))
    key_columns = [
        "YearStart",
        "LocationID",
        "DataSource",
        "Question",
        "StratificationCategory",
    ]
    id_columns = [*key_columns, "Stratification", "DataValue"]
    return layouts.unpivot_extra_columns(
        gold.save("demographic_rows", demographic_df), id_columns, delivery.further
    )


DEMOGRAPHIC_FURTHER_COLUMNS_SQL = f"""
WITH {_REISSUE_CTES_SQL}
SELECT YearStart, LocationID, DataSource, Question,
    StratificationCategory1 AS StratificationCategory, Stratification1 AS Stratification,
    DataValue, ColumnName, CellText
FROM reissue LEFT JOIN further USING (LineID)
WHERE {sql.IS_DEMOGRAPHIC}
"""


def stream_schema_evolution(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream files into a bronze table with schema evolution and profile its columns."""
    job = BronzeIngest(spark, output_path(spark, output_dir, "widening_ingest"))
    replay_files(job, tables.reissue_lines(spark, data_dir))
    return layouts.profile_column_usage(job.stored(), restored_file_id())


_STANDARD_COLUMN_USAGE_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS ColumnName, count({name}) AS Filled, count(DISTINCT {name}) AS Different "
    "FROM reissue"
    for name in STANDARD_COLUMN_NAMES
)

STREAM_SCHEMA_EVOLUTION_SQL = f"""
WITH {_REISSUE_CTES_SQL}
SELECT ColumnName, coalesce(Files, 0) AS FileCount, coalesce(Filled, 0) AS FilledCount,
    (SELECT count(*) FROM reissue) - FilledCount AS NullCount,
    coalesce(Different, 0) AS DistinctCount
FROM (
    SELECT ColumnName, count(*) AS Files
    FROM (SELECT unnest(Names) AS ColumnName FROM headers)
    WHERE ColumnName IS NOT NULL
    GROUP BY ALL
)
FULL JOIN (
    {_STANDARD_COLUMN_USAGE_SQL}
    UNION ALL SELECT ColumnName, count(*), count(DISTINCT CellText) FROM further GROUP BY ALL
) USING (ColumnName)
"""


def delivery_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a change feed of the measurements the reissue inserts, deletes or updates."""
    gold = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    return write_change_feed(
        _read_original_delivery(spark, data_dir),
        _load_reissued_delivery(spark, data_dir, gold).rows,
        gold,
    )


_VALUE_SETS_SQL = f"""
SELECT {sql.MEASUREMENT_KEY}, list(DISTINCT DataValue ORDER BY DataValue) AS {{name}}
FROM {{rows}}
WHERE {sql.HAS_KEY}
GROUP BY ALL
"""

DELIVERY_CHANGE_FEED_SQL = f"""
WITH {_REISSUE_CTES_SQL}, first_issue AS (SELECT *, Fields[5] AS DataSource FROM ({TYPED_LINES_SQL}))
SELECT {sql.MEASUREMENT_KEY},
    if(Earlier IS NULL, 'insert', if(Later IS NULL, 'delete', 'update')) AS ChangeType,
    coalesce(len(Earlier), 0) AS OldCount, coalesce(len(Later), 0) AS NewCount,
    list_max(Earlier) AS OldValue, list_max(Later) AS NewValue
FROM ({_VALUE_SETS_SQL.format(name="Earlier", rows="first_issue")})
FULL JOIN ({_VALUE_SETS_SQL.format(name="Later", rows="reissue")}) USING ({sql.MEASUREMENT_KEY})
WHERE Earlier IS DISTINCT FROM Later
"""


def gold_release_switch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish both deliveries as gold releases and count added and removed rows per table."""
    gold = GoldFolder(spark, output_dir or create_scratch_folder(spark, "gold"))
    releases = ReleaseStore(spark, gold.path)
    old_release = releases.publish(_read_original_delivery(spark, data_dir))
    new_release = releases.publish(_load_reissued_delivery(spark, data_dir, gold).rows)
    return releases.compare(old_release, new_release)


# Represent each pivot table row as its key and the list of its non-null cells.
_RELEASED_TABLES_SQL = GOLD_TABLES_SQL | {
    "incomplete_periods": INCOMPLETE_PERIODS_SQL,
    "fact_disparities_pivot": f"""
        SELECT list(cells ORDER BY ColumnName) AS Filled
        FROM ({PIVOT_CELLS_SQL}) cells
        GROUP BY Topic, LocationAbbr, YearStart
    """,
}

_RELEASE_CHANGES_SQL = " UNION ALL ".join(f"""(
    WITH old AS MATERIALIZED (WITH observations AS (FROM first_issue) FROM ({table_sql})),
        new AS MATERIALIZED (WITH observations AS (FROM reissue) FROM ({table_sql}))
    SELECT '{table_name}' AS TableName,
        (SELECT count(*) FROM old) AS OldRows, (SELECT count(*) FROM new) AS NewRows,
        (SELECT count(*) FROM (FROM new EXCEPT ALL FROM old)) AS AddedRows,
        (SELECT count(*) FROM (FROM old EXCEPT ALL FROM new)) AS RemovedRows
    )""" for table_name, table_sql in _RELEASED_TABLES_SQL.items())

GOLD_RELEASE_SWITCH_SQL = f"""
WITH {_REISSUE_CTES_SQL}, first_issue AS MATERIALIZED ({BRONZE_CSV_LOAD_SQL})
{_RELEASE_CHANGES_SQL}
"""


def _read_original_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    raw_path = restore_to_scratch(tables.export_lines(spark, data_dir))
    return read_delivery(spark, raw_path, by_position=True)


def _load_reissued_delivery(
    spark: SparkSession, data_dir: str, gold: GoldFolder
) -> Delivery:
    """Load the reissued delivery and write a report of rejected files."""
    delivery = open_delivery(
        spark, restore_to_scratch(tables.reissue_lines(spark, data_dir))
    )
    reports = gold.reports()
    if rejected_count := reports.save("refused_files", delivery.refused()).count():
        log.warning(
            "%d files were refused, see %s",
            rejected_count,
            reports.table_path("refused_files"),
        )
    return delivery
