"""Full and resumable builds of the gold layer."""

import hashlib
from collections.abc import Callable, Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from vitalmart.concurrency import once, run_concurrently
from vitalmart.functions.columns import union_all
from vitalmart.functions.text import quote_identifier
from vitalmart.plans.analyses import ANALYSES, REPORTS, TableBuilder
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.sources.delivery import read_delivery
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.schemas import GOLD_INPUT_COLUMNS
from vitalmart.sources.scratch import materialize, scratch_scope

Tables = dict[str, DataFrame]

ALL_ANALYSES = tuple(ANALYSES)


def build_gold_layer(
    spark: SparkSession,
    raw_path: str,
    gold_path: str,
    settings: Settings = DEFAULTS,
    analyses: Collection[str] = ALL_ANALYSES,
    compression: str = "snappy",
    by_position: bool = False,
    build_id: str | None = None,
) -> Tables:
    """Read a raw CSV delivery, publish the gold tables and return them by name.

    The CSV is parsed once and materialized as Parquet for all analyses to share. Columns are
    resolved by name, so files may reorder them or have extra ones; ``by_position`` ignores the
    headers and assumes the standard order. A ``build_id`` makes the build resumable (see
    ``resume_build``); rerunning a completed build does not read the delivery.
    """
    gold = GoldFolder(spark, gold_path, compression)

    @once
    def load_bronze() -> DataFrame:
        return materialize(
            read_delivery(spark, raw_path, by_position).select(GOLD_INPUT_COLUMNS)
        )

    with scratch_scope():
        if build_id is None:
            return publish(load_bronze(), gold, settings, analyses)
        completed = resume_build(load_bronze, gold, build_id, settings, analyses)
        return {name: gold.read(name) for name in completed}


def publish(
    observations: DataFrame,
    gold: GoldFolder,
    settings: Settings = DEFAULTS,
    analyses: Collection[str] = ALL_ANALYSES,
) -> Tables:
    """Overwrite the tables and reports of the given analyses and return the written tables."""
    builders = _get_table_builders(lambda: observations, settings, analyses)
    written = _build_tables(
        gold.spark,
        builders,
        lambda name, df: get_output_folder(name, gold).save(name, df),
    )
    return {name: df for name, df in written.items() if name not in REPORTS}


def resume_build(
    observations: DataFrame | TableBuilder,
    gold: GoldFolder,
    build_id: str,
    settings: Settings = DEFAULTS,
    analyses: Collection[str] = ALL_ANALYSES,
) -> dict[str, int]:
    """Write this build's pending tables and return the attempt number that wrote each table.

    ``build_id`` identifies the input, for example by delivery date. After a table is saved, a
    completion marker identifying the build, settings and attempt is written to its folder. Output
    without a matching marker is rebuilt. Overwriting a table also removes its marker, so markers
    cannot go stale. If the observations are expensive to load, pass a callable, which is only
    invoked if a table needs them.
    """
    build_hash = hashlib.sha256(repr((build_id, settings)).encode()).hexdigest()[:16]
    marker_prefix = f"_finished-{build_hash}-attempt-"
    source = observations if callable(observations) else lambda: observations
    builders = _get_table_builders(source, settings, analyses)
    folders = {name: get_output_folder(name, gold).folder_of(name) for name in builders}
    completed = {
        name: int(marker.removeprefix(marker_prefix))
        for name, folder in folders.items()
        for marker in folder.names(f"{marker_prefix}*")
    }
    attempt = max(completed.values(), default=0) + 1

    def save_and_mark(name: str, df: DataFrame) -> DataFrame:
        written = get_output_folder(name, gold).save(name, df)
        folders[name].touch(f"{marker_prefix}{attempt}")
        return written

    pending = {
        name: builder for name, builder in builders.items() if name not in completed
    }
    _build_tables(gold.spark, pending, save_and_mark)
    return {
        name: completed.get(name, attempt) for name in folders if name not in REPORTS
    }


def get_output_folder(name: str, gold: GoldFolder) -> GoldFolder:
    """Return the output folder for the named table or report."""
    return gold.reports() if name in REPORTS else gold


def compute_table_sizes(tables: Tables) -> DataFrame:
    """Count rows, columns and null cells per table. Empty tables report zero rows and nulls."""

    def profile_table(name: str, table: DataFrame) -> DataFrame:
        non_null_counts_sql = ", ".join(
            f"count({quote_identifier(column)})" for column in table.columns
        )
        return table.select(
            lit(name).alias("TableName"),
            expr("count(*) AS RowCount"),
            expr(f"array({non_null_counts_sql}) AS Filled"),
        )

    return union_all(
        [profile_table(name, table) for name, table in tables.items()]
    ).selectExpr(
        "TableName",
        "RowCount",
        "size(Filled) AS ColumnCount",
        "aggregate(Filled, 0L, (nulls, n) -> nulls + RowCount - n) AS NullCells",
    )


def _get_table_builders(
    observations: TableBuilder, settings: Settings, analyses: Collection[str]
) -> dict[str, TableBuilder]:
    groups = [ANALYSES[analysis](observations, settings) for analysis in analyses]
    return {name: builder for group in groups for name, builder in group.items()}


def _build_tables(
    spark: SparkSession,
    builders: Mapping[str, TableBuilder],
    save: Callable[[str, DataFrame], DataFrame],
) -> Tables:
    def build_table(name: str) -> DataFrame:
        return save(name, builders[name]())

    with scratch_scope():
        written = run_concurrently(
            spark, [partial(build_table, name) for name in builders]
        )
    return dict(zip(builders, written, strict=True))
