"""Command-line interface to build and query the gold layer and run reports or streaming jobs."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vitalmart.plans.compaction import BronzeTable, compact_and_describe
from vitalmart.plans.gold_build import (
    ALL_ANALYSES,
    build_gold_layer,
    compute_table_sizes,
)
from vitalmart.queries.catalog import discover_queries
from vitalmart.session import session_builder
from vitalmart.settings import DEFAULTS, Settings
from vitalmart.sources import tables
from vitalmart.sources.delivery import stream_delivery
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.schemas import OBSERVATIONS, REVISIONS, to_ddl
from vitalmart.streaming.ingest import BronzeIngest
from vitalmart.streaming.observations import LiveStateTrends, MissingValueMonitor
from vitalmart.streaming.revisions import (
    DailyRevisionCounts,
    LatestValues,
    ValueJumpAlerts,
)

# Maps each job name to its class and Parquet input schema. A schema of None means raw CSV input.
_STREAMING_JOBS = {
    "csv_ingest": (BronzeIngest, None),
    "state_trends": (LiveStateTrends, OBSERVATIONS),
    "missing_monitor": (MissingValueMonitor, OBSERVATIONS),
    "latest_values": (LatestValues, REVISIONS),
    "daily_revisions": (DailyRevisionCounts, REVISIONS),
    "value_jumps": (ValueJumpAlerts, REVISIONS),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. The master and shared scratch directory are set via ``spark-submit``."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("vitalmart").setLevel(logging.INFO)
    arguments.command(arguments)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitalmart", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    build = subparsers.add_parser(
        "build", help="publish the gold tables from a raw CSV delivery"
    )
    build.add_argument("raw_path", help="a CSV file or a folder of them")
    build.add_argument("gold_path", help="the folder that holds the gold tables")
    build.add_argument(
        "--analyses", nargs="+", choices=ALL_ANALYSES, default=ALL_ANALYSES
    )
    build.add_argument(
        "--settings", type=_settings, default=DEFAULTS, help="a JSON file"
    )
    build.add_argument("--compression", default="snappy", help="the Parquet codec")
    build.add_argument(
        "--build-id", help="keep the tables that this build has already finished"
    )
    build.set_defaults(command=_cmd_build)

    sql = subparsers.add_parser(
        "sql", help="run a Spark SQL query over the gold tables"
    )
    sql.add_argument("gold_path", help="the folder that holds the gold tables")
    sql.add_argument(
        "statement", help="a query that names tables such as fact_state_trends"
    )
    sql.set_defaults(command=_cmd_sql)

    compact = subparsers.add_parser(
        "compact", help="rewrite a scattered bronze table into few files"
    )
    compact.add_argument(
        "bronze_path", help="the folder that holds a folder for each YearStart"
    )
    compact.set_defaults(command=_cmd_compact)

    subparsers.add_parser("list", help="describe the ready-made queries").set_defaults(
        command=_cmd_list
    )

    run = subparsers.add_parser("run", help="run a ready-made query")
    run.add_argument("query", choices=sorted(discover_queries()), metavar="query")
    run.add_argument("data_dir", help="the folder that holds the input tables")
    run.add_argument("--output-dir", help="where a query that stores tables keeps them")
    run.set_defaults(command=_cmd_run)

    for subparser in (sql, run):
        subparser.add_argument(
            "--result", help="write the rows to this new folder, not the screen"
        )

    stream = subparsers.add_parser(
        "stream", help="keep tables current from files in an inbox"
    )
    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("inbox", help="the folder in which files land")
    stream.add_argument(
        "path", help="the folder for this job's tables and saved progress"
    )
    stream.add_argument(
        "--interval", help="keep running and look this often, e.g. '1 minute'"
    )
    stream.add_argument("--state-partitions", type=int, help="fixed by the first start")
    stream.add_argument(
        "--data-dir", help="the folder that holds places, for missing_monitor"
    )
    stream.set_defaults(command=_cmd_stream)

    for subparser in (build, stream):
        subparser.add_argument(
            "--by-position", action="store_true", help="ignore CSV header names"
        )
    return parser


def _cmd_build(arguments: argparse.Namespace) -> None:
    published_tables = build_gold_layer(
        _get_session(),
        arguments.raw_path,
        arguments.gold_path,
        settings=arguments.settings,
        analyses=arguments.analyses,
        compression=arguments.compression,
        by_position=arguments.by_position,
        build_id=arguments.build_id,
    )
    compute_table_sizes(published_tables).show(len(published_tables), truncate=False)


def _cmd_sql(arguments: argparse.Namespace) -> None:
    spark = _get_session()
    GoldFolder(spark, arguments.gold_path).create_views()
    _write_or_show(spark.sql(arguments.statement), arguments.result)


def _cmd_compact(arguments: argparse.Namespace) -> None:
    _write_or_show(
        compact_and_describe(BronzeTable(_get_session(), arguments.bronze_path)), None
    )


def _cmd_list(_arguments: argparse.Namespace) -> None:
    for name, query in sorted(discover_queries().items()):
        print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")


def _cmd_run(arguments: argparse.Namespace) -> None:
    query = discover_queries()[arguments.query]
    options = {"output_dir": arguments.output_dir} if arguments.output_dir else {}
    if options.keys() - inspect.signature(query).parameters.keys():
        raise SystemExit(
            f"{arguments.query} stores no tables; use --result to keep its rows"
        )
    _write_or_show(
        query(_get_session(), arguments.data_dir, **options), arguments.result
    )


def _cmd_stream(arguments: argparse.Namespace) -> None:
    job_class, schema = _STREAMING_JOBS[arguments.job]
    needs_places = job_class is MissingValueMonitor
    if needs_places and not arguments.data_dir:
        raise SystemExit(
            f"{arguments.job} needs --data-dir to look up the names of areas"
        )
    spark = _get_session()
    lookup_dfs = [tables.places(spark, arguments.data_dir)] if needs_places else []
    options = (
        {"by_position": arguments.by_position} if job_class is BronzeIngest else {}
    )
    job = job_class(
        spark, arguments.path, *lookup_dfs, interval=arguments.interval, **options
    )
    if schema is None:
        stream_df = stream_delivery(spark, arguments.inbox)
    else:
        stream_df = tables.stream_inbox(spark, arguments.inbox, to_ddl(schema))
    job.run(stream_df, arguments.state_partitions)
    _write_or_show(job.read(), None)


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(truncate=40)


def _settings(path: str) -> Settings:
    try:
        return Settings.from_json(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or session_builder().getOrCreate()
