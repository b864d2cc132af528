"""Tests for gold tables, partitioned tables, CSV exports and scratch storage."""

import random
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import isnull

from tests.compare import assert_rows_equal
from tests.files import get_data_file_mtimes, read_without_spark
from tests.rows import make_df
from vitalmart.concurrency import run_concurrently
from vitalmart.sources import staged
from vitalmart.sources.csv_export import read_csv, write_csv
from vitalmart.sources.files import Folder
from vitalmart.sources.gold import GoldFolder
from vitalmart.sources.layered import LayeredTable
from vitalmart.sources.partitioned import PartitionedTable
from vitalmart.sources.scratch import (
    materialize_with_count,
    create_scratch_folder,
    scratch_scope,
)


@pytest.fixture
def gold(spark, tmp_path):
    return GoldFolder(spark, str(tmp_path / "not yet" / "gold"))


def test_save_overwrites_rows_and_schema_even_when_empty(spark, gold):
    gold.save("other", spark.range(1))
    gold.save("facts", spark.range(100))
    gold.save("facts", make_df(spark, "Name string", [("a",)]))
    assert_rows_equal(gold.read("facts"), [("a",)])

    gold.save("facts", make_df(spark, "Year int, Value double", []))
    assert gold.read("facts").dtypes == [("Year", "int"), ("Value", "double")]
    assert_rows_equal(gold.read("facts"), [])
    assert_rows_equal(gold.read("other"), [(0,)])
    assert gold.names() == ["facts", "other"]
    folders = {str(path) for path in Path(gold.path).rglob("*") if path.is_dir()}
    assert folders == set(map(gold.table_path, gold.names()))


def test_failed_save_preserves_previous_version(spark, gold):
    gold.save("facts", spark.range(2))
    mtimes_before = get_data_file_mtimes(gold.table_path("facts"))
    failing_df = spark.range(1000).selectExpr(
        "if(id = 999, raise_error('disk full'), id) AS id"
    )
    with pytest.raises(Exception, match="disk full"):
        gold.save("facts", failing_df)
    assert get_data_file_mtimes(gold.table_path("facts")) == mtimes_before
    assert_rows_equal(gold.read("facts"), [(0,), (1,)])


def test_retried_task_writes_and_counts_rows_exactly_once(spark, gold):
    def fail_on_first_attempt(batches):
        from pyspark import TaskContext

        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("executor lost")

    df = spark.range(50, numPartitions=1).mapInArrow(fail_on_first_attempt, "id bigint")
    assert_rows_equal(gold.save("facts", df), [(number,) for number in range(50)])
    assert materialize_with_count(df)[1] == 50


def test_compression_defaults_to_snappy_and_is_configurable(spark, gold):
    gold.save("default", spark.range(1))
    GoldFolder(spark, gold.path, "zstd").save("chosen", spark.range(1))
    codecs = {
        path.parent.name: path.suffixes[-2] for path in get_data_file_mtimes(gold.path)
    }
    assert codecs == {"table=default": ".snappy", "table=chosen": ".zstd"}


@pytest.mark.parametrize("name", ["", "..", "a/b", "*"])
def test_save_rejects_unsafe_table_names(spark, gold, name):
    with pytest.raises(ValueError, match="table name"):
        gold.save(name, spark.range(1))


def fail_after_moves(moves):
    """Patch ``Folder.move_to`` to raise ``ConnectionError`` after ``moves`` successful calls."""
    original_move_to = Folder.move_to
    remaining_moves = iter(range(moves))

    def move_or_fail(folder, target):
        if next(remaining_moves, None) is None:
            raise ConnectionError
        original_move_to(folder, target)

    return patch.object(Folder, "move_to", move_or_fail)


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_commit_failure_after_deleting_old_files_is_recoverable(spark, gold, moves):
    gold.save("facts", spark.range(2))
    with fail_after_moves(moves), pytest.raises(ConnectionError):
        gold.save("facts", spark.range(10, 14, numPartitions=2))
    assert_rows_equal(gold.read("facts"), zip(range(10, 14)))
    staged.recover_pending_commits(spark, gold.path, "facts")
    assert_rows_equal(read_without_spark(gold.table_path("facts")), zip(range(10, 14)))


@pytest.mark.parametrize("moves", [0, 1, 2])
def test_partition_overwrite_is_atomic_when_a_move_fails(spark, tmp_path, moves):
    schema = "Value int, Year int"
    table = PartitionedTable(spark, str(tmp_path), schema, "Year")
    table.create_once(
        make_df(spark, schema, [(1, 2020), (1, 2021), (1, 2022), (1, None)])
    )
    with fail_after_moves(moves), pytest.raises(ConnectionError):
        table.replace_partitions(make_df(spark, schema, [(2, 2021), (2, None)]), [2022])
    assert_rows_equal(table.read(), [(1, 2020), (2, 2021), (2, None)])
    table.replace_partition(make_df(spark, "Value int", [(3,)]), 2021)
    assert_rows_equal(spark.read.parquet(table.path), [(1, 2020), (3, 2021), (2, None)])


def test_layered_table_returns_latest_rows_across_compactions(spark, tmp_path):
    schema = "Key int, Value int"
    rng = random.Random(0)
    table = LayeredTable(
        spark, str(tmp_path), {"Key": "int", "Value": "int"}, ["Key"], 3
    )
    assert_rows_equal(table.read(), [])
    expected = [(key, 0) for key in [None, None, 1, *range(5000)]]
    table.create_once(make_df(spark, schema, expected))
    initial_mtimes = get_data_file_mtimes(tmp_path)
    for batch in range(1, 6):
        changes = {
            key: rng.choice([None, batch]) for key in rng.sample([None, 0, 1, 2], 3)
        }
        table.upsert(make_df(spark, schema, changes.items()), deleted=isnull("Value"))
        expected = [row for row in expected if row[0] not in changes]
        expected += [row for row in changes.items() if row[1]]
        assert_rows_equal(table.read(), expected)
        assert len({path.parent for path in get_data_file_mtimes(tmp_path)}) <= 3
    assert initial_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    table.fold()
    assert_rows_equal(read_without_spark(tmp_path).select(["Key", "Value"]), expected)


def test_csv_export_round_trips(spark, tmp_path):
    # Edge cases for CSV quoting, escaping and encoding.
    texts = [
        None,
        "",
        " ",
        '"',
        '""',
        "a,b",
        "\\",
        '\\"',
        "a\nb",
        "a\r\nb",
        "\r",
        "#x",
        "é\t",
    ]
    numbers = [None, 0.1 + 0.2, -1e-7, 1.2345678e22]
    rows = [(text, number, text) for text in texts for number in numbers]
    source_df = make_df(spark, "First string, Number double, Last string", rows)
    write_csv(spark.range(5), str(tmp_path), "export")
    path = write_csv(source_df, str(tmp_path), "export", rows_per_file=4)
    assert_rows_equal(read_csv(spark, path, source_df.schema), rows)
    assert all(
        file.read_bytes().startswith(b"First,Number,Last\n")
        for file in get_data_file_mtimes(path)
    )


def test_scratch_scope_cleans_up_only_its_own_folders(spark):
    unscoped_dir = Path(create_scratch_folder(spark, "outside"))
    with pytest.raises(KeyError), scratch_scope():
        scoped_dirs = run_concurrently(
            spark, [lambda: Path(create_scratch_folder(spark, "inside"))] * 2
        )
        assert all(folder.exists() for folder in scoped_dirs)
        raise KeyError
    assert not any(folder.exists() for folder in scoped_dirs)
    assert unscoped_dir.exists() and unscoped_dir.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_falls_back_to_local_warehouse_only_in_local_mode(spark, tmp_path):
    session = spark.newSession()
    context = spark.sparkContext
    options = {"spark.sql.warehouse.dir": f"file:{tmp_path}"}
    with (
        patch.object(session.conf, "get", options.get),
        patch.object(context, "getCheckpointDir", return_value=None),
        patch.object(context, "setCheckpointDir", side_effect=AssertionError),
    ):
        assert create_scratch_folder(session, "step").startswith(f"file:{tmp_path}/")
        with patch.object(context, "master", "yarn"), pytest.raises(
            RuntimeError, match="share"
        ):
            create_scratch_folder(session, "step")
