"""A staged commit protocol for overwrites that lose no data if they fail at any point.

New partitions are fully written to a hidden staging folder next to the existing ones, which is then
marked ready. That marker is the commit point: readers see the old rows before it and the new rows
after it. Each old partition is then truncated with a Spark overwrite and the staged files are moved
in. If that is interrupted, this library's readers still locate the new files, and the next write
completes the move. A table supports only one writer at a time.
"""

import re
from collections.abc import Callable, Collection
from contextlib import nullcontext
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from vitalmart.sources.files import Folder, ManagedFolder
from vitalmart.sources.writers import file_per_partition

PartitionValue = int | str | None

# A named table is stored as a partition of this column, with the table name as its value.
NAME_COLUMN = "table"

# The value Spark uses in folder names for a null partition.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_INCOMING = "_incoming"
_READY = "_ready"
_EMPTIED = "_emptied"


def partition_name(column: str, value: PartitionValue) -> str:
    """Return the Hive-style folder name of a partition."""
    return f"{column}={_NULL_PARTITION if value is None else value}"


def table_path(path: str, name: str) -> str:
    """Validate the table name and return the table's folder under ``path``."""
    if not re.fullmatch(r"[A-Za-z]\w*", name, re.ASCII):
        raise ValueError(
            f"a table name has letters, digits and underscores only: {name!r}"
        )
    return f"{path}/{partition_name(NAME_COLUMN, name)}"


def locate_partitions(
    spark: SparkSession, path: str, pattern: str
) -> dict[str, list[str]]:
    """Map each partition name matching the pattern to the folders containing its current files."""
    root = Folder(spark, path)
    locations = {name: [f"{path}/{name}"] for name in root.names(pattern)}
    for staging in _find_pending_commits(root, "*"):
        for name in staging.names(pattern):
            committed_paths = (
                locations.get(name, []) if staging.names(f"{_EMPTIED}-{name}") else []
            )
            locations[name] = [*committed_paths, f"{staging.path}/{name}"]
    return locations


def replace_partitions(
    rows: DataFrame,
    path: str,
    column: str,
    values: Collection[PartitionValue],
    presorted: bool = False,
    **options: Any,
) -> None:
    """Overwrite the partitions present in ``rows`` and truncate any others listed in ``values``.

    Set ``presorted`` if each task's rows are sorted by partition and their order must be preserved.
    """

    def write(staging: Folder) -> None:
        with nullcontext() if presorted else file_per_partition(rows.sparkSession):
            rows.write.save(staging.path, "parquet", "append", column, **options)
        for value in values:
            (staging / partition_name(column, value)).create()

    _replace(rows.sparkSession, path, column, write)


def replace_table(
    rows: DataFrame, path: str, name: str, file_format: str = "parquet", **options: Any
) -> str:
    """Overwrite a named table's data and schema, preserving order, and return its folder."""

    def write(staging: Folder) -> None:
        rows.write.save(table_path(staging.path, name), file_format, **options)

    target_path = table_path(path, name)
    _replace(rows.sparkSession, path, name, write)
    return target_path


def recover_pending_commits(spark: SparkSession, path: str, writer_id: str) -> None:
    """Complete the commits marked ready for ``writer_id``, a table or partition column name."""
    root = Folder(spark, path)
    for staging in _find_pending_commits(root, writer_id):
        _commit_staged(spark, staging, root)


def _replace(
    spark: SparkSession, path: str, writer_id: str, write: Callable[[Folder], None]
) -> None:
    recover_pending_commits(spark, path, writer_id)
    staging = ManagedFolder(spark, f"{path}/{_INCOMING}-{writer_id}")
    try:
        write(staging)
    except BaseException:
        staging.remove()
        raise
    staging.touch(_READY)
    _commit_staged(spark, staging, Folder(spark, path))
    staging.remove()


def _find_pending_commits(root: Folder, writer_id: str) -> list[Folder]:
    staging_folders = (root / name for name in root.names(f"{_INCOMING}-{writer_id}-*"))
    return [staging for staging in staging_folders if staging.names(_READY)]


def _commit_staged(spark: SparkSession, staging: Folder, root: Folder) -> None:
    for name in staging.names("[^_]*=*"):
        source, target = staging / name, root / name
        if not target.exists():
            source.move_to(target)
            continue
        if not staging.names(f"{_EMPTIED}-{name}"):
            _truncate_partition(spark, target)
            staging.touch(f"{_EMPTIED}-{name}")
        for file_name in source.names("part-*"):
            (source / file_name).move_to(target / file_name)
    (staging / _READY).move_to(staging / "_moved")


def _truncate_partition(spark: SparkSession, partition: Folder) -> None:
    """Truncate a partition with an empty partitioned overwrite, which leaves no data files."""
    if partition.names("[^_.]*"):
        empty_df = spark.range(0).selectExpr("id", "id AS part")
        empty_df.write.parquet(partition.path, "overwrite", "part")
