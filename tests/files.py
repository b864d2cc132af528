"""Helpers for inspecting a job's output files."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq


def get_data_file_mtimes(directory) -> dict[Path, int]:
    """Return the modification time of each data file under a directory, to detect rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in sorted(Path(directory).rglob("part-*"))
    }


def read_without_spark(directory) -> pa.Table:
    """Read a Parquet table in file order with PyArrow, as an external tool would."""
    return pa.concat_tables(
        pq.ParquetFile(path).read() for path in get_data_file_mtimes(directory)
    )


def write_lines(path: Path, *lines: str, end: str = "\n") -> str:
    """Write a text file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)
