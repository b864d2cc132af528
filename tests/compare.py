"""Helpers for comparing results with each other and with DuckDB queries."""

from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

Rows = DataFrame | pa.Table


def run_sql(statement: str, data_dir) -> pa.Table:
    """Run a statement in in-process DuckDB, with a view for each Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return connection.sql(statement).to_arrow_table()


def run_sql_to_pandas(statement: str, data_dir) -> pd.DataFrame:
    """Return the output of ``run_sql`` as a pandas DataFrame, for computing expected results."""
    return run_sql(statement, data_dir).to_pandas()


def parametrize_query(query: str, *datasets: str):
    """Parametrize a test to receive the ``result`` of a catalog query on each dataset."""
    return pytest.mark.parametrize(
        "query, tables", [(query, name) for name in datasets]
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain("formatted")``."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def to_multiset(rows: Rows) -> Counter:
    """Convert the rows to a multiset of tuples."""
    return Counter(tuple(row.values()) for row in _to_arrow(rows).to_pylist())


def to_pandas(rows: Rows) -> pd.DataFrame:
    """Convert the rows to pandas for NumPy assertions. Numeric nulls become NaN."""
    return _to_arrow(rows).to_pandas()


def assert_rows_equal(rows: Rows, expected: Iterable[tuple]) -> None:
    """Assert that the rows match exactly, counting duplicates and ignoring order."""
    assert to_multiset(rows) == Counter(expected)


def assert_rows_approx_equal(
    rows: Rows, expected: Iterable[tuple], tolerance: float = 1e-9
) -> None:
    """Like ``assert_rows_equal``, with a floating-point tolerance. Requires at least one row."""
    actual = _to_arrow(rows)
    expected_records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected
    ]
    assert expected_records
    assert_tables_equal(
        actual, pa.Table.from_pylist(expected_records, actual.schema), tolerance
    )


def assert_matches_sql(rows: Rows, statement: str, data_dir) -> None:
    """Assert that the rows match the statement's result on the tables in ``data_dir``."""
    assert_tables_equal(rows, run_sql(statement, data_dir))


def assert_tables_equal(actual: Rows, expected: Rows, tolerance: float = 1e-9) -> None:
    """Assert equal column names, types and rows, ignoring row order, with a float tolerance."""
    actual = _to_arrow(actual)
    expected = _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns
    ):
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls of {name} differ"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=tolerance,
                atol=tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), f"{name} differs"


def _to_arrow(rows: Rows) -> pa.Table:
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _sort_table(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
