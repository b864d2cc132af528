"""Helpers for building column expressions."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

ColumnOrName = Column | str


def to_column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return col(value) if isinstance(value, str) else value


def all_not_null(*column_names: str) -> Column:
    """Return true where all columns are non-null. Unlike ``dropna``, this allows filter pushdown."""
    return reduce(operator.and_, (isnotnull(name) for name in column_names))


def sum_columns(columns: Sequence[Column]) -> Column:
    """Return the row-wise sum of the columns."""
    return reduce(operator.add, columns)


def hash_bucket(keys: Sequence[ColumnOrName], num_buckets: Column | int) -> Column:
    """Hash the keys to a deterministic bucket ID from 0 to ``num_buckets - 1``."""
    return pmod(xxhash64(*keys), lit(num_buckets)).cast("int")


def hashed_uniform(seed: int, *keys: ColumnOrName) -> Column:
    """Hash the seed and keys to a deterministic uniform value in the open interval (0, 1).

    ``rand`` depends on row order, so a retried task could produce different values.
    """
    bits = shiftrightunsigned(xxhash64(lit(seed), *keys), 12)
    return (bits + 0.5) / float(2**52)


def with_column_no_inline(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column, keeping Catalyst from inlining a costly expression into later operators."""
    return df.withColumn(name, explode(array(expr)))


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def join_null_safe(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns using null-safe equality."""
    right_aliases = {key: f"_Right{key}" for key in join_keys}
    conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in right_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(right_aliases), conditions, how).drop(
        *right_aliases.values()
    )
