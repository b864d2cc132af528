"""Statistical aggregates that return null instead of failing on constant input."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import covar_pop, sqrt, try_divide, var_pop, when

from vitalmart.functions.columns import ColumnOrName


def is_non_constant(value: ColumnOrName) -> Column:
    """Check whether a group's values differ. A computed variance can be tiny instead of 0."""
    return F.min(value) < F.max(value)


def pearson(x: ColumnOrName, y: ColumnOrName) -> Column:
    """Aggregate two non-null columns into their Pearson correlation; null if either is constant.

    The built-in ``corr`` divides by zero on constant input, which fails the job in ANSI mode.
    """
    denom = sqrt(var_pop(x) * var_pop(y))
    return when(
        is_non_constant(x) & is_non_constant(y), try_divide(covar_pop(x, y), denom)
    )
