"""Sums, means and percentages computed with exact decimal arithmetic.

Published values are decimals stored as doubles. Floating-point summation makes the result depend
on row order, so a mean on a rounding tie (2.675) can round differently between runs. This module
interprets each double as its shortest round-trip decimal representation, up to 18 decimal places.
Results are rounded to two decimal places, half away from zero.

Nearly all values have at most two decimal places and are summed as integer hundredths; only the
rest are cast to wide decimals, which is slow. Oversized values (10^13 and above) could overflow
those decimals, so a *total* is a struct with two fields. The double ``Excess`` holds the multiples
of 2^40 in such values, which sum losslessly as doubles, and the decimal ``Exact`` holds the
remainder. Only values >= 10^27 and totals >= 10^18 are limited to double precision.

Arguments are column names or SQL expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, when

# Both types leave headroom: Spark reduces the scale of a result whose precision exceeds 38.
_DECIMAL_TYPE = "decimal(33,18)"
_SUM_TYPE = "decimal(37,18)"

TOTAL_TYPE = f"struct<Exact: {_SUM_TYPE}, Excess: double>"

# Below this threshold, a sum of hundredths fits in a long for over 900 billion rows per group.
_LONG_SUM_THRESHOLD = "1e5"
_OVERSIZED_THRESHOLD = "1e13"
_OVERFLOW_STEP = 2**40

# A fixed-point value at its group's scale has about 30 digits; the type leaves 1000x headroom.
_UNIT_DIGITS, _UNITS_TYPE = 30, "decimal(34,0)"


def as_decimal(value: str) -> Column:
    """Cast a double to its decimal representation. An oversized value may fail the job."""
    return expr(_decimal_sql(value))


def scale_exponent(value: str) -> Column:
    """Return the base-10 exponent of the fixed-point unit for values of this magnitude."""
    return expr(f"coalesce(int(floor(log10(abs({value})))), 0) - {_UNIT_DIGITS}")


def to_fixed_point(value: str, exponent: str) -> Column:
    """Convert a value of any magnitude to integer units of 10^exponent, or null on overflow.

    The decimal point is shifted in the string form because multiplying doubles would round.
    """
    text = f"concat(string({value}), 'E0')"
    mantissa = f"substring_index({text}, 'E', 1)"
    value_exp = f"int(split_part({text}, 'E', 2))"
    scaled = f"concat({mantissa}, 'E', if({value} = 0, 0, {value_exp} - {exponent}))"
    return expr(f"try_cast({scaled} AS {_UNITS_TYPE})")


def from_fixed_point(units: Column, exponent: Column) -> Column:
    """Convert integer units of 10^exponent to the nearest double."""
    return concat(units.cast("string"), lit("E"), exponent.cast("string")).cast(
        "double"
    )


def is_oversized(value: str) -> Column:
    """Check whether a value is too large for decimal arithmetic."""
    return expr(_is_oversized_sql(value))


def to_hundredths(value: str) -> Column:
    """Convert a value with at most two decimal places to integer hundredths, as a double."""
    return expr(_hundredths_sql(value))


def fits_two_decimals(value: str) -> Column:
    """Check that a value is below the long-sum threshold and ``to_hundredths`` is lossless."""
    return expr(_fits_two_decimals_sql(value))


def exact_sum(value: str) -> Column:
    """Aggregate values into a total struct, which is 0 if there are no values."""
    hundredths_sum, decimal_sum, excess = _partial_sums_sql(value)
    return _make_total_struct(_exact_part_sql(hundredths_sum, decimal_sum), excess)


def sum_totals(total: str) -> Column:
    """Aggregate total structs into a single total."""
    return _make_total_struct(f"sum({total}.Exact)", f"sum({total}.Excess)")


def as_total(value: str) -> Column:
    """Convert a single value to a total struct, treating null as 0."""
    return _make_total_struct(
        f"coalesce({_without_overflow_sql(value)}, 0)", _overflow_sql(value)
    )


def negate_total(total: str) -> Column:
    """Negate a total struct."""
    return _make_total_struct(f"-{total}.Exact", f"-{total}.Excess")


def total_to_double(total: str) -> Column:
    """Convert a total struct to a double."""
    exact = f"{total}.Exact"
    excess = f"{total}.Excess"
    combined = f"double({_with_overflow_sql(exact, excess)})"
    use_decimal = f"{excess} != 0 AND abs({excess}) < 1e18"
    return expr(f"if({use_decimal}, {combined}, double({exact}) + {excess})")


def rounded_mean(value: str) -> Column:
    """Aggregate values into a mean rounded to two decimal places, or null if there are none."""
    hundredths_sum, decimal_sum, excess = _partial_sums_sql(value)
    count = f"count({value})"
    long_mean = _rounded_quotient_sql(f"2 * {hundredths_sum}", count)
    fallback_mean = _quotient_sql(
        _exact_part_sql(hundredths_sum, decimal_sum), excess, count
    )
    return expr(f"if({decimal_sum} IS NULL, {long_mean}, {fallback_mean})")


def rounded_quotient(total: str, count: str) -> Column:
    """Divide a total by a count, rounded to two decimal places; null if the count is 0."""
    return expr(_quotient_sql(f"{total}.Exact", f"{total}.Excess", count))


def pooled_mean(total: str, count: str, across: Sequence[str] = ()) -> Column:
    """Aggregate to a rounded sum(total) / sum(count), windowed by the ``across`` keys if given."""
    over = f" OVER (PARTITION BY {', '.join(across)})" if across else ""
    sums = (
        f"sum({part}){over}" for part in (f"{total}.Exact", f"{total}.Excess", count)
    )
    return expr(_quotient_sql(*sums))


def rounded_percent(numerator: str, denominator: str) -> Column:
    """Return a ratio of integers as a percentage to two decimals; null if the denominator is 0."""
    return expr(_rounded_quotient_sql(f"20000 * ({numerator})", denominator))


def rounded_difference(current: str, previous: str) -> Column:
    """Subtract two values that are already rounded to two decimal places."""
    return expr(f"({_hundredths_sql(current)} - {_hundredths_sql(previous)}) / 100")


def percent_change(current: str, previous: str) -> Column:
    """Return the percent change between two rounded values, or null if ``previous`` is 0."""
    new, old = (f"bigint({_hundredths_sql(value)})" for value in (current, previous))
    fits_in_long = expr(f"abs({current}) + abs({previous}) < 4e12")
    double_result = expr(
        f"round(100 * try_divide({current} - {previous}, {previous}), 2)"
    )
    return when(fits_in_long, rounded_percent(f"{new} - {old}", old)).otherwise(
        double_result
    )


def _decimal_sql(value: str) -> str:
    return f"CAST({value} AS {_DECIMAL_TYPE})"


def _is_oversized_sql(value: str) -> str:
    return f"(abs({value}) >= {_OVERSIZED_THRESHOLD})"


def _overflow_sql(value: str) -> str:
    return f"if({_is_oversized_sql(value)}, {value} - {value} % {_OVERFLOW_STEP}, 0)"


def _overflow_to_decimal_sql(excess: str) -> str:
    return (
        f"CAST(bigint({excess} / {_OVERFLOW_STEP}) AS decimal(16,0)) * {_OVERFLOW_STEP}"
    )


def _without_overflow_sql(value: str) -> str:
    """Build SQL for a value minus its excess. Doubles >= 10^13 have at most three decimals."""
    remainder = f"CAST({value} AS decimal(32,3)) - {_overflow_to_decimal_sql(value)}"
    oversized = _decimal_sql(f"if(abs({value}) < 1e27, {remainder}, 0)")
    return f"if({_is_oversized_sql(value)}, {oversized}, {_decimal_sql(value)})"


def _with_overflow_sql(exact: str, excess: str) -> str:
    return f"CAST({exact} AS {_SUM_TYPE}) + CAST({_overflow_to_decimal_sql(excess)} AS {_SUM_TYPE})"


def _hundredths_sql(value: str) -> str:
    return f"rint(100 * ({value}))"


def _fits_two_decimals_sql(value: str) -> str:
    in_range = f"abs({value}) < {_LONG_SUM_THRESHOLD}"
    return f"({in_range} AND {_hundredths_sql(value)} / 100 = ({value}))"


def _partial_sums_sql(value: str) -> tuple[str, str, str]:
    """Build SQL for the sums of the integer hundredths, the remaining decimals and the excess.

    The second sum is null if and only if every value is included in the first.
    """
    use_hundredths = _fits_two_decimals_sql(value)
    return (
        f"sum(if({use_hundredths}, bigint({_hundredths_sql(value)}), NULL))",
        f"sum(if({use_hundredths}, NULL, {_without_overflow_sql(value)}))",
        f"sum({_overflow_sql(value)})",
    )


def _exact_part_sql(hundredths_sum: str, decimal_sum: str) -> str:
    parts = f"0.01 * coalesce({hundredths_sum}, 0)", f"coalesce({decimal_sum}, 0)"
    return " + ".join(f"CAST({part} AS {_SUM_TYPE})" for part in parts)


def _make_total_struct(exact: str, excess: str) -> Column:
    return expr(
        f"named_struct('Exact', CAST({exact} AS {_SUM_TYPE}), 'Excess', {excess})"
    )


def _quotient_sql(exact: str, excess: str, count: str) -> str:
    double_sql = f"round(try_divide(double({exact}) + {excess}, {count}), 2)"
    decimal_sql = _rounded_quotient_sql(
        _with_overflow_sql(exact, excess), f"0.005 * ({count})"
    )
    return f"if(abs({excess}) < least(1e18, 1e16 * ({count})), {decimal_sql}, {double_sql})"


def _rounded_quotient_sql(dividend: str, divisor: str) -> str:
    """Build SQL that rounds a quotient, given in units of 0.005, to a two-decimal value."""
    halves = f"(({dividend}) DIV ({divisor}))"
    # An odd number of halves means the quotient is at or past the midpoint: round away from zero.
    return f"if(({divisor}) = 0, NULL, ({halves} - {halves} DIV 2) / 100)"
