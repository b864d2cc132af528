"""Column expression helpers for full documents and large arrays."""

import codecs
import string
import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    decode,
    encode,
    get,
    greatest,
    lit,
    log2,
    sequence,
    size,
    substring,
    transform,
    translate,
)

from vitalmart.functions.columns import ColumnOrName, to_column, with_column_no_inline


def null_to_empty(text: ColumnOrName) -> Column:
    """Replace null with an empty string."""
    return coalesce(to_column(text), lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it per array element when used in a higher-order function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a top-level column, evaluating the struct only once."""
    temp_col = temp_column_name()
    df = with_column_no_inline(df, temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Each step doubles the summed window (a Hillis-Steele scan). This takes O(n log n) additions,
    whereas appending to an array of running totals would copy O(n^2) elements.
    """

    def scan_step(sums: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(sums, lambda x, i: x + coalesce(get(sums, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values)).cast("int"))
        return aggregate(steps, values, scan_step)

    return let(numbers, scan)


def to_fixed_width(text: Column) -> Column:
    """Encode text as UTF-32 so that ``fixed_width_substring`` can index it without scanning."""
    return encode(text, "UTF-32")


def fixed_width_substring(utf32_text: Column, start: Column, end: Column) -> Column:
    """Return the code points in ``[start, end)`` of text encoded by ``to_fixed_width``."""
    start = greatest(start, lit(0))
    sliced = substring(
        utf32_text, (4 * start + 1).cast("int"), (4 * (end - start)).cast("int")
    )
    # The decoder strips a leading BOM, so prepend one to preserve any that belongs to the text.
    return decode(concat(lit(codecs.BOM_UTF32_BE), sliced), "UTF-32")
