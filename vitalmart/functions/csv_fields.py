"""Column expressions for parsing raw CSV lines and casting numeric fields.

Spark's built-in casts accept ``NaN``, ``1e3`` and ``5.``. In the source files these are footnote
markers or typos, so a field is only treated as numeric if it matches one of the patterns here.
"""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_csv,
    length,
    lit,
    regexp_extract_all,
    replace,
    substr,
    trim,
    when,
)

from vitalmart.functions.columns import ColumnOrName, to_column

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
MALFORMED = "Malformed"

# Quotes are escaped by doubling. Very wide or malformed lines must not fail the parse.
_CSV_OPTIONS = {"escape": '"', "mode": "PERMISSIVE", "maxColumns": "1000000"}

_INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
_DECIMAL_PATTERN = r"\A *[+-]?[0-9]+(?:\.[0-9]+)? *\z"

# A field and its trailing comma. Possessive quantifiers avoid a stack overflow on long fields.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_line(line: ColumnOrName, field_names: Collection[str]) -> Column:
    """Parse a line's leading fields into a struct of strings, with null for empty or missing ones.

    ``Malformed`` names the corrupt record column: it holds the line if the field count is wrong.
    """
    options = _CSV_OPTIONS | (
        {"columnNameOfCorruptRecord": MALFORMED} if MALFORMED in field_names else {}
    )
    return from_csv(line, ", ".join(f"{name} string" for name in field_names), options)


def split_fields(line: ColumnOrName) -> Column:
    """Split a CSV line into an array of fields, preserving quotes."""
    return regexp_extract_all(concat(line, lit(",")), lit(_FIELD_PATTERN), 1)


def unquote_field(field: ColumnOrName) -> Column:
    """Strip enclosing quotes and unescape doubled quotes. Return null for an empty field."""
    field = to_column(field)
    unquoted = replace(substr(field, lit(2), length(field) - 2), lit('""'), lit('"'))
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), unquoted)
        .otherwise(field)
    )


def is_blank(line: ColumnOrName) -> Column:
    """Return true for text that is empty or contains only spaces."""
    return trim(line) == ""


def is_integer(text: ColumnOrName) -> Column:
    """Return true for ASCII digits with an optional sign, ignoring surrounding spaces."""
    return to_column(text).rlike(_INTEGER_PATTERN)


def is_decimal(text: ColumnOrName) -> Column:
    """Return true for an integer optionally followed by a decimal point and digits."""
    return to_column(text).rlike(_DECIMAL_PATTERN)


def try_cast_text(text: ColumnOrName, data_type: str) -> Column:
    """Cast text to ``string``, ``int``, ``bigint`` or ``double``, returning null if invalid."""
    text = to_column(text)
    if data_type == "string":
        return text
    if data_type == "double":
        number = text.try_cast("double")
        return when(is_decimal(text) & (F.abs(number) < float("inf")), number)
    return when(is_integer(text), text.try_cast(data_type))
