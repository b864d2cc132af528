"""String normalization for labels with inconsistent padding or case."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import initcap, lower, trim

from vitalmart.functions.columns import ColumnOrName


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text for case-insensitive comparison."""
    return lower(trim(text))


def normalize_label(text: ColumnOrName) -> Column:
    """Trim a label and capitalize each word for display."""
    return initcap(folded(text))


def contains_any(text: ColumnOrName, terms: Sequence[str]) -> Column:
    """Check whether the text contains any term, ignoring case. Terms are literals, not patterns."""
    lowered = lower(text)
    return reduce(operator.or_, (lowered.contains(term.lower()) for term in terms))


def quote_identifier(name: str) -> str:
    """Quote a column name derived from data, which may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"
