"""Test PII detection against reference regexes. All personal data is synthetic."""

import hashlib
import random
import re

from pyspark.sql.functions import col
from vitalmart.llm import queries
from vitalmart.llm.spans import redact


def extract_digits(text):
    return [int(char) for char in text if char in "0123456789"]


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(n * (1 + i % 2), 10)) for i, n in enumerate(digits[::-1])) % 10
        == 0
    )


PLAIN = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda text: max(map(int, text.split("."))) <= 255),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda t: 13 <= len(extract_digits(t)) <= 19
        and is_luhn_valid(extract_digits(t)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda text: 9 <= len(extract_digits(text)) <= 15,
    ),
}
REQUIRED_SUBSTRINGS = {"email": "@", "ip": ".", "card": "", "phone": "+"}


def reference_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN.items()
        if REQUIRED_SUBSTRINGS[kind] in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def test_redact_merges_overlapping_spans(spark):
    cases = [
        ("😀bcdefgh", [4, 1, 2], [5, 4, 3], "😀_fgh"),
        ("ab\ufeffcd", [0, 3], [2, 5], "_\ufeff_"),
        ("abc", [], [], "abc"),
        (None, [], [], None),
    ]
    df = spark.createDataFrame(
        cases, "text string, a array<int>, b array<int>, wanted string"
    )
    masked_df = df.select("wanted", redact(col("text"), col("a"), col("b"), "_"))
    assert all(expected == actual for expected, actual in masked_df.collect())
