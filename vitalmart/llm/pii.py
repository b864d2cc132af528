"""Detect PII with native Spark functions, using regexes, checksums and context words.

A regex finds candidate spans, a validator filters them, and nearby words raise or lower their
scores. The regexes use possessive quantifiers and lookbehinds that do not change what they match,
but keep matching linear and avoid stack overflows on long runs of digits or letters.
"""

import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    concat_ws,
    exists,
    forall,
    isnotnull,
    least,
    lit,
    position,
    regexp_extract_all,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from vitalmart.functions.columns import with_column_no_inline
from vitalmart.llm.expressions import (
    fixed_width_substring,
    to_fixed_width,
    let,
    null_to_empty,
    prefix_sums,
    total,
)

_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, score: double>>"

# Characters of context on each side of a span, and the score adjustment for a context word.
_CONTEXT_WINDOW = 40
_CONTEXT_WEIGHT = 0.25

# Context words that suggest a number or address is not PII.
_NEGATIVE_CONTEXT_WORDS = (
    "dummy",
    "invoice",
    "isbn",
    "order",
    "sample",
    "serial",
    "sku",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    Matches of ``pattern`` are leftmost and non-overlapping. A match rejected by ``confirm`` is
    dropped, and no part of it is rescanned. Texts that fail the ``clue`` prefilter are skipped.
    """

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    confirm: Callable[[Column], Column] = isnotnull
    clue: str = "[0-9]"


def passes_luhn(number: Column) -> Column:
    """Return whether the digits of ``number`` pass the Luhn checksum."""

    def weight_digit(digit: Column, i: Column) -> Column:
        return (
            when(i % 2 == 0, digit).when(digit < 5, 2 * digit).otherwise(2 * digit - 9)
        )

    return total(transform(reverse(_extract_digits(number)), weight_digit)) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Return whether ``account`` passes the IBAN mod-97 checksum."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        value = position(char, lit(string.digits + string.ascii_uppercase)) - 1
        return (remainder * when(value < 10, 10).otherwise(100) + value) % 97

    rotated = regexp_replace(replace(account, lit(" ")), "^(.{4})(.*)", "$2$1")
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(number: Column) -> Column:
    return split(regexp_replace(number, "[^0-9]", ""), "").cast("array<int>")


def _has_digit_count(number: Column, min_digits: int, max_digits: int) -> Column:
    return F.length(regexp_replace(number, "[^0-9]", "")).between(
        min_digits, max_digits
    )


def _is_ip(address: Column) -> Column:
    octets = split(address, r"\.")
    return forall(
        octets, lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False))
    )


def _is_card(number: Column) -> Column:
    return (
        (F.length(number) >= 13)
        & _has_digit_count(number, 13, 19)
        & passes_luhn(number)
    )


def _is_phone(number: Column) -> Column:
    return _has_digit_count(number, 9, 15)


def _is_social_security_number(number: Column) -> Column:
    return ~number.rlike("^(000|666|9)|-00-|-0000$")


def _is_routing_number(number: Column) -> Column:
    weighted = zip_with(_extract_digits(number), lit([3, 7, 1] * 3), lambda a, b: a * b)
    return total(weighted) % 10 == 0


# Country codes by IBAN length.
_IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI NL",
    19: "SI",
    20: "AT EE LT LU",
    21: "CH HR LI LV",
    22: "BG DE GB IE RS",
    23: "AE IL",
    24: "CZ ES PK RO SA SE SK",
    25: "PT",
    26: "IS TR",
    27: "FR GR IT MC",
    28: "CY HU PL",
    29: "BR UA",
    31: "MT",
}
_IBAN_PATTERN = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}"
    for length, countries in _IBAN_COUNTRIES.items()
)
_FULL_CARD_PATTERN = "(?:[0-9]{15,16}|[3-6][0-9]{3}(?:[ -][0-9]{4}){3})"
_CARD_CONTEXT_WORDS = (
    "card",
    "credit",
    "debit",
    "visa",
    "mastercard",
    "karte",
    "carte",
    "tarjeta",
)
_PHONE_CONTEXT_WORDS = (
    "phone",
    "tel",
    "call",
    "mobile",
    "fax",
    "telefon",
    "téléphone",
    "teléfono",
)
_HOST_CONTEXT_WORDS = ("ip", "address", "host", "client", "login")

# High-confidence formats. Negative context cannot lower their score below the default threshold.
BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.9,
        ("email", "mail", "contact", "courriel", "correo"),
        clue="@",
    ),
    Recognizer(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", 0.75, _HOST_CONTEXT_WORDS, _is_ip
    ),
    Recognizer("card", "[0-9](?:[ -]?[0-9])++", 0.8, _CARD_CONTEXT_WORDS, _is_card),
    Recognizer(
        "phone", r"\+[0-9][ ().0-9-]+[0-9]", 0.75, _PHONE_CONTEXT_WORDS, _is_phone
    ),
)

# Recognizers with a base score below 0.5 need a context word to reach the default threshold.
EXTRA_RECOGNIZERS = (
    Recognizer(
        "iban",
        rf"(?=[A-Z]{{2}}[0-9])(?<!\w)(?:{_IBAN_PATTERN})(?!\w)",
        0.9,
        ("iban", "account", "bank", "konto", "compte", "cuenta"),
        passes_mod_97,
    ),
    # A card number adjacent to another number, which the base pattern reads as one long number.
    Recognizer(
        "adjoining_card",
        f"(?=[0-9])(?:(?<=[0-9][ -]){_FULL_CARD_PATTERN}(?![0-9])|(?<![0-9]){_FULL_CARD_PATTERN}(?=[ -][0-9]))",
        0.6,
        _CARD_CONTEXT_WORDS,
        passes_luhn,
    ),
    Recognizer(
        "ssn",
        r"(?=[0-9])(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.5,
        ("ssn", "social security", "taxpayer"),
        _is_social_security_number,
    ),
    Recognizer(
        "routing",
        r"(?=[0-9])(?<!\w)[0-9]{9}(?!\w)",
        0.3,
        ("routing", "aba"),
        _is_routing_number,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w+]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        0.4,
        _PHONE_CONTEXT_WORDS,
    ),
    Recognizer(
        "ipv6",
        r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![\w:])",
        0.6,
        _HOST_CONTEXT_WORDS,
        clue=":[0-9A-Fa-f]{1,4}:",
    ),
)
RECOGNIZERS = BASE_RECOGNIZERS + EXTRA_RECOGNIZERS


def find_pii(
    docs_df: DataFrame,
    text_col: str = "text",
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``spans`` array of the PII detected in each full text.

    Each span has a ``kind``, ``start``, ``end`` and ``score``. Spans are ordered by recognizer,
    then by start, and different kinds may overlap. Offsets are in code points with exclusive ends,
    as ``spans.redact`` expects. Null or empty text yields no spans. Preserves the row count and
    does not shuffle.
    """
    text = null_to_empty(text_col)
    prefilters = list(dict.fromkeys(recognizer.clue for recognizer in recognizers))
    empty_spans = array().cast(_SPANS_SCHEMA)

    def run_recognizers(prefilter_mask: Column) -> Column:
        results = [
            when(prefilter_mask[prefilters.index(r.clue)], _find_spans(r, text))
            for r in recognizers
        ]
        return concat(empty_spans, *(coalesce(spans, empty_spans) for spans in results))

    spans = let(array(*map(text.rlike, prefilters)), run_recognizers)
    return with_column_no_inline(
        docs_df, "spans", F.filter(spans, lambda span: span.score >= min_score)
    )


def _find_spans(recognizer: Recognizer, text: Column) -> Column:
    """Return scored spans for the matches that pass validation, or null if there are none.

    ``regexp_extract_all`` does not return offsets, so they are derived from the lengths of the
    matches and the gaps between them.
    """

    def build_spans(matches: Column) -> Column:
        gaps = split(text, recognizer.pattern)
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + match["size"]
        )
        matches_with_offsets = zip_with(
            matches,
            prefix_sums(offset_deltas),
            lambda match, end: match.withField("end", end),
        )
        valid_matches = F.filter(matches_with_offsets, lambda match: match.confirmed)
        scored_spans = let(
            to_fixed_width(text),
            lambda utf32_text: transform(
                valid_matches, lambda match: _score_match(recognizer, utf32_text, match)
            ),
        )
        return when(exists(matches, lambda match: match.confirmed), scored_spans)

    def validate_match(match: Column) -> Column:
        return struct(
            F.length(match).alias("size"), recognizer.confirm(match).alias("confirmed")
        )

    candidates = regexp_extract_all(text, lit(recognizer.pattern), 0)
    return let(transform(candidates, validate_match), build_spans)


def _score_match(recognizer: Recognizer, utf32_text: Column, match: Column) -> Column:
    start, end = match.end - match["size"], match.end
    left_context = fixed_width_substring(utf32_text, start - _CONTEXT_WINDOW, start)
    right_context = fixed_width_substring(utf32_text, end, end + _CONTEXT_WINDOW)

    def contains_any(context: Column, words: Sequence[str]) -> Column:
        alternatives = "|".join(rf"\Q{word}\E" for word in words) or "(?!)"
        return context.rlike(rf"(?iU)\b(?:{alternatives})\b").cast("int")

    context_score = let(
        concat_ws("\n", left_context, right_context),
        lambda context: contains_any(context, recognizer.context)
        - contains_any(context, _NEGATIVE_CONTEXT_WORDS),
    )
    score = least(
        F.round(recognizer.score + _CONTEXT_WEIGHT * context_score, 6), lit(1.0)
    )
    kind = lit(recognizer.kind).alias("kind")
    return struct(kind, start.alias("start"), end.alias("end"), score.alias("score"))
