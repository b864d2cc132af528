"""Credential detection using fixed regex patterns and formats learned from examples.

The patterns rely on a recognisable key name or prefix. Their matches also serve as labelled
examples, so credentials with the same format are detected even without a key name.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Mapping
from functools import cache, partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, isnotnull, length, lit, regexp_count

from vitalmart.functions.columns import hashed_uniform, with_column_no_inline
from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.credential_specimens import generate_synthetic_credentials
from vitalmart.llm.expressions import null_to_empty
from vitalmart.llm.grammars import Automaton, infer_automaton, background_log_likelihood
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize

# Maps each kind to a regex that captures the secret value, and the minimum length of that value.
PATTERNS = {
    "assign": (
        r"""(?i)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": ("(AKIA[A-Z0-9]+)", 20),
    "hex": ("([0-9a-f]{24,})", 24),
}

# Candidate credentials, and candidates embedded in a path or hostname.
_CANDIDATE_PATTERN = "[A-Za-z0-9+/_-][A-Za-z0-9+/_.-]{14,}[A-Za-z0-9+/_-]={0,2}"
_CANDIDATE_PART_PATTERN = "[A-Za-z0-9_-]{16,}"

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, value_start: int, bits: double>>"
)
_POSITION_FIELDS = dict.fromkeys(("start", "end", "value_start"), pa.int32())
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), **_POSITION_FIELDS, "bits": pa.float64()})
)


class _Span(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    bits: float | None = None


def find_secrets(
    docs: DataFrame,
    formats: Mapping[str, Automaton],
    text_col: str = "text",
    min_bits: float = 20.0,
) -> DataFrame:
    """Add a ``spans`` column of detected secrets, sorted by start offset.

    Each span has ``kind``, ``start``, ``end``, ``value_start`` and ``bits``. Each of the
    ``PATTERNS`` yields leftmost, non-overlapping matches; those that are too short are dropped. The
    secret value begins at ``value_start``, after any key name. Every other run of 16 or more token
    characters is scored against all ``formats``. It is reported as ``<format>_format`` if the
    log-likelihood ratio of its best format to ordinary text is at least ``min_bits``.

    Offsets are in code points and ends are exclusive. The full text is scanned, and null or empty
    text has no spans. Preserves the row count and requires no shuffle.
    """
    scan = partial(_scan_batch, formats=dict(formats), min_bits=min_bits)
    return with_column_no_inline(
        docs, "spans", apply_arrow_udf(scan, _SPANS_SCHEMA, null_to_empty(text_col))
    )


def extract_labelled_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Return the ``value`` and ``kind`` of every pattern match that looks machine-generated.

    A value qualifies if a digit directly precedes a letter at least twice, which filters out the
    variable names and placeholders that often follow ``token =``.
    """
    matches = apply_arrow_udf(
        _values, "array<struct<kind: string, value: string>>", null_to_empty(text_col)
    )
    value = col("value")
    return docs.select(inline(matches)).filter(
        value.rlike(f"^{_CANDIDATE_PATTERN}$")
        & (regexp_count(value, lit("[0-9][A-Za-z]")) >= 2)
    )


def learn_formats(
    credentials: DataFrame,
    max_examples: int = 500,
    max_length: int = 256,
    min_examples: int = 10,
) -> dict[str, Automaton]:
    """Infer an automaton per ``kind`` from the ``value`` column of labelled credentials.

    Each is fitted to at most ``max_examples`` distinct values of up to ``max_length`` characters,
    sampled by hash. Nulls are ignored, as are kinds with fewer than ``min_examples`` values.
    """
    values = materialize(
        credentials.select("kind", "value")
        .filter(isnotnull("kind") & length("value").between(1, max_length))
        .distinct()
    )
    # Each task downsamples its own values with some headroom, so no task holds an entire kind.
    counts = values.groupBy("kind").count()
    sample_key = hashed_uniform(0, "value")
    sample = lookup(values, counts, ["kind"]).filter(
        sample_key * col("count") < 2 * max_examples
    )
    examples = defaultdict(list)
    for _, kind, value in sorted(sample.select(sample_key, "kind", "value").collect()):
        examples[kind].append(value)
    return {
        kind: infer_automaton(sampled_values[:max_examples])
        for kind, sampled_values in sorted(examples.items())
        if len(sampled_values) >= min_examples
    }


@cache
def public_formats() -> Mapping[str, Automaton]:
    """Return automata for the tokens of well-known services, inferred from synthetic examples."""
    return {
        name: infer_automaton(values)
        for name, values in generate_synthetic_credentials().items()
    }


def learn_corpus_formats(
    docs: DataFrame, text_col: str = "text"
) -> dict[str, Automaton]:
    """Return the public formats plus formats learned from pattern matches in ``docs``."""
    return {
        **public_formats(),
        **learn_formats(extract_labelled_secrets(docs, text_col)),
    }


def _iter_matching_rows(texts: pa.Array, pattern: str) -> Iterator[tuple[int, str]]:
    """Yield each matching row's index and text. Arrow filters faster than Python can read rows."""
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist():
        yield row, texts[row].as_py()


def _iter_pattern_matches(texts: pa.Array) -> Iterator[tuple[int, str, re.Match]]:
    for kind, (pattern, min_length) in PATTERNS.items():
        for row, text in _iter_matching_rows(texts, pattern):
            for match in re.finditer(pattern, text, re.ASCII):
                if len(match[1]) >= min_length:
                    yield row, kind, match


def _values(texts: pa.Array) -> pa.Array:
    matches_by_row = [[] for _ in range(len(texts))]
    for row, kind, match in _iter_pattern_matches(texts):
        matches_by_row[row].append((kind, match[1]))
    return pa.array(
        matches_by_row, pa.list_(pa.struct({"kind": pa.string(), "value": pa.string()}))
    )


def _scan_batch(
    texts: pa.Array, formats: dict[str, Automaton], min_bits: float
) -> pa.Array:
    spans_by_row: list[list[_Span]] = [[] for _ in range(len(texts))]
    for row, kind, match in _iter_pattern_matches(texts):
        spans_by_row[row].append(_Span(kind, *match.span(), match.start(1)))
    for row, text in _iter_matching_rows(texts, _CANDIDATE_PATTERN) if formats else ():
        spans_by_row[row] += list(
            _iter_format_spans(text, spans_by_row[row], formats, min_bits)
        )
    return pa.array(
        [sorted(spans, key=lambda span: span.start) for spans in spans_by_row],
        _SPANS_ARROW_TYPE,
    )


def _iter_format_spans(
    text: str,
    pattern_spans: list[_Span],
    formats: dict[str, Automaton],
    min_bits: float,
) -> Iterator[_Span]:
    covered = bytearray(len(text))
    for span in pattern_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)

    def classify_candidate(start: int, end: int) -> _Span | None:
        value = text[start:end]
        log_likelihood, name = max(
            (fmt.log_likelihood(value), name) for name, fmt in formats.items()
        )
        bits = log_likelihood - background_log_likelihood(value)
        if bits >= min_bits and 0 in covered[start:end]:
            return _Span(f"{name}_format", start, end, start, bits)
        return None

    find_parts = re.compile(_CANDIDATE_PART_PATTERN).finditer
    for match in re.finditer(_CANDIDATE_PATTERN, text):
        if span := classify_candidate(*match.span()):
            yield span
        else:
            parts = (part.span() for part in find_parts(text, *match.span()))
            yield from filter(
                None,
                (classify_candidate(*part) for part in parts if part != match.span()),
            )
