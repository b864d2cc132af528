"""Detect license notices in text, including rewrapped, truncated or edited copies.

Each text is scanned once with a suffix automaton built from all templates. Long matches against a
template are chained when they appear in the same order in both the text and the template. A chain
that covers enough of the template is reported as a license match.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.expressions import null_to_empty, with_struct_fields
from vitalmart.llm.license_texts import TEMPLATES, Template
from vitalmart.llm.suffix_automaton import Match, SuffixAutomaton

_RESULT_SCHEMA = """struct<n_words: long, licenses: array<struct<
    label: string, template: int, start: long, end: long, coverage: double,
    covered: array<struct<start: int, end: int>>>>>"""

# Lowercases ASCII letters and maps non-alphanumeric ASCII characters to spaces.
_WORD_TRANSLATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()


@dataclass(frozen=True)
class ChainingParams:
    """Thresholds for chaining exact matches into a license match.

    Matches of at least ``min_match`` words are chained across gaps of up to ``max_gap`` words.
    ``min_coverage`` is the minimum fraction of its template that a chain must cover.
    """

    min_match: int = 4
    max_gap: int = 25
    min_coverage: float = 0.5


def find_licenses(
    docs_df: DataFrame,
    text_col: str = "text",
    templates: Sequence[Template] = TEMPLATES,
    chaining: ChainingParams = ChainingParams(),
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` array of matches in each full text, ordered by position.

    Words are runs of ASCII letters, digits and non-ASCII characters; matching ignores ASCII case.
    Each match has a ``label``, a ``template`` index, zero-based ``start`` and exclusive ``end``
    word offsets, the ``covered`` template spans, and the fraction covered as ``coverage``.
    Every occurrence of a phrase is reported. When similar notices match at the same location, only
    the best is kept, with ties broken by template order.

    Null or empty text yields no words and no matches. Preserves the row count and does not
    shuffle.
    """
    scanner = _LicenseScanner(templates, chaining)
    arrow_type = to_arrow_type(DataType.fromDDL(_RESULT_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array([scanner.scan(text) for text in texts.to_pylist()], arrow_type)

    return with_struct_fields(
        docs_df,
        apply_arrow_udf(
            scan_batch, _RESULT_SCHEMA, null_to_empty(text_col).cast("binary")
        ),
    )


class _LicenseMatch(NamedTuple):
    label: str
    template: int
    start: int
    end: int
    coverage: float
    covered: list[tuple[int, int]]


class _MatchChain(NamedTuple):
    """Chained matches spanning ``[start, end)`` of the text and covering ``words`` template words."""

    words: int
    start: int
    end: int
    covered: list[tuple[int, int]]


class _LicenseScanner:
    def __init__(self, templates: Sequence[Template], chaining: ChainingParams):
        tokenized_templates = [_words(template.text.encode()) for template in templates]
        if not all(tokenized_templates):
            raise ValueError("a template has no words")
        self._templates = templates
        self._chaining = chaining
        self._sizes = [len(words) for words in tokenized_templates]
        self._automaton = SuffixAutomaton(tokenized_templates)
        self._shortest = min([chaining.min_match, *self._sizes])

    def scan(self, text: bytes) -> tuple[int, list[_LicenseMatch]]:
        words = _words(text)
        phrases = []
        matches_by_template = defaultdict(list)
        for match in self._automaton.maximal_matches(words, self._shortest):
            template_size = self._sizes[match.template]
            if self._templates[match.template].phrase:
                if match.length == template_size:
                    phrases.append(
                        self._finding(match.template, _chain_from_match(match))
                    )
            elif match.length >= min(self._chaining.min_match, template_size):
                matches_by_template[match.template].append(match)
        notices = [
            self._finding(template_id, chain)
            for template_id, matches in matches_by_template.items()
            for chain in self._chains(matches)
            if chain.words >= self._chaining.min_coverage * self._sizes[template_id]
        ]
        licenses = phrases + self._best_at_each_place(notices, len(words))
        return len(words), sorted(licenses, key=lambda m: (m.start, m.template))

    def _finding(self, template_id: int, chain: _MatchChain) -> _LicenseMatch:
        label = self._templates[template_id].label
        coverage = chain.words / self._sizes[template_id]
        return _LicenseMatch(
            label, template_id, chain.start, chain.end, coverage, chain.covered
        )

    def _chains(self, matches: list[Match]) -> list[_MatchChain]:
        """Return the highest-coverage chain ending at each match against a single template."""
        max_gap = self._chaining.max_gap
        chains: list[_MatchChain] = []
        active_chains: list[_MatchChain] = []
        for match in matches:
            active_chains = [
                chain for chain in active_chains if match.start - chain.end <= max_gap
            ]
            best = _chain_from_match(match)
            end = best.end
            template_end = match.template_start + match.length
            for chain in active_chains:
                covered_end = chain.covered[-1][1]
                added_words = min(
                    match.length, end - chain.end, template_end - covered_end
                )
                can_extend = (
                    added_words > 0 and match.template_start - covered_end <= max_gap
                )
                if can_extend and chain.words + added_words > best.words:
                    covered = [
                        *chain.covered,
                        (template_end - added_words, template_end),
                    ]
                    best = _MatchChain(
                        chain.words + added_words, chain.start, end, covered
                    )
            chains.append(best)
            active_chains.append(best)
        return chains

    def _best_at_each_place(
        self, notices: list[_LicenseMatch], word_count: int
    ) -> list[_LicenseMatch]:
        """Greedily deduplicate overlapping notices, ranked by covered minus missing words."""

        def sort_key(notice: _LicenseMatch) -> tuple[int, int]:
            return (
                round((1 - 2 * notice.coverage) * self._sizes[notice.template]),
                notice.template,
            )

        occupied, selected = bytearray(word_count), []
        for notice in sorted(notices, key=sort_key):
            length = notice.end - notice.start
            if 2 * occupied.count(1, notice.start, notice.end) < length:
                occupied[notice.start : notice.end] = b"\1" * length
                selected.append(notice)
        return selected


def _words(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _chain_from_match(match: Match) -> _MatchChain:
    covered = [(match.template_start, match.template_start + match.length)]
    return _MatchChain(match.length, match.start, match.start + match.length, covered)
