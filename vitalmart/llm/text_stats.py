"""Document-level text statistics and the quality signals derived from them.

Everything is computed per row with built-in Spark functions, in O(n log n) time for n words.
"""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    char,
    concat_ws,
    get,
    greatest,
    least,
    length,
    lit,
    log,
    regexp_replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from vitalmart.functions.columns import ColumnOrName
from vitalmart.llm.expressions import let, null_to_empty, total

_WINDOW_WORDS = 8

# Regex character classes to count, keyed by output field name.
_CHAR_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_capitals": r"\p{Lu}",
    "n_digits": "0-9",
    "n_stops": ".,;:",
    "n_exclamations": "!?",
}


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of counts, all zero for null or empty text. Words split on ASCII whitespace.

    - ``n_words``, ``n_distinct_words`` and ``word_chars`` (the number of code points in words).
    - ``n_repeat_words``: words covered by a repeated 8-gram, including its first occurrence.
    - ``n_lines`` (non-blank lines) and ``n_dup_lines`` (those that duplicate an earlier line).
    - ``n_symbols``, ``n_capitals``, ``n_digits``, ``n_stops`` and ``n_exclamations``.
    """
    text = null_to_empty(text)
    tokens = split(regexp_replace(text, r"[\t-\r]", " "), " ")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]"))
    # Strip lowercase letters and spaces first so each character class scans a short string. Java
    # matches enumerated letters with one table lookup, which is faster than a range plus a space.
    counted_chars = regexp_replace(text, f"[{string.ascii_lowercase} ]+", "")
    counted_chars = regexp_replace(
        counted_chars, f"[^{''.join(_CHAR_CLASSES.values())}]+", ""
    )

    def build_parts(tokens: Column) -> Column:
        return struct(
            array_remove(tokens, "").alias("words"),
            (size(tokens) - 1).alias("n_spaces"),
            lines.alias("lines"),
            counted_chars.alias("marks"),
        )

    def build_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "n_distinct_words": size(array_distinct(parts.words)),
            "word_chars": length(text) - parts.n_spaces,
            "n_repeat_words": let(parts.words, _count_repeated_ngram_words),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
        }
        for name, char_class in _CHAR_CLASSES.items():
            counts[name] = length(regexp_replace(parts.marks, f"[^{char_class}]+", ""))
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return let(let(tokens, build_parts), build_counts)


def compute_quality_signals(counts: Column) -> dict[str, Column]:
    """Return model features derived from ``text_counts``, keyed by name. Values are never null."""

    def ratio(numerator: str, denominator: str) -> Column:
        return counts[numerator] / greatest(counts[denominator], lit(1))

    return {
        "symbols_per_word": ratio("n_symbols", "n_words"),
        "capital_share": ratio("n_capitals", "word_chars"),
        "digit_share": ratio("n_digits", "word_chars"),
        "exclamations_per_word": ratio("n_exclamations", "n_words"),
        "stops_per_word": ratio("n_stops", "n_words"),
        "repeated_word_share": ratio("n_repeat_words", "n_words"),
        "repeated_line_share": ratio("n_dup_lines", "n_lines"),
        # The raw type-token ratio decreases with length and would penalize long texts.
        "vocabulary_growth": log(counts["n_distinct_words"] + 2)
        / log(counts["n_words"] + 2),
        "mean_word_length": ratio("word_chars", "n_words"),
        "words_per_line": ratio("n_words", "n_lines"),
        "words": counts["n_words"].cast("double"),
    }


def _count_repeated_ngram_words(words: Column) -> Column:
    """Count words in repeated n-grams, finding candidates by hash and verifying them by text."""

    def build_ngram(start: Column) -> Column:
        ngram = concat_ws(" ", *(get(words, start + i) for i in range(_WINDOW_WORDS)))
        return _ngram_struct(ngram, start)

    def count_repeated_words(keys: Column) -> Column:
        candidate_starts = _duplicate_ngram_starts(transform(keys, _ngram_struct))
        starts = sort_array(
            _duplicate_ngram_starts(transform(candidate_starts, build_ngram))
        )
        has_duplicates = size(array_distinct(keys)) < size(keys)
        return when(has_duplicates, let(starts, _count_covered_words)).otherwise(0)

    return when(
        size(words) > _WINDOW_WORDS, let(_ngram_keys(words), count_repeated_words)
    ).otherwise(0)


def _ngram_keys(words: Column) -> Column:
    """Return a hash per n-gram. Each word is reduced to one byte, so an n-gram is one slice."""
    word_bytes = transform(words, lambda word: char(xxhash64(word).bitwiseAND(0x7F)))
    positions = sequence(lit(1), size(words) - _WINDOW_WORDS + 1)

    def hash_ngrams(sketch: Column) -> Column:
        return transform(
            positions, lambda pos: xxhash64(substring(sketch, pos, _WINDOW_WORDS))
        )

    return let(concat_ws("", word_bytes).cast("binary"), hash_ngrams)


def _ngram_struct(key: Column, start: Column) -> Column:
    return struct(key.alias("key"), start.alias("start"))


def _duplicate_ngram_starts(ngrams: Column) -> Column:
    """Return the start positions of the n-grams whose key occurs more than once."""

    def filter_duplicates(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram.key == get(sorted_ngrams, i - 1).key) | (
                ngram.key == get(sorted_ngrams, i + 1).key
            )

        return F.filter(sorted_ngrams, is_duplicate)

    return let(sort_array(ngrams), filter_duplicates)["start"]


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by the n-grams at the sorted ``starts``, counting overlaps once."""
    width = lit(_WINDOW_WORDS)
    return total(
        transform(starts, lambda start, i: least(get(starts, i + 1) - start, width))
    )
