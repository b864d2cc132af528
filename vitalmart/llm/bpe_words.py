"""Pre-tokenize text into words as specified by a tokenizer file."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from vitalmart.llm.bpe_merges import CODE_POINT_TO_BYTE

# This byte never occurs in UTF-8, so it distinguishes an added token from an identical word.
ADDED_TOKEN_PREFIX = b"\xff"

# Latin letters, digits, dashes and quotes. Unicode normalization leaves them unchanged, and their
# character classes and case mappings are the same in all Unicode versions.
_LATIN_PATTERN = r"^[!-~\x{a1}-\x{24f}\x{2010}-\x{2027}]*$"
_LOWERCASE_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]


class PreTokenizer:
    """Splits text into words as bytes, prefixing added tokens with ``ADDED_TOKEN_PREFIX``.

    The file's own normalizer and pre-tokenizer run on each text so that their Unicode tables apply.
    If they only lowercase and match a regex, all Latin texts take a batched fast path instead.
    """

    def __init__(self, tokenizer: Tokenizer, config: dict):
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        added = sorted((token["content"] for token in config["added_tokens"]), key=len)[
            ::-1
        ]
        self._added = "|".join(map(re.escape, added)) or r"[^\s\S]"
        probed = b"|".join(self._words("a b\t.\n.\v1\f1\r'"))
        self.drops_spaces = probed == b"a|b|.|.|1|1|'" and not re.search(
            r"\s", "".join(added)
        )
        self._pattern = _lower_case_pattern(config) if self.drops_spaces else None

    def split(self, texts: pa.StringArray) -> pa.ListArray:
        """Split each text into words."""
        if self._pattern is None:
            return self._one_by_one(texts)
        has_added_token = pc.match_substring_regex(texts, self._added)
        latin = pc.and_not(
            pc.match_substring_regex(texts, _LATIN_PATTERN), has_added_token
        )
        parts = self._one_by_one(texts.filter(pc.invert(latin))), self._at_once(
            texts.filter(latin)
        )
        return pa.concat_arrays(parts).take(
            pc.rank(latin, tiebreaker="first").to_numpy() - 1
        )

    def _at_once(self, texts: pa.StringArray) -> pa.ListArray:
        joined = " ".join(["", *texts.to_numpy(zero_copy_only=False), ""]).lower()
        matches = pa.array(regex.findall(f" |{self._pattern}", joined), pa.string())
        is_word = pc.not_equal(matches, " ")
        boundaries = np.flatnonzero(~is_word.to_numpy(zero_copy_only=False))
        offsets = boundaries - np.arange(len(boundaries))
        return pa.ListArray.from_arrays(
            offsets, matches.filter(is_word).cast(pa.binary())
        )

    def _one_by_one(self, texts: pa.StringArray) -> pa.ListArray:
        return pa.array(map(self._words, texts.to_pylist()), pa.list_(pa.binary()))

    def _words(self, text: str) -> list[bytes]:
        words = []
        for i, part in enumerate(re.split(f"({self._added})", text)):
            if i % 2:
                words.append(ADDED_TOKEN_PREFIX + part.encode())
                continue
            if self._normalizer is not None:
                part = self._normalizer.normalize_str(part)
            for word, _ in self._splitter.pre_tokenize_str(part):
                words.append(word.translate(CODE_POINT_TO_BYTE).encode("latin-1"))
        return words


def _lower_case_pattern(config: dict) -> str | None:
    """Return the word regex if pre-tokenization only lowercases and matches it, else None."""
    match config["normalizer"], config["pre_tokenizer"].get("pretokenizers"):
        case {"normalizers": normalizers}, [
            {
                "type": "Split",
                "pattern": {"Regex": pattern},
                "behavior": "Removed",
                "invert": True,
            },
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": False},
        ] if (
            normalizers == _LOWERCASE_NORMALIZERS and not regex.compile(pattern).groups
        ):
            return pattern
    return None
