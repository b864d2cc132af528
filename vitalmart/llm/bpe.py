"""Encode text to BPE token ids and decode it, matching the output of ``tokenizers``.

``bpe_words`` pre-tokenizes the text and ``bpe_merges`` encodes the words. No shuffle is needed.
"""

import json
import os
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from vitalmart.functions.columns import ColumnOrName, with_column_no_inline
from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.bpe_merges import ID_LISTS, MergeTable
from vitalmart.llm.bpe_words import ADDED_TOKEN_PREFIX, PreTokenizer
from vitalmart.llm.expressions import null_to_empty

# A task clears its cache of encoded text segments once it exceeds this size.
_MEMORY_BYTES = 32 * 2**20

_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


class BpeTokenizer:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file on the driver only.

    The fixed-size vocabulary is serialized with the tasks. The file's truncation, padding and
    post-processor are not applied, so no special tokens are added.
    """

    def __init__(self, path: str | os.PathLike):
        tokenizer = Tokenizer.from_file(os.fspath(path))
        config = json.loads(tokenizer.to_str())
        _check_supported(config)
        self._encoder = _Encoder(tokenizer, config)
        self._decoder = _Decoder(tokenizer)

    def encode(
        self, docs: DataFrame, text_col: str = "text", ids_col: str = "ids"
    ) -> DataFrame:
        """Add ``ids_col`` with the token ids of each text, without truncation.

        Null or empty text yields no tokens. A special token's string is encoded as that token. Rows
        are encoded independently, so duplicates are preserved and empty input gives empty output.
        """
        return with_column_no_inline(docs, ids_col, self.ids_of(text_col))

    def ids_of(self, text: ColumnOrName) -> Column:
        """Return the token id column. An Arrow UDF of this column alone runs in the same worker."""
        return apply_arrow_udf(self._encoder, "array<int>", null_to_empty(text))

    def decode(
        self, docs: DataFrame, ids_col: str = "ids", text_col: str = "decoded"
    ) -> DataFrame:
        """Add ``text_col`` with the decoded text, including special tokens.

        Tokens are joined with spaces if the file has no decoder. Null and unknown ids are skipped,
        and a null array decodes to an empty string.
        """
        return docs.withColumn(
            text_col, apply_arrow_udf(self._decoder, "string", col(ids_col))
        )


def as_bytes(ids: Column) -> Column:
    """Serialize token ids as little-endian 32-bit integers for training jobs to memory-map."""
    return apply_arrow_udf(_as_bytes, "binary", ids)


class _Encoder:
    """A caching encoder that deduplicates text segments, then their words, before encoding."""

    def __init__(self, tokenizer: Tokenizer, config: dict):
        model = config["model"]
        self._table = MergeTable(
            model["vocab"], model["merges"], model["end_of_word_suffix"] or ""
        )
        self._splitter = PreTokenizer(tokenizer, config)
        added = config["added_tokens"]
        self._added = pa.array(
            [ADDED_TOKEN_PREFIX + t["content"].encode() for t in added], pa.binary()
        )
        self._added_ids = pa.array([[token["id"]] for token in added], ID_LISTS)
        self._forget()

    def __call__(self, texts: pa.Array) -> pa.ListArray:
        texts = texts.cast(pa.string())
        if not self._splitter.drops_spaces:
            return self._recall(texts)
        segments = pc.ascii_split_whitespace(texts)
        return _concatenate_lists(self._recall(segments.flatten()), segments.offsets)

    def _forget(self) -> None:
        self._known, self._known_ids = pa.array([], pa.string()), pa.array([], ID_LISTS)

    def _recall(self, segments: pa.Array) -> pa.ListArray:
        if self._known.nbytes + self._known_ids.nbytes > _MEMORY_BYTES:
            self._forget()
        num_cached = len(self._known)
        indexed = pa.concat_arrays([self._known, segments]).dictionary_encode()
        self._known = indexed.dictionary
        new_ids = self._encode(self._known[num_cached:])
        self._known_ids = pa.concat_arrays([self._known_ids, new_ids])
        return self._known_ids.take(indexed.indices[num_cached:])

    def _encode(self, segments: pa.Array) -> pa.ListArray:
        words = self._splitter.split(segments)
        num_added = len(self._added)
        indexed = pa.concat_arrays([self._added, words.flatten()]).dictionary_encode()
        ids = pa.concat_arrays(
            [self._added_ids, self._table.encode(indexed.dictionary[num_added:])]
        )
        return _concatenate_lists(ids.take(indexed.indices[num_added:]), words.offsets)


class _Decoder:
    def __init__(self, tokenizer: Tokenizer):
        id_to_token = {
            token_id: token for token, token_id in tokenizer.get_vocab().items()
        }
        self._tokens = pa.array(
            [id_to_token.get(i) for i in range(max(id_to_token) + 1)]
        )
        self._joiner = tokenizer.decoder

    def __call__(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.values
        in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self._tokens)))
        tokens = self._tokens.take(pc.if_else(in_range, ids, None))
        skipped = (
            pc.indices_nonzero(tokens.is_null()).to_numpy() if tokens.null_count else []
        )
        offsets = id_lists.offsets.to_numpy()
        offsets = offsets - np.searchsorted(skipped, offsets)
        token_lists = pa.ListArray.from_arrays(offsets, tokens.drop_null())
        if self._joiner is None:
            return pc.binary_join(token_lists, " ")
        return pa.array(map(self._joiner.decode, token_lists.to_pylist()), pa.string())


def _concatenate_lists(lists: pa.ListArray, offsets: pa.Array) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive offsets."""
    return pa.ListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _as_bytes(id_lists: pa.ListArray) -> pa.Array:
    data = id_lists.values.to_numpy().astype("<u4")
    buffers = [None, pa.py_buffer(4 * id_lists.offsets.to_numpy()), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(id_lists), buffers)


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = chain(
        (name for name in _UNSUPPORTED_MODEL_OPTIONS if model.get(name)),
        (
            name
            for name in _UNSUPPORTED_TOKEN_OPTIONS
            for t in config["added_tokens"]
            if t[name]
        ),
    )
    if option := next(unsupported, None):
        raise ValueError(f"the tokenizer option {option} is not supported")
