"""Test token ids and decoded text against the tokenizers library."""

import hashlib
import itertools
import json
import random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import models
from tokenizers.pre_tokenizers import ByteLevel
from vitalmart.llm import queries
from vitalmart.llm.bpe import BpeTokenizer
from vitalmart.llm.bpe_merges import MergeTable


def test_decode_skips_null_and_unknown_ids(spark, tokenizer_dir):
    df = spark.createDataFrame(
        [([0, None, -1, 10**6, 1],), (None,), ([],)], "ids array<int>"
    )
    decoded_df = queries.load_tokenizer(tokenizer_dir).decode(df.coalesce(1))
    assert [row.decoded for row in decoded_df.collect()] == ['! "', "", ""]


def build_vocabulary(merges, suffix=""):
    base_tokens = [
        char + end for end in ("", suffix) for char in sorted(ByteLevel.alphabet())
    ]
    tokens = dict.fromkeys(base_tokens + [left + right for left, right in merges])
    return {token: token_id for token_id, token in enumerate(tokens)}


def random_merges(rng, suffix):
    """Generate merges over a two-letter alphabet, giving many ties and unreachable tokens."""
    tokens = list(dict.fromkeys(["a", "b", "a" + suffix, "b" + suffix]))
    merges = []
    while len(merges) < 25:
        left = rng.choice(tokens)
        right = rng.choice(tokens)
        if "$" not in left and left + right not in tokens and len(left + right) < 7:
            tokens.append(left + right)
            merges.append((left, right))
    return merges


@pytest.mark.parametrize("suffix", ["", "$"])
@pytest.mark.parametrize("seed", range(15))
def test_encode_matches_reference_with_random_merges(seed, suffix):
    rng = random.Random(seed)
    merges = random_merges(rng, suffix)
    vocabulary = build_vocabulary(merges, suffix)
    reference_bpe = models.BPE(vocabulary, merges, end_of_word_suffix=suffix)
    words = [
        "".join(word)
        for n in range(1, 10)
        for word in itertools.product("ab", repeat=n)
    ]
    words += ["".join(rng.choices("ab", k=length)) for length in range(10, 200)]
    expected = [[token.id for token in reference_bpe.tokenize(word)] for word in words]
    encoded = MergeTable(vocabulary, merges, suffix).encode(
        pa.array(words, pa.binary())
    )
    assert encoded.to_pylist() == expected


def test_falls_back_to_exact_merge_only_for_mispredicted_words():
    merges = [("b", "c"), ("a", "b")]
    tokens = list(build_vocabulary(merges))
    table = MergeTable(build_vocabulary(merges), merges, "")
    with patch.object(table, "merge_together", wraps=table.merge_together) as merge_spy:
        encoded = table.encode(pa.array([b"abab", b"abc", b"bca"])).to_pylist()
    assert [" ".join(tokens[i] for i in ids) for ids in encoded] == [
        "ab ab",
        "a bc",
        "bc a",
    ]
    assert [tokens[i] for i in merge_spy.call_args.args[0]] == ["a", "b", "c"]


def test_rejects_unsupported_tokenizer_options(tokenizer_dir, tmp_path):
    with open(f"{tokenizer_dir}/{queries.TOKENIZER_FILE}") as file:
        config = json.load(file)
    config["model"]["dropout"] = 0.1
    (tmp_path / "dropout.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="dropout"):
        BpeTokenizer(tmp_path / "dropout.json")
