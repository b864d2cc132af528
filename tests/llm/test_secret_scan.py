"""Test secret detection by pattern and by learned format. All credentials are synthetic."""

import hashlib
import math
import random
import re
import string

import pytest
from vitalmart.llm import queries, secret_scan
from vitalmart.llm.grammars import infer_automaton

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN = {
    "assign": (ASSIGNMENT_PATTERN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def random_string(seed, length, alphabet=string.ascii_letters + string.digits):
    return "".join(random.Random(seed).choices(alphabet, k=length))


def find_secret_values(docs, formats):
    rows = secret_scan.find_secrets(docs, formats).orderBy("doc_id").collect()
    return [
        [(s.kind, row.text[s.value_start : s.end]) for s in row.spans] for row in rows
    ]


def test_state_merging_preserves_fixed_prefix_and_length():
    automaton = infer_automaton(
        [f"key-{random_string(seed, 12, string.digits)}" for seed in range(200)]
    )
    assert automaton.log_likelihood("key-" + "7" * 12) == pytest.approx(
        -12 * math.log2(10), 0.01
    )
    for invalid_key in ("key-" + "7" * 11, "key-" + "7" * 13, "kez-" + "7" * 12, ""):
        assert automaton.log_likelihood(invalid_key) == -math.inf


def test_infers_loop_for_repeated_field():
    rng = random.Random(0)
    automaton = infer_automaton(
        ["v" + "-ab" * int(1 + rng.expovariate(0.5)) for _ in range(500)]
    )
    assert len(automaton.steps) <= 6
    assert automaton.log_likelihood("v" + "-ab" * 100) > -math.inf
    for transitions in automaton.steps:
        assert sum(
            2**log_prob for _, log_prob in transitions.values()
        ) == pytest.approx(1)


def test_learn_formats_ignores_nulls_duplicates_and_rare_kinds(spark):
    rows = [("a", random_string(seed, 20)) for seed in range(30)] + [("b", "same")] * 30
    rows += [(None, "x"), ("a", None), ("a", ""), ("a", "x" * 10_000)]
    formats = secret_scan.learn_formats(
        spark.createDataFrame(rows, "kind string, value string")
    )
    assert formats == {"a": infer_automaton([value for _, value in rows[:30]])}
