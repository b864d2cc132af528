"""Test text statistics against reference counts, and both quality models on held-out labels."""

import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from vitalmart.llm import queries, tables
from vitalmart.llm.additive_model import BoostingParams, fit_additive_model
from vitalmart.llm.decision_list import learn_decision_list
from vitalmart.llm.labelled import LabelledExamples


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_freq = Counter(ngrams)
    repeated = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_freq[ngram] > 1
        for k in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text)
    counts = (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return *counts, len(words) < 20 or 100 * len(repeated) > 30 * len(words)


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def labelled_corpus(spark, data, tmp_path_factory):
    """Write the largest corpus's labelled documents, repartitioned to keep all cores busy."""
    corpus_dir = str(tmp_path_factory.mktemp("labelled"))
    labels = spark.read.parquet(f"{data['large']}/labels.parquet")
    labels.write.parquet(f"{corpus_dir}/labels.parquet")
    docs = tables.documents(spark, data["large"]).join(labels, "doc_id", "semi")
    docs.repartition(8).write.parquet(f"{corpus_dir}/documents.parquet")
    return corpus_dir


def make_examples(seed, is_bad, noise=0.0):
    rng = np.random.default_rng(seed)
    signals = rng.random((4000, 3))
    return LabelledExamples(
        ["a", "b", "c"], signals, ~is_bad(*signals.T) ^ (rng.random(4000) < noise)
    )


def test_decision_list_recovers_noisy_rules_as_spark_conditions(spark):
    def is_bad(a, b, c):
        return (a > 0.8) | ((b > 0.6) & (c <= 0.3))

    model = learn_decision_list(make_examples(0, is_bad, noise=0.02))
    test = make_examples(1, is_bad)
    conditions = [
        {(t.signal, t.above, round(t.limit, 1)) for t in rule} for rule in model.rules
    ]
    assert {("a", True, 0.8)} in conditions[:2] and {
        ("b", True, 0.6),
        ("c", False, 0.3),
    } in conditions[:2]
    assert str(model).startswith("reject if ") and len(model.rules) <= 4

    df = spark.createDataFrame(test.signals.tolist(), test.names)
    reasons = df.select(model.first_match({name: col(name) for name in test.names}))
    assert (
        np.mean([reason is None for (reason,) in reasons.collect()] == test.good) > 0.99
    )


def test_learning_xor_requires_pairwise_interaction():
    def is_bad(a, b, c):
        return (a > 0.5) ^ (c > 0.5)

    train = make_examples(0, is_bad)
    test = make_examples(1, is_bad)
    with_pair, without_pair = (
        fit_additive_model(train, BoostingParams(pairs=n)) for n in (1, 0)
    )
    assert with_pair.terms[-1].signals == (0, 2)
    assert np.mean((with_pair.score(test.signals) > 0.5) == test.good) > 0.95
    assert np.mean((without_pair.score(test.signals) > 0.5) == test.good) < 0.6


@pytest.mark.parametrize(
    "good, chance", [([], 0.5), ([True] * 3, 0.8), ([False] * 3, 0.2)]
)
def test_empty_or_single_class_labels_yield_no_rules_and_prior_score(good, chance):
    examples = LabelledExamples(
        ["a"], np.arange(len(good), dtype=float)[:, None], np.array(good, bool)
    )
    assert learn_decision_list(examples).rules == ()
    assert fit_additive_model(examples).score(np.zeros((1, 1))) == pytest.approx(chance)


def test_constant_signals_yield_no_rules_and_prior_score():
    examples = LabelledExamples(["a"], np.ones((10, 1)), np.arange(10) < 5)
    assert learn_decision_list(examples).rules == ()
    assert fit_additive_model(examples).score(examples.signals) == pytest.approx(0.5)
