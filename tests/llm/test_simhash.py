"""Test SimHash fingerprints and clusters against bitwise and all-pairs reference implementations."""

import random
import re

import numpy as np
import pytest
import xxhash
from tests.llm.test_components import components_from_labels, reference_components
from vitalmart.llm import queries, simhash
from vitalmart.llm.components import connected_components


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text)
    )
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    votes = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * votes[bit] > len(hashes))


def brute_force_edges(fingerprints, max_distance):
    return [
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if (a ^ b).bit_count() <= max_distance
    ]


def make_clustered_fingerprints():
    """Generate random walks flipping 1-5 bits per step, from random starts and both grid corners."""
    rng, fingerprints = random.Random(3), set()
    for value in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(60))]:
        for _ in range(10):
            fingerprints.add(value)
            value ^= sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 5)))
    return fingerprints


def make_fingerprint_df(spark, fingerprints):
    signed = np.array(list(fingerprints), np.uint64).view(np.int64).tolist()
    return spark.createDataFrame([(value,) for value in signed], "fingerprint long")


@pytest.mark.parametrize(
    "grid",
    [
        simhash.PopcountGrid(),
        simhash.PopcountGrid(block_size=2),
        simhash.PopcountGrid(max_distance=1),
        simhash.PopcountGrid(max_distance=5, segment_bits=4),
        simhash.PopcountGrid(max_distance=4, segment_bits=32, block_size=100),
    ],
    ids=str,
)
def test_grid_components_match_brute_force(spark, grid):
    fingerprints = make_clustered_fingerprints()
    labels = connected_components(grid.links(make_fingerprint_df(spark, fingerprints)))
    actual = {
        frozenset(node % 2**64 for node in group)
        for group in components_from_labels(labels)
    }
    expected = reference_components(brute_force_edges(fingerprints, grid.max_distance))
    assert actual == {group for group in expected if len(group) > 1}


def test_dense_cluster_yields_far_fewer_edges_than_brute_force(spark):
    fingerprints = set(range(2**11))
    edges = (
        simhash.PopcountGrid().links(make_fingerprint_df(spark, fingerprints)).collect()
    )
    assert reference_components(edges) == {frozenset(fingerprints)}
    assert len(edges) < len(brute_force_edges(fingerprints, 3)) / 2 / 3


@pytest.mark.parametrize("width", [2, 8, 32])
def test_popcount_distance_is_manhattan_and_lower_bounds_hamming(width):
    a, b = np.random.default_rng(0).integers(0, 2**64, (2, 500), np.uint64)
    counts = [
        np.unpackbits(x.view(np.uint8)).reshape(500, -1, width).sum(2, int)
        for x in (a, b)
    ]
    distance = np.bitwise_count(
        simhash.encode_unary_popcounts(a, width)
        ^ simhash.encode_unary_popcounts(b, width)
    )
    assert (distance == np.abs(counts[0] - counts[1]).sum(axis=1)).all()
    assert (distance <= np.bitwise_count(a ^ b)).all()
