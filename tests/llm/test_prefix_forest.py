"""Test the prefix forest for high recall, exact scores and tie-breaking by id."""

import numpy as np
import pytest
from vitalmart.llm import queries
from vitalmart.llm.prefix_forest import ForestOptions, PrefixForest, nearest_neighbors

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def test_search_stops_at_long_prefixes_on_clustered_data(monkeypatch):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(300, 32)), 10, axis=0) + rng.normal(
        0, 0.1, (3000, 32)
    )
    forest = PrefixForest(np.arange(3000), vectors, ForestOptions())
    depths = []
    miss_prob = forest._miss_chance
    monkeypatch.setattr(
        forest, "_miss_chance", lambda c, d: depths.append(d) or miss_prob(c, d)
    )
    for row in range(0, 3000, 100):
        ids, _ = forest.search(row, vectors[row], forest.hash(vectors[[row]])[0], 5)
        assert (ids // 10 == row // 10).all()
    assert min(depths) >= 20
