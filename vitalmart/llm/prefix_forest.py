"""Approximate nearest neighbor search by cosine similarity, using an LSH forest.

Each tree hashes a vector to a long bit string, one bit per random hyperplane, and stores the hashes
in a sorted array, where vectors with a common prefix are adjacent. A query starts at its longest
matching prefix and then shortens the prefix in all trees at once, until a closer vector is unlikely
to have been missed. The search radius is therefore small in dense regions and large in sparse ones.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, row_number, sequence, size

from vitalmart.functions.columns import hash_bucket

_HASH_BITS = 48
_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestOptions:
    """Index and search settings for the LSH forest.

    ``miss_rate`` bounds the probability of missing a true neighbor, regardless of the data. More
    ``trees`` mean a larger index and fewer comparisons. Each task holds one shard of the vectors
    and one block of the queries, each of at most about ``shard_size`` rows. At least
    ``min_shards`` shards are used, so that small tables are also searched in parallel.
    """

    trees: int = 64
    miss_rate: float = 0.08
    shard_size: int = 32_768
    min_shards: int = 4
    seed: int = 0


def nearest_neighbors(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    options: ForestOptions = ForestOptions(),
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbors of each query.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. The output columns are
    ``query_id``, ``rank``, ``vec_id`` and ``score``. Each vector is indexed in one shard, and every
    query block searches every shard. The score is the exact cosine similarity in double precision,
    with ties broken by the smaller id. A query never matches its own id.

    Rows with a null id are ignored, as are vectors that are null, empty, zero or contain a null or
    non-finite component. Only vectors of equal dimension are compared. Duplicate ids are resolved
    by keeping the smallest vector. The result is empty if there are no queries or candidates.
    """
    num_shards = max(
        options.min_shards, math.ceil(vectors.count() / options.shard_size)
    )
    num_blocks = max(1, math.ceil(queries.count() / options.shard_size))

    def bucket_and_replicate(
        df: DataFrame, bucket_col: str, buckets: int, replica_col: str, replicas: int
    ):
        return (
            _prepare_vectors(df)
            .withColumns(
                {
                    "length": size("embedding"),
                    bucket_col: hash_bucket(["vec_id"], buckets),
                }
            )
            .withColumn(replica_col, explode(sequence(lit(0), lit(replicas - 1))))
            .groupBy("length", "shard", "block")
        )

    candidates = (
        bucket_and_replicate(queries, "block", num_blocks, "shard", num_shards)
        .cogroup(
            bucket_and_replicate(vectors, "shard", num_shards, "block", num_blocks)
        )
        .applyInArrow(
            lambda block, shard: _search_shard(block, shard, k, options),
            "query_id long, vec_id long, score double",
        )
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        candidates.withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


class PrefixForest:
    """LSH index for one shard. Trees share one sorted array; a key's high bits are its tree id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, options: ForestOptions):
        self._ids = ids
        self._vectors = vectors
        self._options = options
        self._norms = np.sqrt((vectors * vectors).sum(axis=1))
        shape = (options.trees, vectors.shape[1], _HASH_BITS)
        self._planes = np.random.default_rng(options.seed).standard_normal(shape)
        keys = self.hash(vectors).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = (order // options.trees).astype(np.int32)

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash key of each vector in each tree."""
        bit_values = 1 << np.arange(_HASH_BITS)
        hashes = [(vectors @ planes > 0) @ bit_values for planes in self._planes]
        return np.column_stack(hashes) | np.arange(len(hashes)) << _HASH_BITS

    def search(
        self, query_id: int, vector: np.ndarray, keys: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` candidate ids and cosine scores for a vector and its hash keys."""
        seen = self._ids == query_id
        norm = np.sqrt((vector * vector).sum())
        top_ids = np.empty(0, np.int64)
        scores = np.empty(0)
        low = high = np.searchsorted(self._keys, keys)
        for depth in range(self._longest_match(keys, low), -1, -1):
            width = 1 << (_HASH_BITS - depth)
            min_keys = keys - keys % width
            new_low, new_high = np.searchsorted(
                self._keys, [min_keys, min_keys + width]
            )
            candidates = self._rows[
                _expand_ranges(np.append(new_low, high), np.append(low, new_high))
            ]
            low, high = new_low, new_high
            unseen = np.unique(candidates[~seen[candidates]])
            if len(unseen):
                seen[unseen] = True
                cosines = (self._vectors[unseen] * vector).sum(axis=1) / (
                    self._norms[unseen] * norm
                )
                ids = np.append(top_ids, self._ids[unseen])
                top_ids, scores = _top_k(ids, np.append(scores, cosines), k)
            if (
                len(top_ids) == k
                and self._miss_chance(scores[-1], depth) <= self._options.miss_rate
            ):
                break
        return top_ids, scores

    def _longest_match(self, keys: np.ndarray, positions: np.ndarray) -> int:
        """Return the longest common prefix length in any tree. Only adjacent keys need checking."""
        adjacent_keys = self._keys[
            np.clip([positions - 1, positions], 0, len(self._keys) - 1)
        ]
        return max(0, _HASH_BITS - int((adjacent_keys ^ keys).min()).bit_length())

    def _miss_chance(self, cosine: float, depth: int) -> float:
        """Return the probability that all trees miss a vector this similar at this prefix depth."""
        collision_prob = 1 - math.acos(min(1.0, max(-1.0, cosine))) / math.pi
        return (1 - collision_prob**depth) ** self._options.trees


def _prepare_vectors(df: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return (
        df.filter(
            f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, options: ForestOptions
) -> pa.Table:
    if not len(queries) or not len(shard):
        return _RESULT_SCHEMA.empty_table()
    forest = PrefixForest(*_to_scaled_arrays(shard), options)
    query_ids, vectors = _to_scaled_arrays(queries)
    search_args = zip(query_ids, vectors, forest.hash(vectors))
    ids, scores = zip(*(forest.search(*query, k) for query in search_args))
    query_id_col = np.repeat(query_ids, list(map(len, ids)))
    return pa.table(
        [query_id_col, np.concatenate(ids), np.concatenate(scores)],
        schema=_RESULT_SCHEMA,
    )


def _to_scaled_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids and vectors as NumPy arrays, scaling each vector by a power of two.

    The scaling preserves cosine similarity and prevents overflow when components are squared.
    """
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    vectors = values.astype(np.float64).reshape(len(table), -1)
    _, exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))
    return table["vec_id"].to_numpy(), np.ldexp(vectors, -exponents)


def _expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all half-open ranges ``[start, end)``."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _top_k(
    ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    if len(scores) > k:
        top_mask = scores >= np.partition(scores, -k)[-k]
        ids, scores = ids[top_mask], scores[top_mask]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
