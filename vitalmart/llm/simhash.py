"""Near-duplicate detection with SimHash, using a grid index over segment popcounts.

A fingerprint is split into segments, whose popcounts form the coordinates of a point. Flipping a
bit moves the point one step along one axis, so the Manhattan distance between two points is a lower
bound on the Hamming distance between their fingerprints. A range join on the points therefore finds
every near-duplicate pair.

In this many dimensions, the search radius covers thousands of cells. The axes are therefore split
across enough grids that any two points within range are at most one step apart in one of them.
There, a point only needs comparing with those in its own cell and the next cell up along each axis.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, isnull

from vitalmart.functions.columns import ColumnOrName, hash_bucket
from vitalmart.functions.kernels import label_components
from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.components import connected_components
from vitalmart.llm.expressions import null_to_empty, temp_column_name
from vitalmart.skew import lookup, materialize_sized
from vitalmart.sources.scratch import materialize

_BITS = 64
_HASH_SEED = 42


@dataclass(frozen=True)
class PopcountGrid:
    """Grid-based range join on fingerprints. Only ``max_distance`` (in bits) affects the result.

    Narrower segments produce more, sparser cells. To limit skew, a cell with more than
    ``block_size`` points is split into blocks, and each pair of blocks is compared in its own tile.
    """

    max_distance: int = 3
    segment_bits: int = 2
    block_size: int = 512

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16, 32) or self.max_distance < 0:
            raise ValueError(
                "segments have 2, 4, 8, 16 or 32 bits, and no distance is negative"
            )

    def links(self, points: DataFrame) -> DataFrame:
        """Return edges (``source``, ``target``) connecting distinct, near-duplicate fingerprints.

        Each tile emits a spanning forest instead of all matching pairs, preserving connectivity.
        """
        members = self._cell_members(points)
        skewed_cells = (
            members.groupBy("cell")
            .agg(ceil(F.count("*") / self.block_size).alias("blocks"))
            .filter("blocks > 1")
        )
        tiles = (
            lookup(members, skewed_cells, ["cell"], "left")
            .fillna({"blocks": 1})
            .withColumn("own", hash_bucket(["fingerprint"], col("blocks")))
            .withColumn("other", expr("explode(sequence(0, blocks - 1))"))
            .selectExpr(
                "xxhash64(cell, least(own, other), greatest(own, other)) AS tile",
                "at_home",
                "fingerprint",
            )
        )
        join = partial(
            _join_tiles, max_distance=self.max_distance, segment_bits=self.segment_bits
        )
        return (
            tiles.repartition("tile")
            .sortWithinPartitions("tile", desc("at_home"))
            .mapInArrow(join, "source long, target long")
        )

    def _cell_members(self, points: DataFrame) -> DataFrame:
        """Assign each point to its own cell (``at_home``) and the next cells up, in every grid."""
        width = self.segment_bits
        num_grids = self.max_distance // 2 + 1
        popcounts = {
            f"axis{shift}": f"bit_count(shiftrightunsigned(fingerprint, {shift}) & {2**width - 1})"
            for shift in range(0, _BITS, width)
        }
        home_cells, neighbor_cells = {}, []
        for grid in range(num_grids):
            axes = list(popcounts)[grid::num_grids]
            strides = {
                axis: num_grids * (width + 1) ** i for i, axis in enumerate(axes)
            }
            terms = [f"{axis} * {stride}L" for axis, stride in strides.items()]
            home_cells[f"home{grid}"] = " + ".join([f"{grid}L", *terms])
            neighbor_cells += [
                f"if({axis} < {width}, home{grid} + {stride}, NULL)"
                for axis, stride in strides.items()
            ]
        cells = ", ".join([*home_cells, *neighbor_cells])
        return (
            points.withColumns({name: expr(count) for name, count in popcounts.items()})
            .withColumns({name: expr(cell) for name, cell in home_cells.items()})
            .selectExpr("fingerprint", f"posexplode(array({cells})) AS (place, cell)")
            .filter("cell IS NOT NULL")
            .selectExpr("cell", f"place < {num_grids} AS at_home", "fingerprint")
        )


def fingerprint(text_col: ColumnOrName, shingle_words: int = 3) -> Column:
    """Return the 64-bit SimHash of the text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A-Z is lowercased. Repeated shingles count each time. Text with too
    few words forms a single shingle, and text that is null or has no words hashes to zero.
    """
    hash_batch = partial(_compute_fingerprints, shingle_words=shingle_words)
    return apply_arrow_udf(hash_batch, "long", null_to_empty(text_col).cast("binary"))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the connected component, or null if all its ids are null.
    Identical fingerprints are deduplicated before the join, however many there are. Null and empty
    texts have fingerprint zero and are matched like any other. Duplicate rows are preserved, and
    empty input gives an empty result. Only the ``doc_id`` and ``text`` columns are read.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    points = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        )
    )
    # Materialize the edges so no task needs a second Python worker, which would outlive the task.
    roots = connected_components(materialize(grid.links(points.select("fingerprint"))))
    duplicates = materialize(
        points.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        )
        .filter("copies > 1 OR root IS NOT NULL")
        .selectExpr("fingerprint", "first_id", "coalesce(root, fingerprint) AS root")
    )
    min_ids = duplicates.groupBy("root").agg(F.min("first_id").alias("smallest_id"))
    labels = lookup(duplicates, min_ids, ["root"]).select("fingerprint", "smallest_id")
    return lookup(fingerprints, labels, ["fingerprint"], "left").selectExpr(
        "doc_id", "fingerprint", "coalesce(smallest_id, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, grid: PopcountGrid = PopcountGrid()
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate group, with all its columns.

    Rows that share an id are handled together: unless all of them are near duplicates of a smaller
    id, one row is kept per distinct text. Rows with a null id are never dropped for another id.
    """
    keep_col = temp_column_name()
    duplicate_ids = materialize_sized(
        near_duplicate_groups(docs, shingle_words, grid)
        .groupBy("doc_id")
        .agg(
            expr("bool_or(doc_id IS NULL OR doc_id = component_id)").alias(keep_col),
            F.count("*").alias("copies"),
        )
        .filter(~col(keep_col) | (col("copies") > 1))
        .drop("copies")
    )
    flagged = lookup(docs, duplicate_ids, ["doc_id"], "left", null_safe=True)
    deduped = flagged.filter(isnull(keep_col))
    if not duplicate_ids.rows.filter(col(keep_col)).isEmpty():
        deduped = deduped.union(
            flagged.filter(col(keep_col)).dropDuplicates(["doc_id", "text"])
        )
    return deduped.drop(keep_col)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    bits = np.zeros((len(texts), _BITS), bool)
    for row, text in enumerate(texts.to_pylist()):
        words = text.lower().split()
        shingles = map(
            b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64
        )
        votes = (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint32)
        )
        bits[row] = votes > len(hashes) // 2
    return pa.array(np.packbits(bits).view(np.int64))


def _join_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int, segment_bits: int
) -> Iterator[pa.RecordBatch]:
    """Process batches sorted by tile, buffering the last tile as it may span a batch boundary."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        tiles = rows["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield _spanning_forest(rows[:last_tile_start], max_distance, segment_bits)
        pending = rows[last_tile_start:]
    if pending is not None:
        yield _spanning_forest(pending, max_distance, segment_bits)


def _spanning_forest(
    batch: pa.RecordBatch, max_distance: int, segment_bits: int
) -> pa.RecordBatch:
    """Return a spanning forest of the near-duplicate pairs in each tile.

    Each ``at_home`` point is compared with the later rows of its tile, one row offset at a time.
    """
    tiles, at_home, fingerprints = (
        column.to_numpy(zero_copy_only=False) for column in batch.columns
    )
    tile_ends = np.searchsorted(tiles, tiles, side="right")
    points = encode_unary_popcounts(fingerprints, segment_bits)
    active, offset = np.flatnonzero(at_home), 1
    edges = [np.empty((2, 0), np.int32)]
    while len(active := active[active + offset < tile_ends[active]]):
        candidates = active[
            np.bitwise_count(points[active] ^ points[active + offset]) <= max_distance
        ]
        diff_bits = (fingerprints[candidates] ^ fingerprints[candidates + offset]).view(
            np.uint64
        )
        matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
        edges.append(np.array([matches, matches + offset], np.int32))
        offset += 1
    roots = fingerprints[
        label_components(len(fingerprints), *np.concatenate(edges, axis=1))
    ]
    is_non_root = roots != fingerprints
    return pa.record_batch(
        {"source": roots[is_non_root], "target": fingerprints[is_non_root]}
    )


def encode_unary_popcounts(fingerprints: np.ndarray, segment_bits: int) -> np.ndarray:
    """Encode segment popcounts in unary, so Hamming distance gives their Manhattan distance."""
    fingerprints = fingerprints.view(np.uint64)
    one = np.uint64(1)
    points = np.zeros_like(fingerprints)
    for shift in range(0, _BITS, segment_bits):
        count = np.bitwise_count((fingerprints >> shift) & (2**segment_bits - 1))
        points |= ((one << count) - one) << shift
    return points
