"""Pack documents into fixed-length training sequences with little padding.

Pieces are hash-partitioned into groups of bounded size, and each group is packed with best-fit
decreasing. Nearly full bins are final. Underfilled bins become the items of the next level in a
tree of progressively fewer groups. Only row ids and lengths are shuffled between levels; the tokens
are shuffled once, when they are joined to their bin assignments.
"""

import bisect
import math
import zlib
from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    struct,
)

from vitalmart.functions.columns import ColumnOrName, hash_bucket, to_column
from vitalmart.llm.batches import apply_arrow_udf
from vitalmart.llm.expressions import temp_column_name
from vitalmart.skew import lookup
from vitalmart.sources.scratch import materialize_with_metric

_PIECES_SCHEMA = "array<struct<ids_crc32: long, ids: array<int>>>"


@dataclass(frozen=True)
class Packer:
    """Packs sequences of at most ``capacity`` tokens.

    A bin is final once its fill ratio reaches ``nearly_full``. Each task packs up to roughly
    ``group_size`` items, and each parent group repacks the underfilled bins of ``fan_in`` groups.
    """

    capacity: int = 4096
    nearly_full: float = 0.99
    group_size: int = 20_000
    fan_in: int = 32

    def __post_init__(self) -> None:
        if self.capacity < 1 or self.group_size < 2 or self.fan_in < 2:
            raise ValueError(
                "capacity must be positive, and group_size and fan_in at least 2"
            )

    def cut(
        self, docs_df: DataFrame, end_id: int, ids: ColumnOrName = "ids"
    ) -> DataFrame:
        """Append ``end_id`` to each document's ``ids`` and split any that exceed the capacity.

        Returns one row per zero-based ``piece`` with its ``start`` offset in the document,
        ``length``, ``ids`` and ``ids_crc32``, a checksum of the ids as little-endian int32. Only a
        document's last piece can be shorter than the capacity. Null ids are treated as empty, so
        every input row yields at least one piece.

        With a tokenizer's ``ids_of`` column, encoding and splitting run in the same Python worker.
        """
        pos_col = temp_column_name()
        piece_col = temp_column_name()
        split_batch = partial(_split_into_pieces, end_id=end_id, capacity=self.capacity)
        pieces = posexplode(
            apply_arrow_udf(split_batch, _PIECES_SCHEMA, to_column(ids))
        ).alias(pos_col, piece_col)
        columns = {
            "piece": col(pos_col),
            "start": col(pos_col).cast("long") * self.capacity,
            "length": F.size(col(piece_col).ids).cast("long"),
            "ids_crc32": col(piece_col).ids_crc32,
            "ids": col(piece_col).ids,
        }
        return docs_df.select("*", pieces).withColumns(columns).drop(pos_col, piece_col)

    def pack(self, pieces_df: DataFrame) -> DataFrame:
        """Bin-pack rows by ``length``, adding a ``sequence_id`` and an ``offset`` in that sequence.

        Pieces in a sequence are contiguous from offset 0. Each row is a separate item regardless
        of its other columns, so duplicates are packed separately. Ties in length are broken by
        input order. Empty input yields empty output. Rows whose length is null or outside
        ``[1, capacity]`` are not packed and get null in both columns.
        """
        id_col = temp_column_name()
        assignment_col = temp_column_name()
        is_packable = col("length").between(1, self.capacity)
        # Materialize the row ids so that they stay stable if a downstream task is retried.
        pieces_df, n_items = materialize_with_metric(
            pieces_df.withColumn(id_col, monotonically_increasing_id()),
            count_if(is_packable),
        )
        items_df = pieces_df.filter(is_packable).selectExpr(
            f"{id_col} AS item", "bigint(length) AS size"
        )
        assignments_df = self._place(items_df, n_items).select(
            col("item").alias(id_col), struct("bin", "offset").alias(assignment_col)
        )
        return (
            pieces_df.join(assignments_df.hint("merge"), id_col, "left")
            .withColumns(
                {
                    "sequence_id": col(assignment_col)["bin"],
                    "offset": col(assignment_col)["offset"],
                }
            )
            .drop(id_col, assignment_col)
        )

    def _place(self, items_df: DataFrame, n_items: int) -> DataFrame:
        """Return each item's final ``bin`` and ``offset``. A bin takes the id of its first item."""
        capacity = self.capacity
        is_underfilled = (col("offset") == 0) & (
            col("fill") < self.nearly_full * capacity
        )
        levels: list[DataFrame] = []
        tree_width = max(1, math.ceil(n_items / self.group_size))
        while True:
            # If few bins fill up, use more groups than the tree width to keep group sizes bounded.
            n_groups = max(tree_width, math.ceil(n_items / self.group_size))
            bucketed_df = items_df.withColumn(
                "group", hash_bucket(["item", lit(len(levels))], n_groups)
            )
            packed_df = bucketed_df.groupBy("group").applyInArrow(
                lambda group: _pack_best_fit_decreasing(group, capacity),
                "item long, bin long, offset long, fill long",
            )
            packed_df, n_items = materialize_with_metric(
                packed_df, count_if(is_underfilled)
            )
            levels.append(packed_df.drop("fill"))
            if tree_width == 1 or n_items < 2:
                break
            items_df = packed_df.filter(is_underfilled).selectExpr(
                "bin AS item", "fill AS size"
            )
            tree_width = math.ceil(tree_width / self.fan_in)

        assignments_df = levels.pop()
        for level_df in reversed(levels):
            parents_df = assignments_df.selectExpr(
                "item AS bin", "bin AS parent", "offset AS shift"
            )
            assignments_df = lookup(level_df, parents_df, ["bin"], "left").selectExpr(
                "item",
                "coalesce(parent, bin) AS bin",
                "offset + coalesce(shift, 0) AS offset",
            )
        return assignments_df


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids`` and the start ``offsets`` of its pieces.

    A sequence never has more pieces than tokens, so group size is bounded by the capacity.
    """
    parts = sort_array(collect_list(struct("offset", "ids"))).alias("parts")
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(parts)
        .selectExpr(
            "sequence_id", "flatten(parts.ids) AS ids", "parts.offset AS offsets"
        )
    )


def _split_into_pieces(
    id_lists: pa.ListArray, end_id: int, capacity: int
) -> pa.ListArray:
    """Split a batch of token id lists into pieces, each a slice of one shared flat array."""
    flat_ids = id_lists.flatten()
    doc_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
    if flat_ids.null_count:
        doc_ends -= np.searchsorted(np.flatnonzero(flat_ids.is_null()), doc_ends)
    ids = np.insert(flat_ids.drop_null().to_numpy(), doc_ends, end_id).astype(
        "<i4", copy=False
    )
    doc_bounds = np.append(0, doc_ends) + np.arange(len(doc_ends) + 1)
    piece_starts = [
        range(start, end, capacity) for start, end in pairwise(doc_bounds.tolist())
    ]
    offsets = [*chain.from_iterable(piece_starts), len(ids)]
    checksums = pa.array(
        (zlib.crc32(ids[start:end]) for start, end in pairwise(offsets)), pa.int64()
    )
    pieces = pa.StructArray.from_arrays(
        [checksums, pa.ListArray.from_arrays(offsets, ids)], ["ids_crc32", "ids"]
    )
    return pa.ListArray.from_arrays([0, *accumulate(map(len, piece_starts))], pieces)


def _pack_best_fit_decreasing(group: pa.Table, capacity: int) -> pa.Table:
    """Assign each item, largest first, to the fullest bin with enough free space."""
    group = group.sort_by([("size", "descending"), ("item", "ascending")])
    free_spaces: list[int] = []
    bins_by_free_space: defaultdict[int, list[int]] = defaultdict(list)
    bin_ids, offsets, fill_by_bin = [], [], {}
    for item_id, size in zip(group["item"].to_pylist(), group["size"].to_pylist()):
        best_fit_index = bisect.bisect_left(free_spaces, size)
        if best_fit_index == len(free_spaces):
            bin_id, free_space = item_id, capacity
        else:
            free_space = free_spaces[best_fit_index]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_fit_index]
        if not bins_by_free_space[free_space - size]:
            bisect.insort(free_spaces, free_space - size)
        bins_by_free_space[free_space - size].append(bin_id)
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        fill_by_bin[bin_id] = offsets[-1] + size
    fills = [fill_by_bin[bin_id] for bin_id in bin_ids]
    return pa.table(
        {"item": group["item"], "bin": bin_ids, "offset": offsets, "fill": fills}
    )
