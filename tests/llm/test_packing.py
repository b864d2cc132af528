"""Test that every token is packed exactly once, without gaps and with little unused capacity."""

import math
import random
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from vitalmart.llm import queries
from vitalmart.llm.packing import Packer, assemble_sequences


def validate_sequence_lengths(rows, capacity):
    """Assert that pieces are contiguous and within capacity; return sorted sequence lengths."""
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert all(length <= capacity for length in sequence_lengths.values())
    return sorted(sequence_lengths.values())


def pack_lengths(spark, packer, lengths):
    pieces = spark.createDataFrame([(length,) for length in lengths], "length int")
    return packer.pack(pieces).collect()


def test_cut_splits_at_capacity_and_skips_nulls(spark):
    ids_by_doc = {
        0: [5, 6],
        1: [5, 6, 7],
        2: None,
        3: [None, 5, None, 6, 7, 8, None],
        4: [None],
        5: [],
    }
    docs = spark.createDataFrame(
        ids_by_doc.items(), "doc_id long, ids array<long>"
    ).coalesce(1)
    rows = Packer(capacity=3).cut(docs, end_id=1).collect()
    assert [(row.doc_id, row.piece, row.start, row.ids) for row in rows] == [
        (0, 0, 0, [5, 6, 1]),
        (1, 0, 0, [5, 6, 7]),
        (1, 1, 3, [1]),
        (2, 0, 0, [1]),
        (3, 0, 0, [5, 6, 7]),
        (3, 1, 3, [8, 1]),
        (4, 0, 0, [1]),
        (5, 0, 0, [1]),
    ]
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in rows)


def test_assigns_item_to_best_fit_bin(spark):
    rows = pack_lengths(spark, Packer(capacity=20), [12, 9, 9, 2])
    assert validate_sequence_lengths(rows, 20) == [12, 20]


def test_merges_underfull_bins_across_tree_levels(spark):
    packer = Packer(capacity=100, group_size=4, fan_in=3)
    assert validate_sequence_lengths(pack_lengths(spark, packer, [2] * 50), 100) == [
        100
    ]


def test_deep_tree_bin_count_is_near_lower_bound(spark):
    rng = random.Random(1)
    lengths = [min(4096, 1 + int(rng.lognormvariate(6.3, 1.1))) for _ in range(6000)]
    rows = pack_lengths(spark, Packer(group_size=400, fan_in=4), lengths)
    assert sorted(row.length for row in rows) == sorted(lengths)
    assert len(validate_sequence_lengths(rows, 4096)) <= 1.005 * sum(lengths) / 4096


def test_keeps_unmergeable_bins(spark):
    rows = pack_lengths(
        spark, Packer(capacity=100, group_size=10, fan_in=4), [60] * 100
    )
    assert validate_sequence_lengths(rows, 100) == [60] * 100


def test_invalid_lengths_get_null_offsets(spark):
    rows = pack_lengths(spark, Packer(capacity=10), [None, 0, 11, 10])
    assert {row.length: row.offset for row in rows} == {
        None: None,
        0: None,
        11: None,
        10: 0,
    }


def test_documents_round_trip_through_assembled_sequences(spark):
    ids_by_doc = {
        0: list(range(10, 17)),
        1: None,
        2: list(range(20, 28)),
        3: [30, 31],
        4: [],
    }
    packer = Packer(capacity=8)
    docs = spark.createDataFrame(ids_by_doc.items(), "doc_id long, ids array<int>")
    packed_df = packer.pack(packer.cut(docs, end_id=1))
    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("piece").collect():
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    assert restored == {doc_id: [*(ids or []), 1] for doc_id, ids in ids_by_doc.items()}
    assert packed_df.count() == 6 and len(sequences) == 3


def test_rejects_fan_in_of_one():
    with pytest.raises(ValueError):
        Packer(fan_in=1)
