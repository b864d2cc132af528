"""Vectorized byte-pair encoding using speculative tokenization and verification.

A token sequence is the BPE encoding of its bytes if and only if each token's bytes merge into that
token, and each adjacent pair would remain separate if encoded in isolation. A cheap greedy
longest-match tokenization can therefore be validated pair by pair. Only words with an invalid pair
fall back to iterative merging.
"""

import heapq
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

ID_LISTS = pa.list_(pa.int32())

# The vocabulary maps printable bytes to themselves and other bytes to code points from U+0100 up.
_PRINTABLE = [byte for byte in range(ord("!"), 256) if chr(byte).isprintable()]
_UNPRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
CODE_POINT_TO_BYTE = dict(zip(_PRINTABLE, _PRINTABLE)) | dict(
    enumerate(_UNPRINTABLE, 256)
)

# Vectorized merging takes one pass per merge, so longer words are merged individually with a heap.
_SHORT_WORD_THRESHOLD = 64


class MergeTable:
    """A byte-level vocabulary and its ranked merges. ``suffix`` marks tokens that end a word."""

    def __init__(
        self,
        vocabulary: Mapping[str, int],
        merges: Sequence[Sequence[str]],
        suffix: str,
    ):
        self._size = max(vocabulary.values()) + 1
        ids = [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in merges]
        self._left, self._right, merged = np.array(ids, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._made = merged
        self._rank = np.full(self._size, -1)
        self._rank[merged] = ranks
        max_part_rank = np.maximum(self._rank[self._left], self._rank[self._right])
        if (self._rank[merged] != ranks).any() or (max_part_rank >= ranks).any():
            raise ValueError(
                "each token must come from one merge, ranked after those of its parts"
            )
        self._pairs = pd.Index(self._left * self._size + self._right)
        self._pair_ranks = dict(zip(self._pairs.tolist(), ranks.tolist()))

        self._letter_ids = np.zeros((256, 2), np.int64)
        for code, byte in CODE_POINT_TO_BYTE.items():
            self._letter_ids[byte] = (
                vocabulary[chr(code)],
                vocabulary[chr(code) + suffix],
            )
        self._branches, self._token_at = self._build_trie(ids)

    def encode(self, words: pa.BinaryArray) -> pa.ListArray:
        """Encode non-empty words as token ids."""
        lengths = pc.binary_length(words).to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), b"")[
            0
        ].as_py()
        is_word_end = np.zeros(len(joined), bool)
        is_word_end[offsets[1:] - 1] = True
        byte_ids = self._letter_ids[
            np.frombuffer(joined, np.uint8), is_word_end.view(np.uint8)
        ]

        # Until compacted, each token is stored at the position of its first byte; the rest are -1.
        tokens = self._speculate(byte_ids, is_word_end, offsets[:-1])
        starts = np.flatnonzero(tokens >= 0)
        boundaries = np.flatnonzero(~is_word_end[starts - 1])
        is_valid = self.stay_apart(
            tokens[starts[boundaries - 1]], tokens[starts[boundaries]]
        )
        failed = np.zeros(len(words), bool)
        failed[np.searchsorted(offsets, starts[boundaries[~is_valid]]) - 1] = True

        short_mask = np.repeat(failed & (lengths <= _SHORT_WORD_THRESHOLD), lengths)
        tokens[short_mask] = self.merge_together(
            byte_ids[short_mask], is_word_end[short_mask]
        )
        for word_idx in np.flatnonzero(failed & (lengths > _SHORT_WORD_THRESHOLD)):
            span = slice(offsets[word_idx], offsets[word_idx + 1])
            tokens[span] = self._merge_alone(byte_ids[span].tolist())
        starts = np.flatnonzero(tokens >= 0)
        token_ids = tokens[starts].astype(np.int32)
        return pa.ListArray.from_arrays(np.searchsorted(starts, offsets), token_ids)

    def stay_apart(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray | None = None
    ) -> np.ndarray:
        """Check that no merge (ranked below ``rank_limit``, if given) crosses each pair's boundary.

        The merges that built the two tokens are undone in reverse order. The two subtokens at the
        boundary must never have a merge of their own that precedes the one just undone.
        """
        is_valid = np.ones(len(left), bool)
        pending = np.arange(len(left))
        limit = (
            np.full(len(left), len(self._made)) if rank_limit is None else rank_limit
        )
        while len(pending):
            boundary_rank = self._pairs.get_indexer(left * self._size + right)
            would_merge = (boundary_rank >= 0) & (boundary_rank < limit)
            is_valid[pending[would_merge]] = False
            rank = np.maximum(self._rank[left], self._rank[right])
            active = ~would_merge & (rank >= 0)
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank = rank[active]
            # Equal-rank merges apply left to right, so the boundary wins a tie with the right token.
            undo_right = self._rank[right] == rank
            limit = rank + undo_right
            left = np.where(undo_right, left, self._right[rank])
            right = np.where(undo_right, self._left[rank], right)
        return is_valid

    def merge_together(
        self, byte_ids: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        """Run exact BPE. Each pass applies every word's lowest-ranked merge, leftmost on ties."""
        tokens = byte_ids.copy()
        no_merge = len(self._made)

        def get_pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._pairs.get_indexer(
                tokens[left] * self._size + tokens[right]
            ) % (no_merge + 1)

        positions = np.arange(len(byte_ids))
        ranks = np.where(
            is_word_end, no_merge, get_pair_ranks(positions, np.roll(positions, -1))
        )
        sizes = np.diff(np.flatnonzero(is_word_end), prepend=-1)
        while len(sizes):
            starts = np.cumsum(sizes) - sizes
            best = np.minimum.reduceat(ranks << 32 | np.arange(len(ranks)), starts)
            active = best >> 32 < no_merge
            idx = best[active] & 0xFFFFFFFF
            starts = starts[active]
            keep = np.repeat(active, sizes)
            sizes = sizes[active] - 1
            tokens[positions[idx]], tokens[positions[idx + 1]] = (
                self._made[ranks[idx]],
                -1,
            )
            ranks[idx], keep[idx + 1] = no_merge, False
            with_left = idx[idx > starts]
            with_right = idx[idx + 1 < starts + sizes]
            ranks[with_left - 1] = get_pair_ranks(
                positions[with_left - 1], positions[with_left]
            )
            ranks[with_right] = get_pair_ranks(
                positions[with_right], positions[with_right + 2]
            )
            positions, ranks = positions[keep], ranks[keep]
        return tokens

    def _merge_alone(self, byte_ids: list[int]) -> list[int]:
        """Run the equivalent of ``merge_together`` on a single word in O(n log n) time."""
        tokens = list(byte_ids)
        count = len(byte_ids)
        size = self._size
        get_rank = self._pair_ranks.get
        prev_pos = list(range(-1, count))
        next_pos = list(range(1, count + 1))

        def get_rank_at(pos: int) -> int | None:
            if pos < 0 or tokens[pos] < 0 or next_pos[pos] == count:
                return None
            return get_rank(tokens[pos] * size + tokens[next_pos[pos]])

        heap = [
            (rank, i) for i in range(count - 1) if (rank := get_rank_at(i)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if get_rank_at(pos) != rank:
                continue
            right_pos = next_pos[pos]
            tokens[pos], tokens[right_pos] = int(self._made[rank]), -1
            next_pos[pos] = next_pos[right_pos]
            prev_pos[next_pos[pos]] = pos
            for changed_pos in (prev_pos[pos], pos):
                if (rank := get_rank_at(changed_pos)) is not None:
                    heapq.heappush(heap, (rank, changed_pos))
        return tokens

    def _build_trie(
        self, merges: list[tuple[int, int, int]]
    ) -> tuple[pd.Index, np.ndarray]:
        """Build a trie of the tokens that are reachable by merging their own bytes.

        A single byte's node is its token id, and edge i leads to node ``size + i``.
        """
        valid_merges = self.stay_apart(self._left, self._right, np.arange(len(merges)))
        token_bytes = {
            byte_id: (byte_id,) for byte_id in self._letter_ids.ravel().tolist()
        }
        nodes = {byte_id: byte_id for byte_id in token_bytes}
        edges: dict[int, int] = {}
        for (left, right, merged), is_valid in zip(merges, valid_merges):
            if is_valid and left in token_bytes and right in token_bytes:
                node = nodes[left]
                for byte_id in token_bytes[right]:
                    edge = node * self._size + byte_id
                    node = edges.setdefault(edge, self._size + len(edges))
                token_bytes[merged], nodes[merged] = (
                    token_bytes[left] + token_bytes[right],
                    node,
                )
        node_to_token = np.full(self._size + len(edges), -1, np.int32)
        node_to_token[list(nodes.values())] = list(nodes)
        return pd.Index(list(edges), np.int64), node_to_token

    def _speculate(
        self, byte_ids: np.ndarray, is_word_end: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Tokenize all words by greedy longest match, storing each token at its first byte."""
        longest = byte_ids.copy()
        match_end = np.arange(len(byte_ids))
        start = pos = np.flatnonzero(~is_word_end)
        node = byte_ids[start]
        while len(start):
            edge = self._branches.get_indexer(node * self._size + byte_ids[pos + 1])
            has_edge = edge >= 0
            start = start[has_edge]
            pos = pos[has_edge] + 1
            node = self._size + edge[has_edge]
            token = self._token_at[node]
            is_token = token >= 0
            longest[start[is_token]], match_end[start[is_token]] = (
                token[is_token],
                pos[is_token],
            )
            active = ~is_word_end[pos]
            start = start[active]
            pos = pos[active]
            node = node[active]

        is_token_start = np.zeros(len(byte_ids), bool)
        start = word_starts
        while len(start):
            is_token_start[start] = True
            end = match_end[start]
            start = end[~is_word_end[end]] + 1
        return np.where(is_token_start, longest, -1)
