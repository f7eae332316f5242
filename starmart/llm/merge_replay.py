"""Vectorised byte-pair encoding that replays the merges in rank order.

The words are concatenated into one linked list of tokens. An inverted index tracks the positions
of each token pair, so a merge is applied to all its occurrences in one step, and only the adjacent
pairs are looked up again.
"""

import heapq
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.blocks import (
    to_byte_buffer,
    list_array,
    sizes_to_offsets,
    concat_ranges,
    sum_segments,
)
from starmart.llm.vocabulary import Vocabulary

# Lookups are batched because looking up a pair takes several times as much memory as storing it.
_PAIRS_PER_BATCH = 1 << 17


def encode_words(vocabulary: Vocabulary, words: pa.Array) -> pa.ListArray:
    """Encode each pre-token as token ids. A pre-token in the vocabulary maps directly to its id."""
    return _MergeReplay(vocabulary, words).run()


class _PairIndex:
    """Inverted index of token pair positions, keyed by the rank of the merged token."""

    def __init__(self) -> None:
        self._positions: dict[int, list[np.ndarray]] = {}
        self._ranks: list[int] = []

    def __bool__(self) -> bool:
        return bool(self._ranks)

    def add(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        if not len(ranks):
            return
        order = ranks.argsort(kind="stable")
        ranks, positions = ranks[order], positions[order]
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts, len(ranks)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._ranks, rank)
            self._positions[rank].append(positions[start:stop])

    def pop(self) -> tuple[int, np.ndarray]:
        """Remove and return the lowest rank and its positions, some of which may be stale."""
        rank = heapq.heappop(self._ranks)
        return rank, np.concatenate(self._positions.pop(rank))


class _MergeReplay:
    """BPE merge state. Each token is stored at its first byte; empty positions separate words."""

    def __init__(self, vocabulary: Vocabulary, words: pa.Array):
        data, offsets = to_byte_buffer(words)
        self.vocabulary = vocabulary
        self.token = np.insert(vocabulary.byte_ids[data], offsets, vocabulary.none)
        self.gaps = offsets + np.arange(len(offsets))

        ids = (
            pc.index_in(words.cast(pa.large_binary()), vocabulary.tokens)
            .fill_null(-1)
            .to_numpy()
        )
        in_vocab = np.flatnonzero(ids >= 0)
        self.token[
            concat_ranges(self.gaps[in_vocab] + 1, np.diff(offsets)[in_vocab])
        ] = vocabulary.none
        self.token[self.gaps[in_vocab] + 1] = ids[in_vocab]

        self.next, self.previous = (
            np.arange(shift, len(self.token) + shift) for shift in (1, -1)
        )
        self.pair_rank = np.full_like(self.token, vocabulary.none)
        self.index = _PairIndex()
        has_token = self.token != vocabulary.none
        is_pair = has_token[:-1] & has_token[1:]
        for start in range(0, len(is_pair), _PAIRS_PER_BATCH):
            self._file_pairs(
                start + np.flatnonzero(is_pair[start : start + _PAIRS_PER_BATCH])
            )

    def run(self) -> pa.ListArray:
        while self.index:
            rank, positions = self.index.pop()
            valid_positions = np.sort(positions[self.pair_rank[positions] == rank])
            if len(valid_positions):
                self._merge(rank, self._due(rank, valid_positions))
        has_token = self.token != self.vocabulary.none
        return list_array(
            self.token[has_token], sizes_to_offsets(sum_segments(has_token, self.gaps))
        )

    def _file_pairs(self, positions: np.ndarray) -> None:
        ranks = self.vocabulary.merged(
            self.token[positions], self.token[self.next[positions]]
        )
        self.pair_rank[positions] = ranks
        mergeable = ranks != self.vocabulary.none
        self.index.add(ranks[mergeable], positions[mergeable])

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_pos = self.next[positions]
        self.token[positions] = rank
        self.token[right_pos] = self.pair_rank[right_pos] = self.vocabulary.none
        self.next[positions] = next_pos = self.next[right_pos]
        self.previous[next_pos] = positions
        prev_pos = self.previous[positions]
        self._file_pairs(
            np.concatenate(
                [positions, prev_pos[:1], prev_pos[1:][prev_pos[1:] != positions[:-1]]]
            )
        )

    def _due(self, rank: int, candidates: np.ndarray) -> np.ndarray:
        """Return the positions to merge now, in per-word order: lowest rank, then leftmost."""
        positions = candidates
        overlaps = self.next[positions[:-1]] == positions[1:]
        if overlaps.any():
            indices = np.arange(len(positions))
            run_start = np.maximum.accumulate(indices * np.append(True, ~overlaps))
            positions = positions[(indices - run_start) % 2 == 0]
        if self.vocabulary.first_use[rank] > rank:
            return positions

        # If a merge creates a lower-rank pair, defer the remaining merges in that word.
        next_pos = self.next[self.next[positions]]
        left_tokens = self.token[self.previous[positions]]
        left_tokens[1:][next_pos[:-1] == positions[1:]] = rank
        merged = self.vocabulary.merged
        creates_lower_rank = (
            np.minimum(merged(left_tokens, rank), merged(rank, self.token[next_pos]))
            < rank
        )
        if not creates_lower_rank.any():
            return positions
        self.index.add(self.pair_rank[candidates], candidates)
        word_indices = self.gaps.searchsorted(positions)
        prefix_counts = sizes_to_offsets(creates_lower_rank)[:-1]
        return positions[
            prefix_counts == prefix_counts[word_indices.searchsorted(word_indices)]
        ]
