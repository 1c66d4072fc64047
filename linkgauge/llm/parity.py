"""Parity sketches of shingle sets.

Every shingle flips one bit. Shared shingles cancel out, so the Hamming distance between two
sketches is a lower bound on the size of the sets' symmetric difference. Each set has two sketches:

- A wide, sparse sketch split into blocks. Only one key is stored per block: the XOR of the hashes
  assigned to it. Sets that differ in d shingles differ in at most d keys.
- A dense sketch with four to eight bits per shingle, which closely estimates the true distance.
  Sketches of different widths are compared by XOR-folding the wider one to the smaller width.

Hash collisions can only reduce a distance, so they never cause false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

import numpy as np

from linkgauge.llm.arrays import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from linkgauge.llm.words import WordSpans, splitmix64, rolling_hashes, window_ranks

# Maximum set size of each band. A pair is matched in the band of its smaller set.
_BAND_UPPER_BOUNDS = np.ceil(8 * 1.5 ** np.arange(50)).astype(np.int64)

# Given a node and candidate nodes, returns a boolean mask of the candidates linked to it.
LinkPredicate = Callable[[int, np.ndarray], np.ndarray]


class IntegerSets(NamedTuple):
    """Integer sets stored as a ragged array: concatenated members and the size of each set."""

    members: np.ndarray
    sizes: np.ndarray

    def take(self, rows: np.ndarray) -> IntegerSets:
        sizes = self.sizes[rows]
        return IntegerSets(
            self.members[concat_ranges(lengths_to_offsets(self.sizes)[rows], sizes)],
            sizes,
        )


def hash_shingles(words: WordSpans, width: int) -> IntegerSets:
    """Return each text's distinct shingles as 64-bit hashes that are stable across tasks."""
    return _build_shingles(words, words.hashes(), width, rolling_hashes)


def rank_shingles(words: WordSpans, width: int) -> IntegerSets:
    """Return each text's distinct shingles as small integers, collision-free within these texts."""
    return _build_shingles(words, words.codes() + 1, width, window_ranks)


def _build_shingles(
    words: WordSpans, values: np.ndarray, width: int, encode_windows: Callable
) -> IntegerSets:
    """Build shingle sets, zero-padding so a text shorter than ``width`` words is one shingle."""
    starts = lengths_to_offsets(words.counts + width)
    padded = np.zeros(starts[-1], values.dtype)
    padded[concat_ranges(starts[:-1], words.counts)] = values
    shingles = encode_windows(padded, width)
    n_windows = np.maximum(words.counts - width + 1, words.counts > 0)
    for start, count in zip(starts.tolist(), n_windows.tolist()):
        shingles[start : start + count].sort()
    shingles = shingles[concat_ranges(starts[:-1], n_windows)]
    offsets = lengths_to_offsets(n_windows)
    is_first = np.zeros(len(shingles) + 1, bool)
    is_first[run_offsets(shingles)] = is_first[offsets] = True
    distinct = np.flatnonzero(is_first)
    return IntegerSets(
        shingles[distinct[:-1]], np.diff(np.searchsorted(distinct, offsets))
    )


def max_symmetric_difference(sizes: np.ndarray, percent: int) -> np.ndarray:
    """Return the maximum symmetric difference between a set of each size and any similar set."""
    return sizes * (100 - percent) // percent


def assign_size_bands(sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of set indices and bands, one entry per band a set can match in."""
    highest = np.searchsorted(_BAND_UPPER_BOUNDS, sizes)
    lowest = np.searchsorted(_BAND_UPPER_BOUNDS, -(-sizes * percent // 100))
    return parent_indices(highest - lowest + 1), concat_ranges(
        lowest, highest - lowest + 1
    )


def build_block_keys(
    sets: IntegerSets, bands: np.ndarray, percent: int
) -> tuple[IntegerSets, np.ndarray]:
    """Return each set's block keys for its band, and how many of them prefix filtering can drop.

    There are more blocks than the d + 1 required by the pigeonhole principle. If every set sorts
    its keys in the same global order and drops the surplus from the end, similar sets still share a
    key. Empty blocks carry no information, so they must sort last: their keys are negative, and
    they are omitted up front if the set has enough non-empty blocks.
    """
    max_sizes = _BAND_UPPER_BOUNDS[bands]
    n_blocks = (max_symmetric_difference(max_sizes, percent) + 1) * 6 // 5 + 8
    starts = lengths_to_offsets(n_blocks)
    set_indices = parent_indices(n_blocks)
    scaled = (sets.members >> np.uint64(33)).view(np.int64) * np.repeat(
        n_blocks, sets.sizes
    )
    parity = np.zeros(starts[-1], np.uint64)
    np.bitwise_xor.at(
        parity, np.repeat(starts[:-1], sets.sizes) + (scaled >> 31), sets.members
    )
    keys = (
        splitmix64(parity + splitmix64(concat_ranges(bands << 40, n_blocks)))
        >> np.uint64(1)
    ).view(np.int64)

    non_empty = parity != 0
    min_keys = np.where(
        sets.sizes > 0,
        max_symmetric_difference(np.minimum(sets.sizes, max_sizes), percent) + 1,
        0,
    )
    selected = (
        non_empty
        | (np.bincount(set_indices[non_empty], minlength=len(n_blocks)) < min_keys)[
            set_indices
        ]
    )
    counts = np.bincount(set_indices[selected], minlength=len(n_blocks))
    return (
        IntegerSets(np.where(non_empty, keys, ~keys)[selected], counts),
        counts - min_keys,
    )


def build_dense_sketches(sets: IntegerSets) -> IntegerSets:
    """Build each set's dense sketch, stored in a power-of-two number of 64-bit words."""
    widths = 1 << np.ceil(np.log2(np.maximum(sets.sizes, 16) / 16)).astype(np.int64)
    starts = lengths_to_offsets(widths)
    bit = sets.members.view(np.int64) & np.repeat(64 * widths - 1, sets.sizes)
    sketches = np.zeros(starts[-1], np.int64)
    np.bitwise_xor.at(
        sketches, np.repeat(starts[:-1], sets.sizes) + (bit >> 6), 1 << (bit & 63)
    )
    return IntegerSets(sketches.view(np.uint64), widths)


def compute_set_digests(sets: IntegerSets) -> np.ndarray:
    return np.diff(
        lengths_to_offsets(sets.members.view(np.int64))[lengths_to_offsets(sets.sizes)]
    )


def is_similar(
    size: int, sizes: np.ndarray, differences: np.ndarray, percent: int
) -> np.ndarray:
    """Check the Jaccard threshold from sizes and symmetric differences, in integer arithmetic."""
    return 100 * (size + sizes - differences) >= percent * (size + sizes + differences)


class SketchTable:
    """Computes lower bounds on symmetric difference sizes from dense sketches."""

    def __init__(self, sketches: Sequence[np.ndarray], sizes: np.ndarray) -> None:
        self._sizes = sizes
        self._widths = np.array([len(sketch) for sketch in sketches])
        self._folded = {}
        for width in set(self._widths.tolist()):
            foldable = [s.reshape(-1, width) for s in sketches if len(s) >= width]
            row_indices = np.cumsum(self._widths >= width) - 1
            self._folded[width] = row_indices, np.array(
                [np.bitwise_xor.reduce(s) for s in foldable]
            )

    def least_differences(self, query: int, candidates: np.ndarray) -> np.ndarray:
        bounds = np.abs(self._sizes[candidates] - self._sizes[query])
        common_widths = np.minimum(self._widths[candidates], self._widths[query])
        for width, (row_indices, folded) in self._folded.items():
            if (mask := common_widths == width).any():
                diff_bits = (
                    folded[row_indices[candidates[mask]]] ^ folded[row_indices[query]]
                )
                distances = np.bitwise_count(diff_bits).sum(axis=1, dtype=np.int64)
                bounds[mask] = np.maximum(bounds[mask], distances)
        return bounds


class SetTable:
    """Computes exact symmetric difference sizes between non-empty sets of small integers."""

    def __init__(self, sets: IntegerSets) -> None:
        self._sets = sets
        self._offsets = lengths_to_offsets(sets.sizes)
        self._marked = np.zeros(sets.members.max() + 1, bool)

    def differences(self, query: int, candidates: np.ndarray) -> np.ndarray:
        members, sizes = self._sets
        query_members = members[self._offsets[query] : self._offsets[query + 1]]
        self._marked[query_members] = True
        hits = self._marked[
            members[concat_ranges(self._offsets[candidates], sizes[candidates])]
        ]
        self._marked[query_members] = False
        overlaps = np.add.reduceat(
            hits, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        return sizes[query] + sizes[candidates] - 2 * overlaps


def all_links(nodes: np.ndarray, linked: LinkPredicate) -> list[np.ndarray]:
    """Return an array for each node but the last: the node, then all later nodes linked to it."""
    splits = ((nodes[i], nodes[i + 1 :]) for i in range(len(nodes) - 1))
    return [
        np.append(node, candidates[linked(node, candidates)])
        for node, candidates in splits
    ]


def flood(nodes: np.ndarray, linked: LinkPredicate) -> list[np.ndarray]:
    """Find the connected components with at least two nodes by breadth-first search.

    Each component starts with its earliest node in ``nodes``. A node is only compared with
    unvisited nodes, so a group of duplicates costs one comparison per duplicate.
    """
    components = []
    while len(nodes) > 1:
        component, nodes = [nodes[0]], nodes[1:]
        for node in component:
            if not len(nodes):
                break
            is_neighbour = linked(node, nodes)
            component.extend(nodes[is_neighbour])
            nodes = nodes[~is_neighbour]
        if len(component) > 1:
            components.append(np.array(component))
    return components
