"""The two NumPy steps that run inside tasks: grow trees on a sample, and score a batch of rows.

A forest is a dict of arrays with one entry per node. ``left`` and ``right`` are positions in
those arrays, ``feature`` is a column number, and a leaf has ``feature`` -1.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

import numpy as np

Forest = dict[str, np.ndarray]

LEAF = -1
_EULER_GAMMA = 0.5772156649
_WORD_BITS = 64
# Leaves are taken in blocks, which keeps the look-up tables of any forest to about 8 MB.
_WORDS_PER_BLOCK = 128
# This many rows are scored at once, which keeps the working arrays in the processor's cache.
_ROWS_PER_STEP = 128


def grow(samples: np.ndarray, random: np.random.Generator) -> Forest:
    """Grow a tree on each sample of points, all trees one level at a time."""
    tree_count, size, _ = samples.shape
    max_depth = (size - 1).bit_length()

    # One column per drawn row, kept in the order of the level's nodes.
    points = np.ascontiguousarray(samples.reshape(tree_count * size, -1).T)
    tree_id = np.arange(tree_count)
    node_id = np.ones(tree_count, np.int64)
    count = np.full(tree_count, size)
    levels, nodes_so_far = [], 0
    while len(count):
        nodes, starts = np.arange(len(count)), np.cumsum(count) - count
        lows, highs = (
            end.reduceat(points, starts, axis=1).T for end in (np.minimum, np.maximum)
        )
        varies = (lows < highs) & (len(levels) < max_depth)
        splits = varies.any(axis=1)
        feature = np.argmax(varies + random.random(varies.shape), axis=1)
        low = lows[nodes, feature]
        high = highs[nodes, feature]
        share = random.random(len(nodes))
        cut = np.clip(low * (1 - share) + high * share, low, np.nextafter(high, low))
        first_child = 2 * (np.cumsum(splits) - 1)
        nodes_so_far += len(nodes)
        levels.append(
            {
                "tree_id": tree_id,
                "node_id": node_id,
                "node_depth": np.full(len(nodes), len(levels)),
                "sample_count": count,
                "feature": np.where(splits, feature, LEAF),
                "low_value": low,
                "high_value": high,
                "cut": cut,
                "left": nodes_so_far + first_child,
                "right": nodes_so_far + first_child + 1,
            }
        )

        moving = np.flatnonzero(splits.repeat(count))
        sizes = count[splits]
        values = points.take((feature[splits] * points.shape[1]).repeat(sizes) + moving)
        child = first_child[splits].repeat(sizes) + (values > cut[splits].repeat(sizes))
        by_child = np.argsort(
            child.astype(np.min_scalar_type(2 * len(nodes))), kind="stable"
        )
        points = points.take(moving.take(by_child), axis=1)
        tree_id = np.repeat(tree_id[splits], 2)
        node_id = (2 * node_id[splits, None] + (0, 1)).ravel()
        count = np.bincount(child)
    return {
        name: np.concatenate([level[name] for level in levels]) for name in levels[0]
    }


def average_path_length(rows: np.ndarray) -> np.ndarray:
    """The mean number of random cuts that isolate one of this many rows."""
    many = np.maximum(rows, 3)
    harmonic = np.log(many - 1) + _EULER_GAMMA
    return np.where(rows > 2, 2 * harmonic - 2 * (many - 1) / many, rows == 2)


def scores(forest: Forest, points: np.ndarray) -> np.ndarray:
    """The isolation score of each finite point, in (0, 1]. It never depends on the other points.

    No tree is walked. Every leaf has one bit, a look-up for each feature gives the leaves whose
    range holds the point's value, and just one bit of each tree survives all look-ups. The idea is
    that of Lucchese et al., "QuickScorer" (SIGIR 2015).
    """
    typical = average_path_length(
        forest["sample_count"][forest["node_depth"] == 0]
    ).sum()
    if typical == 0:
        return np.full(len(points), 0.5)

    tree, node, boxes = _get_leaf_bounds(forest, points.shape[1])
    path_length = forest["node_depth"][node] + average_path_length(
        forest["sample_count"][node]
    )
    # Each tree starts a new word, so that at most one bit of a word survives.
    padding = -np.bincount(tree) % _WORD_BITS
    place = np.arange(len(tree)) + (np.cumsum(padding) - padding)[tree]
    block, place = np.divmod(place, _WORDS_PER_BLOCK * _WORD_BITS)

    total = np.zeros(len(points))
    for start, stop in pairwise(np.searchsorted(block, np.arange(block[-1] + 2))):
        _accumulate_path_lengths(
            total, points, place[start:stop], boxes[start:stop], path_length[start:stop]
        )
    return np.exp2(-total / typical)


def _get_leaf_bounds(
    forest: Forest, feature_count: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree, node and box of every leaf. A box has a range (low, high] for each feature."""
    node = np.flatnonzero(forest["node_depth"] == 0)
    tree, boxes = np.arange(len(node)), np.tile(
        [-np.inf, np.inf], (len(node), feature_count, 1)
    )
    for _ in range(forest["node_depth"].max()):
        splits = forest["feature"][node] != LEAF
        parent = node[splits]
        tree, node, boxes = (
            column.repeat(1 + splits, axis=0) for column in (tree, node, boxes)
        )
        left = np.flatnonzero(splits) + np.arange(len(parent))
        feature = forest["feature"][parent]
        node[left], node[left + 1] = forest["left"][parent], forest["right"][parent]
        cut = np.clip(forest["cut"][parent], *boxes[left, feature].T)
        boxes[left, feature, 1] = boxes[left + 1, feature, 0] = cut
    return tree, node, boxes


def _build_leaf_lookup(
    values: np.ndarray, ranges: np.ndarray, word: np.ndarray, bit: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For one feature, a table of the leaves whose range holds a value, and each value's row."""
    ends, ranks = np.unique(ranges.ravel(), return_inverse=True)
    interval = np.searchsorted(ends, values)
    # Only the intervals in which some value lies get a row, so a few points cost little.
    rows_up_to = np.cumsum(np.bincount(interval, minlength=len(ends)) > 0)
    flips = np.zeros((rows_up_to[-1] + 1, word[-1] + 1), np.uint64)
    for rank in ranks.reshape(-1, 2).T:
        np.bitwise_xor.at(flips, (rows_up_to[rank], word), 1 << bit.astype(np.uint64))
    return np.bitwise_xor.accumulate(flips, out=flips), rows_up_to[interval] - 1


def _accumulate_path_lengths(
    total: np.ndarray,
    points: np.ndarray,
    place: np.ndarray,
    boxes: np.ndarray,
    length: np.ndarray,
) -> None:
    """Add to each point's total the path lengths of those of the leaves that hold it, in order."""
    word, bit = np.divmod(place, _WORD_BITS)
    features = zip(points.T, boxes.swapaxes(0, 1))
    tables = [
        _build_leaf_lookup(values, ranges, word, bit) for values, ranges in features
    ]
    # A word without a bit has 64 trailing zeros, and so gets a length of zero.
    lengths = np.zeros((word[-1] + 1, _WORD_BITS + 1))
    lengths[word, bit] = length
    word_offsets = np.arange(0, lengths.size, _WORD_BITS + 1)
    for start in range(0, len(points), _ROWS_PER_STEP):
        rows = slice(start, start + _ROWS_PER_STEP)
        holding = (bits.take(row_of[rows], axis=0) for bits, row_of in tables)
        found = lengths.take(
            word_offsets + np.bitwise_count(reduce(np.bitwise_and, holding) - 1)
        )
        found[:, 0] += total[rows]
        total[rows] = found.cumsum(axis=1)[:, -1]
