"""Tests comparing isolation forest scoring by leaf bitmasks with a reference tree traversal."""

from __future__ import annotations

import numpy as np
import pytest

from linkgauge.outliers import trees


def score_by_traversal(forest: trees.Forest, point: np.ndarray) -> float:
    roots = np.flatnonzero(forest["node_depth"] == 0)
    total_path_length = 0.0
    avg_path_lengths = trees.average_path_length(forest["sample_count"])
    for node in roots:
        while (feature := forest["feature"][node]) != trees.LEAF:
            node = forest["right" if point[feature] > forest["cut"][node] else "left"][
                node
            ]
        total_path_length += forest["node_depth"][node] + avg_path_lengths[node]
    return np.exp2(-total_path_length / avg_path_lengths[roots].sum())


def assert_scores_match(forest: trees.Forest, points: np.ndarray) -> None:
    expected = [score_by_traversal(forest, point) for point in points]
    assert trees.scores(forest, points) == pytest.approx(expected, rel=1e-14)


@pytest.mark.parametrize(
    "shape", [(1, 2, 1), (100, 256, 3), (300, 16, 2), (9, 8192, 5)], ids=str
)
def test_scores_match_traversal_including_points_on_split_thresholds(shape):
    rng = np.random.default_rng(1)
    forest = trees.grow(rng.random(shape), rng)
    thresholds = forest["cut"][forest["feature"] != trees.LEAF]
    size = (100, shape[2])
    points = np.vstack([rng.normal(0.5, 0.5, size), rng.choice(thresholds, size)])
    assert_scores_match(forest, points)


def test_scores_match_traversal_with_out_of_range_split_thresholds():
    rng = np.random.default_rng(2)
    forest = trees.grow(rng.random((20, 64, 2)), rng)
    forest["cut"] = rng.choice(
        [-np.inf, 0.2, 0.4, 0.6, 0.8, np.inf], len(forest["cut"])
    )
    assert_scores_match(forest, rng.integers(0, 11, (200, 2)) / 10)


def test_scores_are_independent_of_batching():
    rng = np.random.default_rng(3)
    forest = trees.grow(rng.random((100, 256, 3)), rng)
    points = rng.random((300, 3))
    batch_scores = [
        trees.scores(forest, batch) for batch in np.split(points, [0, 1, 170])
    ]
    assert np.array_equal(np.concatenate(batch_scores), trees.scores(forest, points))
