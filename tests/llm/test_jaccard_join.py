"""Tests for the parity-sketch Jaccard join against a brute-force, all-pairs reference."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from linkgauge.llm import jaccard_join, parity
from linkgauge.llm.jaccard_join import (
    drop_near_duplicates,
    find_similar_pairs,
    cluster_near_duplicates,
)
from linkgauge.llm.queries import near_duplicate_classes
from linkgauge.llm.words import WordSpans
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    component_roots,
    reference_words,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in reference_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def reference_similar_pairs(rows, width: int, percent: int) -> list[tuple]:
    shingle_sets = [
        (doc_id, shingles(text, width)) for doc_id, text in rows if doc_id is not None
    ]
    return [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(shingle_sets, 2)
        if (overlap := len(a & b))
        and 100 * overlap >= percent * (len(a) + len(b) - overlap)
    ]


def reference_clusters(rows, width: int, percent: int) -> Counter:
    roots = component_roots(reference_similar_pairs(rows, width, percent))
    return Counter(
        (doc_id, len(shingles(text, width)), roots.get(doc_id, doc_id))
        for doc_id, text in rows
    )


def near_threshold_rows() -> list[tuple]:
    """Generate document pairs near the similarity threshold, with lengths from one word up."""
    texts = []
    for size in [*range(1, 70), *range(70, 900, 23)]:
        words = random_text(size, size).split()
        texts += [
            " ".join(words),
            " ".join(words[: size - size // (5 + size % 4)]).upper(),
        ]
        texts += [
            base_text := random_text(-size - 1000, size),
            replace_words(base_text, size, size // (35 + size % 25)),
        ]
    return list(enumerate(texts))


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80), (1, 50)])
def test_clusters_have_no_false_negatives_or_false_positives(spark, width, percent):
    rows = (
        edge_case_rows()
        + near_threshold_rows()
        + [(9100, replace_words(random_text(9008, 200_000), 1, 3000))]
    )
    rows += [
        (9101, "É"),
        (9102, "é"),
        (9103, "a a a a a a"),
        (9104, "a " * 99),
        (9105, "a"),
    ]
    result = cluster_near_duplicates(documents(spark, rows), width, percent)
    assert to_multiset(result) == reference_clusters(rows, width, percent)


def test_tiling_large_loosely_connected_groups_preserves_clusters(
    spark, cluster_paths, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "SHARD_DOCUMENTS", 6)
    monkeypatch.setattr(jaccard_join, "_SAMPLE_RATE", 0.5)
    base_text = random_text(1, 150)
    rows = [(n, replace_words(base_text, n, 1 + n % 3)) for n in range(120)] + [
        (500, random_text(2, 40))
    ] * 30
    rows += [(1000 + n, replace_words(random_text(3, 150), n, 2)) for n in range(100)]
    expected = reference_clusters(rows, 4, 85)
    assert 10 < len({component for *_, component in expected}) < 200
    assert (
        to_multiset(cluster_near_duplicates(documents(spark, rows), 4, 85)) == expected
    )


def test_finds_all_similar_pairs_between_distinct_texts(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "SHARD_DOCUMENTS", 10)
    distinct = [
        (n, replace_words(random_text(n % 2, 150), n, 1 + n % 3)) for n in range(80)
    ]
    duplicates = [(100 + n, distinct[n % 5][1].upper()) for n in range(20)]
    docs = documents(
        spark, [*distinct, *duplicates, (None, distinct[0][1]), (200, None)]
    )
    pairs, members = find_similar_pairs(docs, 4, 85)
    assert to_multiset(pairs) == Counter(reference_similar_pairs(distinct, 4, 85))
    assert to_multiset(members) == Counter(
        (n, n % 5 if n >= 100 else n) for n, _ in distinct + duplicates
    )


def test_sketch_distances_are_tight_lower_bounds():
    texts = [replace_words(random_text(1, size), size, 12) for size in range(240, 280)]
    shingle_sets = parity.hash_shingles(WordSpans(pa.array(texts)), 4)
    sketch_words, widths = parity.build_dense_sketches(shingle_sets)
    table = parity.SketchTable(
        np.split(sketch_words, np.cumsum(widths)[:-1]), shingle_sets.sizes
    )
    bounds = table.least_differences(39, np.arange(39))
    exact_distances = np.array(
        [len(shingles(texts[39], 4) ^ shingles(text, 4)) for text in texts[:39]]
    )
    assert (
        len(set(widths)) == 2
        and (bounds <= exact_distances).all()
        and (bounds > 0.7 * exact_distances).all()
    )


def test_drop_near_duplicates_keeps_one_document_per_transitive_chain(spark):
    chain = [random_text(1, 300)]
    for step in range(8):
        chain.append(replace_words(chain[-1], step, 5))
    docs = documents(
        spark, [*enumerate(chain[::-1], 10), (None, chain[0]), (1, None), (2, None)]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id") == Counter([(10,), (None,), (1,), (2,)])


def test_sample_matches_reference(spark, sample_dir, sample_rows):
    assert to_multiset(near_duplicate_classes(spark, sample_dir)) == reference_clusters(
        sample_rows, 4, 85
    )


def test_empty_input_returns_no_rows(spark):
    assert not to_multiset(cluster_near_duplicates(documents(spark, [])))
