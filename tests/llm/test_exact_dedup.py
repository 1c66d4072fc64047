"""Tests for exact deduplication against a group-by reference, and for its fuse prefilters."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col

from linkgauge.llm import exact_dedup
from linkgauge.llm.exact_dedup import (
    Snapshot,
    drop_exact_duplicates,
    find_exact_duplicates,
    match_batch,
)
from linkgauge.llm.fuse import FuseFilter
from linkgauge.llm.queries import exact_duplicates
from tests.compare import assert_same_rows, expected_rows
from tests.llm.corpus import to_multiset, digest, documents, edge_case_rows, random_text

ROWS = [
    *edge_case_rows(),
    *((n, random_text(n % 7, 5)) for n in range(-20, 20)),
    *enumerate(["a b", "a \t\nb", "a\rb", " a b", "\n\na b", "A b", "a b", " "], 100),
]


def reference_exact_dedup(rows) -> Counter:
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    expected = Counter()
    for text, ids in ids_by_text.items():
        ids.sort(key=lambda doc_id: (doc_id is None, doc_id))
        expected.update(
            (member_id, ids[0], len(ids), n == 0, digest(text))
            for n, member_id in enumerate(ids)
        )
    return expected


@pytest.mark.parametrize("size", [0, 1, 2, 3, 50, 200_000])
def test_fuse_filter_has_no_false_negatives_and_few_false_positives(size):
    keys = np.random.default_rng(size).integers(-(2**63), 2**63, size + 100_000)
    fuse_filter = FuseFilter.of(np.repeat(keys[:size], 2))
    assert fuse_filter.may_hold(keys[:size]).all()
    assert fuse_filter.may_hold(keys[size:]).mean() < 1.3 / 256
    assert len(fuse_filter.cells) <= 1.2 * size + 100


@pytest.mark.parametrize("batches", [1, 3])
def test_edge_cases_match_reference(spark, batches):
    assert to_multiset(
        find_exact_duplicates(documents(spark, ROWS), batches)
    ) == reference_exact_dedup(ROWS)


def test_hash_collisions_are_resolved_by_byte_comparison(
    spark, cluster_paths, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 2)
    assert to_multiset(
        find_exact_duplicates(documents(spark, ROWS), key_bits=3)
    ) == reference_exact_dedup(ROWS)


def test_saved_snapshot_prefilters_and_matches_later_batches(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(exact_dedup, "KEYS_PER_SHARD", 40)
    existing_docs = documents(
        spark, [(5000 + n, random_text(n, 4)) for n in range(100)]
    )
    Snapshot.write(existing_docs, match_batch(existing_docs), str(tmp_path))
    snapshot = Snapshot.read(existing_docs, str(tmp_path))
    matched = match_batch(
        documents(spark, [(n, random_text(n, 4)) for n in range(90, 1000)]), [snapshot]
    )
    duplicates = matched.filter(col("ref") != col("keeper"))
    pairs = to_multiset(
        duplicates.select("ref.doc_id", col("keeper.doc_id").alias("keep_id"))
    )
    assert pairs == Counter((n, 5000 + n) for n in range(90, 100))
    assert 10 <= snapshot.screen(matched.select("key")).count() < 30


def test_drop_exact_duplicates_keeps_one_row_per_text(spark):
    docs = documents(spark, ROWS)
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert to_multiset(deduplicated, "doc_id") == Counter(
        row[:1] for row in reference_exact_dedup(ROWS) if row[3]
    )
    assert to_multiset(deduplicated, "doc_id", "text") <= Counter(ROWS)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        exact_duplicates(spark, sample_dir),
        expected_rows("exact_duplicates", sample_dir),
    )


def test_empty_input_returns_no_rows(spark):
    assert not to_multiset(find_exact_duplicates(documents(spark, [])))
