"""Tests for substring deduplication against a reference that indexes every sliding window."""

from __future__ import annotations

from collections import Counter
from random import Random

import pytest

from linkgauge.llm import substring_dedup
from linkgauge.llm.queries import repeated_passages
from linkgauge.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, expected_rows, to_records
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    reference_words,
)

COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def reference_substring_dedup(rows, width: int) -> Counter:
    def iter_windows(doc_id, words):
        starts = range(len(words) - width + 1) if doc_id is not None else ()
        return ((start, " ".join(words[start : start + width])) for start in starts)

    min_doc_ids: dict[str, int] = {}
    for doc_id, text in rows:
        for _, window in iter_windows(doc_id, reference_words(text)):
            min_doc_ids[window] = min(min_doc_ids.get(window, doc_id), doc_id)
    expected = Counter()
    for doc_id, text in rows:
        words = reference_words(text)
        duplicate_starts = (
            start
            for start, window in iter_windows(doc_id, words)
            if min_doc_ids[window] < doc_id
        )
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(width)
        }
        deduplicated_text = " ".join(
            word for pos, word in enumerate(words) if pos not in removed_positions
        )
        expected[doc_id, len(words), len(removed_positions), deduplicated_text] += 1
    return expected


def test_removes_only_duplicate_passages_of_at_least_fifty_words(spark):
    rows = edge_case_rows() + [
        (9100, replace_words(random_text(9008, 200_000), 1, 2000))
    ]
    for size in (49, 50, 51, 300):
        passage = random_text(size, size)
        rows += [
            (size, f"{random_text(1, 3)} {passage} x"),
            (1000 + size, passage.replace(" ", "\n \t")),
        ]
    rows += enumerate(
        ["same " * 500, "same " * 60, "SAME " * 60, (random_text(7, 60) + " ") * 2], 1
    )
    assert to_multiset(
        remove_repeated_passages(documents(spark, rows)), *COLUMNS
    ) == reference_substring_dedup(rows, 50)


@pytest.mark.parametrize(("width", "minimiser"), [(9, 2), (8, 8)])
def test_finds_all_duplicate_windows_in_oversized_buckets(
    spark, cluster_paths, monkeypatch, width, minimiser
):
    monkeypatch.setattr(substring_dedup, "BUCKET_STRETCHES", 4)
    rng = Random(width)
    rows = [
        (n, " ".join(rng.choices(["a", "é"], k=rng.randint(0, 40)))) for n in range(80)
    ]
    result = remove_repeated_passages(documents(spark, rows), width, minimiser)
    assert to_multiset(result, *COLUMNS) == reference_substring_dedup(rows, width)


def test_removed_ranges_are_merged(spark):
    rows = [(1, "a b c x c d e"), (2, "z a b c d e y a b c")]
    result = to_records(
        remove_repeated_passages(documents(spark, rows), 3, 2).orderBy("doc_id")
    )
    merged = [{"start": 1, "end": 6}, {"start": 7, "end": 10}]
    assert [row["removed"] for row in result] == [[], merged]


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_same_rows(
        repeated_passages(spark, sample_dir),
        expected_rows("repeated_passages", sample_dir),
    )


def test_empty_input_returns_no_rows(spark):
    assert not to_records(remove_repeated_passages(documents(spark, [])))
