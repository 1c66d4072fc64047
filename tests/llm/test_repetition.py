"""Tests for the repetition filter rules against a brute-force reference."""

from __future__ import annotations

from collections import Counter
from random import Random

from linkgauge.llm.queries import repetition_verdicts
from linkgauge.llm.repetition import NGRAM_LIMITS, drop_repetitive, evaluate_repetition
from tests.compare import get_query_plan
from tests.llm.corpus import (
    to_multiset,
    documents,
    edge_case_rows,
    random_text,
    reference_words,
)


def reference_repetition_stats(doc_id, text) -> tuple:
    words = reference_words(text)
    num_chars = sum(map(len, words))

    def find_repeated_positions(n: int, include_first: bool) -> set[int]:
        ngram_starts: dict[tuple, list[int]] = {}
        for start in range(len(words) - n + 1):
            ngram_starts.setdefault(tuple(words[start : start + n]), []).append(start)
        duplicate_starts = (
            starts[not include_first :]
            for starts in ngram_starts.values()
            if len(starts) > 1
        )
        return {
            start + offset
            for starts in duplicate_starts
            for start in starts
            for offset in range(n)
        }

    line_counts = Counter(
        line for line in (text or "").split("\n") if reference_words(line)
    )
    dup_line_chars = sum(
        (count - 1) * len("".join(reference_words(line)))
        for line, count in line_counts.items()
    )
    dup_ngram_chars = [
        sum(len(words[pos]) for pos in find_repeated_positions(n, False))
        for n in NGRAM_LIMITS
    ]
    fractions = [
        dup_chars / max(num_chars, 1)
        for dup_chars in (dup_line_chars, *dup_ngram_chars)
    ]
    num_repeated_words = len(find_repeated_positions(3, True))
    base_failed = len(words) < 50 or 100 * num_repeated_words > 50 * len(words)
    passes_filter = not base_failed and all(
        map(float.__le__, fractions, [0.2, *NGRAM_LIMITS.values()])
    )
    num_symbols = sum(char in "#*$%&|<>" for char in text or "")
    counts = (
        len(words),
        num_chars,
        num_symbols,
        line_counts.total() - len(line_counts),
        num_repeated_words,
    )
    return doc_id, *counts, base_failed, passes_filter, *fractions


def test_metrics_match_reference_on_edge_cases_and_repetitive_rows(spark):
    rng = Random(1)
    fragments = ["a ", "é#", "b\n", "\n", " ", "<|> ", "c d e\n", "\r\n"]
    rows = edge_case_rows() + [
        (n, "".join(rng.choices(fragments, k=3 * n))) for n in range(60)
    ]
    assert to_multiset(evaluate_repetition(documents(spark, rows))) == Counter(
        reference_repetition_stats(*row) for row in rows
    )


def test_sample_matches_reference_without_shuffle(spark, sample_dir, sample_rows):
    result = repetition_verdicts(spark, sample_dir)
    assert to_multiset(result) == Counter(
        reference_repetition_stats(*row) for row in sample_rows
    )
    assert "Exchange" not in get_query_plan(result)


def test_thresholds_are_strict_and_filter_preserves_schema(spark):
    passage = random_text(1, 25)
    rows = [
        (1, random_text(2, 49)),
        (2, random_text(2, 50)),
        (3, f"{passage} {random_text(3, 50)} {passage}"),
        (4, f"{passage} {random_text(3, 49)} {passage}"),
        (5, f"{passage} {random_text(3, 400)} {passage}"),
        (None, random_text(4, 60)),
        (6, None),
    ]
    docs = documents(spark, rows)
    failed_ids = to_multiset(evaluate_repetition(docs).filter("base_failed"), "doc_id")
    assert failed_ids == Counter([(1,), (4,), (6,)])
    filtered = drop_repetitive(docs)
    assert filtered.dtypes == docs.dtypes
    assert to_multiset(filtered, "doc_id", "text") == Counter(
        [rows[1], rows[4], rows[5]]
    )


def test_empty_input_returns_no_rows(spark):
    assert not to_multiset(evaluate_repetition(documents(spark, [])))
