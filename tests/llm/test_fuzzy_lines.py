"""Tests for fuzzy line deduplication against a brute-force, all-pairs reference."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from random import Random

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import col, split, transform, xxhash64

from linkgauge.llm import edit_similarity, fuzzy_lines
from linkgauge.llm.edit_similarity import (
    is_edit_similar,
    edit_distance_lower_bound,
    encode_words_as_chars,
    build_word_bitmaps,
)
from linkgauge.llm.fuzzy_lines import (
    fingerprint_lines,
    build_blocking_keys,
    remove_repeated_lines,
)
from linkgauge.llm.queries import deduplicated_lines
from linkgauge.session import with_settings
from linkgauge.sources.scratch import cached_for_now
from tests.compare import get_query_plan, to_records
from tests.llm.corpus import (
    to_multiset,
    documents,
    replace_words,
    edge_case_rows,
    random_text,
    component_roots,
)


def normalise_line(line: str) -> str:
    def is_separator(char: str) -> bool:
        return not char.isalnum() if char <= "\xff" else "\u2000" <= char <= "\u303f"

    return " ".join(
        "".join(" " if is_separator(char) else char for char in line).lower().split()
    )


def apply_word_edits(line: str, seed: int, num_edits: int) -> str:
    """Apply `num_edits` random word substitutions, insertions or deletions to the line."""
    words, rng = line.split(), Random(seed)
    for _ in range(num_edits):
        pos, (num_deleted, num_inserted) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + num_deleted] = random_text(
            rng.getrandbits(40), num_inserted
        ).split()
    return " ".join(words)


def is_similar(left: str, right: str, percent: int) -> bool:
    left_words = left.split()
    right_words = np.array(right.split())
    row = offsets = np.arange(len(right_words) + 1)
    for word in left_words:
        costs = np.minimum(row[1:] + 1, row[:-1] + (right_words != word))
        row = np.minimum.accumulate(np.append(row[0] + 1, costs) - offsets) + offsets
    return 100 * row[-1] <= (100 - percent) * max(len(left_words), len(right_words))


def similar_pairs(lines: list[str], percent: int) -> Iterator[tuple[str, str]]:
    """Yield all similar pairs, skipping edit distance for pairs that share too few words."""
    sizes = np.array([len(line.split()) for line in lines])
    postings = defaultdict(list)
    for n, line in enumerate(lines):
        overlap = np.zeros(n, int)
        for word, count in Counter(line.split()).items():
            for occurrence in range(count):
                overlap[postings[word, occurrence]] += 1
                postings[word, occurrence].append(n)
        for candidate in np.flatnonzero(
            100 * overlap >= percent * np.maximum(sizes[:n], sizes[n])
        ):
            if is_similar(line, lines[candidate], percent):
                yield line, lines[candidate]


def reference_line_dedup(rows, percent: int = 80) -> Counter:
    lines = {
        normalise_line(line) for _, text in rows for line in (text or "").split("\n")
    } - {""}
    roots = component_roots(similar_pairs(sorted(lines), percent))

    seen, deduplicated = set(), {}
    for doc_id, text in sorted(set(rows), key=lambda row: (row[0] is None, row[0])):
        retained_lines = []
        for line in (text or "").split("\n"):
            cluster = roots.get(normalise_line(line), normalise_line(line))
            if not cluster or cluster not in seen:
                retained_lines.append(line)
            seen.add(cluster)
        deduplicated[doc_id, text] = "\n".join(retained_lines)
    return Counter((doc_id, deduplicated[doc_id, text]) for doc_id, text in rows)


def test_edit_similarity_is_exact_with_chunked_fast_path(spark, monkeypatch):
    monkeypatch.setattr(edit_similarity, "_CHUNK_WORDS", 10)
    rng, pairs = Random(1), []
    for size in range(1, 120):
        words = rng.choices(
            ["a", "bb", "éé", *random_text(size, size // 3).split()], k=size
        )
        edited = list(words)
        for _ in range(size % 7):
            pos = rng.randrange(size)
            edited[pos : pos + rng.randint(0, 3)] = random_text(
                pos, rng.randint(0, 3)
            ).split()
        pairs.append((" ".join(words), " ".join(edited) or "x"))
    encoded_columns = (
        encode_words_as_chars(transform(split(column, " "), lambda w: xxhash64(w)))
        for column in "ab"
    )
    result = spark.createDataFrame(pairs, ["a", "b"]).withColumn(
        "ok", is_edit_similar(*encoded_columns, 85)
    )
    assert to_multiset(result) == Counter(
        (*pair, is_similar(*pair, 85)) for pair in pairs
    )


def test_edge_cases_match_reference(spark):
    footer = random_text(1, 30)
    rows = edge_case_rows() + [
        (1, f"Home | About\n\n---\n{footer}\nhome, ABOUT!"),
        (2, f"{replace_words(footer, 1, 1)}\n\n---\n{random_text(2, 30)}\r\n"),
        (3, " ".join(reversed(footer.split()))),
        (4, "home about"),
    ]
    result = remove_repeated_lines(documents(spark, rows))
    assert to_multiset(result, "doc_id", "text") == reference_line_dedup(rows)
    removed = {row["doc_id"]: row["removed"] for row in to_records(result)}
    assert [removed[n] for n in (1, 2, 3, 4)] == [[4], [0], [], [0]]


def test_tiling_oversized_buckets_preserves_matches(spark, cluster_paths, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "TILE_LINES", 4)
    rows = [
        (n, replace_words(random_text(n % 2, 20), n, 1 + n % 3)) for n in range(120)
    ]
    expected = reference_line_dedup(rows, 90)
    assert 10 < sum(not text for _, text in expected) < 110
    assert (
        to_multiset(remove_repeated_lines(documents(spark, rows), 90), "doc_id", "text")
        == expected
    )


def test_lines_differing_by_one_word_share_a_blocking_key(spark):
    sizes = [14, 20, 40, 100] * 25 + [250, 260, 5000, 30_000]
    lines = [random_text(n, size) for n, size in enumerate(sizes)]
    rows = [(n, f"{line}\n{replace_words(line, n, 1)}") for n, line in enumerate(lines)]
    fingerprints = fingerprint_lines(documents(spark, rows), 80)
    segments = (
        build_blocking_keys(fingerprints, 80)
        .where("segment")
        .join(fingerprints, "line")
    )
    key_counts = to_multiset(segments, "ref.doc_id", "key")
    shared_key_counts = Counter(
        doc_id for (doc_id, _), count in key_counts.items() if count == 2
    )
    assert all(
        shared_key_counts[n] in (size // 5, size // 5 + 1)
        for n, size in enumerate(sizes)
    )


@pytest.mark.parametrize("percent", [60, 80])
def test_lines_with_multiple_edits_match_reference(spark, percent):
    rows = []
    for n, size in enumerate([*range(14, 60), 100, 250] * 3):
        line = random_text(n, size)
        num_edits = size * (100 - percent) // 100
        edited = (
            replace_words(line, n, num_edits + n // 48)
            if n < 96
            else apply_word_edits(line, n, num_edits)
        )
        rows += [(2 * n, line), (2 * n + 1, edited)]
    expected = reference_line_dedup(rows, percent)
    assert sum(not text for _, text in expected) == 96
    assert (
        to_multiset(
            remove_repeated_lines(documents(spark, rows), percent), "doc_id", "text"
        )
        == expected
    )


def test_repetitive_lines_match_reference_across_multiple_passes(spark, monkeypatch):
    monkeypatch.setattr(fuzzy_lines, "MIN_PASS_WORDS", 1500)
    rng = Random(3)
    lines = [" ".join(rng.choices("abcd", k=rng.randint(4, 30))) for _ in range(150)]
    rows = list(
        enumerate(
            lines + [apply_word_edits(line, n, 3) for n, line in enumerate(lines)]
        )
    )
    assert to_multiset(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    ) == reference_line_dedup(rows)


def test_lines_sharing_only_a_passage_avoid_all_pairs_verification(spark, monkeypatch):
    passage = random_text(0, 40)
    original_verify = fuzzy_lines._verified
    pair_counts = []

    def verify_spy(pairs, texts, percent):
        pair_counts.append(pairs.count())
        return original_verify(pairs, texts, percent)

    monkeypatch.setattr(fuzzy_lines, "_verified", verify_spy)
    lines = [
        f"{random_text(n, 10)} {passage} {random_text(1000 + n, 10)}"
        for n in range(1, 201)
    ]
    rows = list(
        enumerate(
            lines + [replace_words(line, n, 12) for n, line in enumerate(lines[:20])]
        )
    )
    expected = reference_line_dedup(rows)
    assert sum(not text for _, text in expected) == 20
    assert (
        to_multiset(remove_repeated_lines(documents(spark, rows)), "doc_id", "text")
        == expected
    )
    assert sum(pair_counts) < 5 * len(rows)


def test_candidate_pairs_are_verified_in_batches(spark, monkeypatch):
    rng = Random(5)
    original_verify = fuzzy_lines._verified
    pair_counts = []

    def verify_spy(pairs, texts, percent):
        pair_counts.append(pairs.count())
        return original_verify(pairs, texts, percent)

    monkeypatch.setattr(fuzzy_lines, "_verified", verify_spy)
    monkeypatch.setattr(fuzzy_lines, "MIN_PASS_WORDS", 30 * 2000)
    passage = random_text(0, 20)
    suffix_words = random_text(1, 10).split()
    rows = [(n, " ".join([passage, *rng.sample(suffix_words, 10)])) for n in range(100)]
    expected = reference_line_dedup(rows, 85)
    assert 2 < sum(not text for _, text in expected) < 90
    assert (
        to_multiset(remove_repeated_lines(documents(spark, rows), 85), "doc_id", "text")
        == expected
    )
    assert max(pair_counts) < 2500 and sum(pair_counts) > 4000


def test_near_duplicates_of_varying_length_avoid_all_pairs_verification(
    spark, monkeypatch
):
    original_verify = fuzzy_lines._verified
    pair_counts = []

    def verify_spy(pairs, texts, percent):
        pair_counts.append(pairs.count())
        return original_verify(pairs, texts, percent)

    monkeypatch.setattr(fuzzy_lines, "_verified", verify_spy)
    # These junk lines are synthetic test data.
    rows = [(size, " ".join(["la"] * size)) for size in range(50, 250)]
    result = to_multiset(
        remove_repeated_lines(documents(spark, rows)), "doc_id", "text"
    )
    assert result == Counter([rows[0], *((size, "") for size, _ in rows[1:])])
    assert sum(pair_counts) < 2 * len(rows)


@pytest.mark.parametrize("percent", [50, 80, 95])
def test_edit_similarity_is_exact_with_word_level_bounds(spark, percent):
    rng, pairs = Random(6), []
    for n, size in enumerate([*range(2, 80)] * 4):
        words = rng.choices(random_text(n, rng.choice([2, 5, 200])).split(), k=size)
        num_edits = min(size * (100 - percent) // 100 + n % 3, size - 1)
        pos = rng.randrange(size)
        line = " ".join(words)
        shortened = " ".join(words[:pos] + words[pos + num_edits :])
        rotated = " ".join(words[num_edits // 2 :] + words[: num_edits // 2])
        for variant in (
            shortened,
            rotated,
            replace_words(line, n, num_edits),
            apply_word_edits(line, n, num_edits),
        ):
            pairs += [(line, variant), (variant, line)]
    hash_columns = (
        transform(split(column, " "), lambda word: F.hash(word)) for column in "ab"
    )
    similarity_predicate = edit_similarity.is_word_edit_similar(*hash_columns, percent)
    result = spark.createDataFrame(pairs, ["a", "b"]).withColumn(
        "ok", similarity_predicate
    )
    assert to_multiset(result) == Counter(
        (*pair, is_similar(*pair, percent)) for pair in pairs
    )


@pytest.mark.parametrize("percent", [80, 95, 100])
def test_duplicates_beyond_common_line_limit_match_reference(
    spark, monkeypatch, percent
):
    monkeypatch.setattr(fuzzy_lines, "MAX_COMMON_LINES", 2)
    monkeypatch.setattr(fuzzy_lines, "MIN_SCREENED_LINES", 8)
    lines = [apply_word_edits(random_text(n % 2, 40), n, n % 9) for n in range(80)]
    rows = list(enumerate(lines + lines[:60] + lines[:5]))
    result = remove_repeated_lines(documents(spark, rows), percent)
    assert to_multiset(result, "doc_id", "text") == reference_line_dedup(rows, percent)


@pytest.mark.parametrize("hot_keys", [[], [1, 2]])
def test_blocking_keys_are_shuffled_once_per_pass(spark, hot_keys):
    lines = fingerprint_lines(documents(spark, [(1, random_text(1, 30))]), 80)
    with cached_for_now(lines), with_settings(spark, fuzzy_lines._DISABLE_AQE_CONF):
        members = fuzzy_lines._assign_buckets(
            build_blocking_keys(lines, 80), col("key").isin(hot_keys), 80, 4
        )
        assert not members.collect()
        assert "ReusedExchange" in get_query_plan(members)
    assert not lines.storageLevel.useDisk


def test_bitmap_lower_bound_never_exceeds_unmatched_word_count(spark):
    rng = Random(4)
    sizes = [1, 2, 5, 30, 31, 200, 900, 1024, 1500] * 4
    lines = [rng.choices(range(rng.choice([3, 50, 10**6])), k=size) for size in sizes]
    line_hashes = spark.createDataFrame(
        list(enumerate(lines)), "line long, hashes array<int>"
    )
    bitmaps = line_hashes.select("line").join(
        build_word_bitmaps(line_hashes), "line", "left"
    )
    pairs = bitmaps.toDF("a", "one").crossJoin(bitmaps.toDF("b", "other"))
    bounds = to_multiset(
        pairs.select(
            "a", "b", edit_distance_lower_bound(col("one"), col("other")).alias("edits")
        )
    )
    for a, b, lower_bound in bounds:
        overlap = Counter(lines[a]) & Counter(lines[b])
        assert 0 <= lower_bound <= max(sizes[a], sizes[b]) - overlap.total()


def test_short_lines_match_reference(spark):
    # The company and its copyright notice are fictional.
    lines = [f"Copyright {year} Acme Inc all rights reserved" for year in (2023, 2024)]
    lines += ["la la la la la", "la la di la la"]
    for n, size in enumerate([*range(5, 14)] * 20):
        lines += [
            random_text(n, size),
            apply_word_edits(random_text(n, size), n, size // 5),
        ]
    non_duplicates = [random_text(200 + size, size) for size in range(1, 14)]
    lines += non_duplicates + [
        replace_words(line, 1, 1 + len(line.split()) // 5)
        for line in non_duplicates[1:]
    ]
    rows = list(enumerate(lines))
    expected = reference_line_dedup(rows)
    assert sum(not text for _, text in expected) == 182
    assert (
        to_multiset(remove_repeated_lines(documents(spark, rows)), "doc_id", "text")
        == expected
    )


def test_sample_matches_reference_without_python_udfs(spark, sample_dir, sample_rows):
    result = deduplicated_lines(spark, sample_dir)
    assert to_multiset(result, "doc_id", "text") == reference_line_dedup(sample_rows)
    assert not regex.search("Python|Pandas|Arrow", get_query_plan(result))


def test_empty_input_returns_no_rows(spark):
    assert not to_records(remove_repeated_lines(documents(spark, [])))
