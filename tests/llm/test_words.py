"""Test the array helpers against pure Python reference implementations."""

from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from linkgauge.llm.arrays import iter_array_slices, rebatch_by_group
from linkgauge.llm.words import WordSpans, window_ranks
from tests.llm.corpus import reference_words

hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def partition(values) -> list[int]:
    values = list(values)
    return [values.index(value) for value in values]


@hypothesis_settings
@given(st.lists(st.text("ab \n\t\x00é ", max_size=40), min_size=1, max_size=6))
def test_word_counts_hashes_codes_and_joined_text_match_reference(texts):
    words = WordSpans(pa.array(["ignored", *texts])[1:])
    expected = [reference_words(text) for text in texts]
    flat_words = sum(expected, [])
    assert words.counts.tolist() == list(map(len, expected))
    assert (
        partition(words.hashes()) == partition(words.codes()) == partition(flat_words)
    )
    joined = words.joined(np.arange(len(flat_words)), words.counts)
    assert joined.to_pylist() == list(map(" ".join, expected))


def test_long_words_differing_in_suffix_or_chunk_order_have_distinct_hashes():
    x_chunk, y_chunk = "x" * 8, "y" * 8
    texts = [
        "z" * 999 + "a",
        "z" * 999 + "b",
        x_chunk + x_chunk + y_chunk,
        x_chunk + y_chunk + x_chunk,
    ]
    assert len(set(WordSpans(pa.array(texts)).hashes())) == 4


@hypothesis_settings
@given(st.lists(st.integers(0, 1), max_size=40), st.integers(1, 11))
def test_only_equal_windows_share_a_rank(codes, width):
    windows = [codes[start : start + width] for start in range(len(codes) - width + 1)]
    assert partition(window_ranks(np.array(codes, np.int64), width)) == partition(
        windows
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 5)), st.lists(st.integers(0, 30)))
def test_rebatching_preserves_groups_across_batch_boundaries(keys, split_points):
    input_batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    batches = (
        input_batch[start:end]
        for start, end in pairwise([0, *sorted(split_points), 30 + len(keys)])
    )
    actual = [
        batch["key"][start:end].to_pylist()
        for batch, offsets in rebatch_by_group(batches, "key")
        for start, end in pairwise(offsets)
    ]
    assert actual == [list(group) for _, group in groupby(sorted(keys))]


def test_array_slices_are_bounded_and_lossless():
    texts = pa.array(["x" * 300_000] * 10 + [""] * 3 + ["y" * 5_000_000, ""])
    assert pa.concat_arrays(list(iter_array_slices(texts))) == texts
    assert max(len(chunk) for chunk in iter_array_slices(texts)) < 8
