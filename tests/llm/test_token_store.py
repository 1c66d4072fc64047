"""Tests for Huffman coding against a brute-force reference, and for token store round trips."""

from __future__ import annotations

from itertools import accumulate, product
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow.parquet as pq
import pytest

from linkgauge.llm.huffman import CanonicalCode, compute_code_lengths
from linkgauge.llm.queries import BYTE_BPE_FILE, token_store_round_trip
from linkgauge.llm.token_store import read_token_store, write_token_store
from linkgauge.session import with_settings
from tests.compare import to_sorted_tuples
from tests.llm.corpus import documents, reference_token_ids, edge_case_rows, random_text


@pytest.mark.parametrize("seed", range(12))
def test_code_lengths_are_optimal_within_length_limit(seed):
    counts = np.random.default_rng(seed).integers(1, 5, 6) ** 4
    for max_length in (3, 4, 5):
        candidates = np.array(list(product(range(1, max_length + 1), repeat=6)))
        min_cost = (candidates[(0.5**candidates).sum(axis=1) <= 1] @ counts).min()
        lengths = compute_code_lengths(counts, max_length)
        assert (
            lengths @ counts == min_cost
            and lengths.max() <= max_length
            and (0.5**lengths).sum() == 1
        )


def test_rejects_too_many_symbols_for_length_limit():
    with pytest.raises(ValueError, match="9 symbols"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_encoding_is_canonical_and_msb_first():
    code = CanonicalCode(np.array([2, 1, 3, 0, 3]))
    data, _, checkpoints, _ = code.encode(
        np.array([1, 0, 2, 4]), np.array([0, 4]), block=2
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0000000] and checkpoints.tolist() == [
        0,
        3,
    ]


@pytest.mark.parametrize(
    "counts", [[0, 7], 2 ** np.arange(40)], ids=["one symbol", "steep"]
)
def test_blocks_decode_independently(counts):
    code = CanonicalCode(compute_code_lengths(np.array(counts), 24))
    symbols = np.random.default_rng(0).choice(np.flatnonzero(counts), 1000)
    data, _, checkpoints, _ = code.encode(symbols, np.array([0, 1000]), block=10)
    reversed_blocks = code.decode(data, checkpoints[::-1], np.full(100, 10))
    assert (reversed_blocks.reshape(100, 10)[::-1].ravel() == symbols).all()


def test_edge_cases_round_trip_in_order_for_full_and_range_reads(
    spark, tmp_path, byte_bpe
):
    rows = edge_case_rows() + [(n * 37 % 101, random_text(n, n)) for n in range(101)]
    with with_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_store(
            documents(spark, rows), str(tmp_path), byte_bpe, 2, block_tokens=16
        )
    stored = to_sorted_tuples(
        read_token_store(spark, str(tmp_path)), "start", "doc_id", "n_tokens", "ids"
    )
    starts, doc_ids, sizes, token_ids = zip(*stored)
    expected = [
        (n, np.array([*reference_token_ids(BYTE_BPE_FILE, text), 2], "<u4").tobytes())
        for n, text in rows
    ]
    assert sorted(zip(doc_ids, token_ids), key=repr) == sorted(expected, key=repr)
    assert list(doc_ids) == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert list(starts) == [0, *accumulate(sizes[:-1])]

    files = sorted(Path(tmp_path, "documents").glob("part-*"))
    file_doc_ids = [
        n for file in files for n in pq.read_table(file)["doc_id"].to_pylist()
    ]
    assert len(files) > 1 and file_doc_ids == list(doc_ids)
    for start, stop in ((1, 2), (37, 5000), (starts[-4] + 9, starts[-1] + 10**6)):
        range_rows = to_sorted_tuples(
            read_token_store(spark, str(tmp_path), start, stop), "start", "ids"
        )
        assert (
            b"".join(chunk for _, chunk in range_rows)
            == b"".join(token_ids)[4 * start : 4 * stop]
        )


def test_sample_matches_reference_tokenizer_and_compresses_near_entropy(
    spark, tmp_path, sample_dir, sample_rows
):
    encoded = [
        (doc_id, [*reference_token_ids(BYTE_BPE_FILE, text), 2])
        for doc_id, text in sorted(sample_rows)
    ]
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    expected = [
        (doc_id, start, len(ids), crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]
    assert (
        to_sorted_tuples(token_store_round_trip(spark, sample_dir, str(tmp_path)))
        == expected
    )
    counts = np.unique(
        [token for _, ids in encoded for token in ids], return_counts=True
    )[1]
    stored_bits = 8 * sum(
        map(len, pq.read_table(tmp_path / "documents")["bits"].to_pylist())
    )
    assert stored_bits < 1.01 * (counts @ np.log2(counts.sum() / counts))


def test_empty_input_writes_empty_store(spark, tmp_path, byte_bpe):
    write_token_store(documents(spark, []), str(tmp_path), byte_bpe, 2)
    assert not to_sorted_tuples(read_token_store(spark, str(tmp_path)))
