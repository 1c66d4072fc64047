"""Tests that retrieval packing packs each token once, fills sequences and groups related texts."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import numpy as np
import pytest

from linkgauge.llm.arrays import lengths_to_offsets
from linkgauge.llm.bm25 import CorpusStatistics, InvertedIndex
from linkgauge.llm.packing import assemble_sequences, fill_sequences, pack_by_retrieval
from linkgauge.llm.queries import WORD_BPE_FILE, packed_sequences
from tests.compare import to_records
from tests.llm.corpus import (
    to_multiset,
    documents,
    reference_token_ids,
    edge_case_rows,
    random_text,
)

TOPICS = [
    "cat dog horse sheep goat rabbit mouse tiger lion zebra".split(),
    "piano violin guitar flute drum cello organ harp trumpet banjo".split(),
    "apple pear plum cherry lemon mango grape melon peach lime".split(),
]


def group_and_check_sequences(
    segments: list[dict], capacity: int
) -> dict[int, list[dict]]:
    """Group segments by sequence. Assert no gaps, and that only a shard's last sequence is short."""
    sequences = defaultdict(list)
    for segment in sorted(segments, key=lambda segment: segment["offset"]):
        preceding = sequences[segment["sequence_id"]]
        assert segment["length"] > 0 and segment["offset"] == sum(
            s["length"] for s in preceding
        )
        preceding.append(segment)
    for sequence_id, sequence in sequences.items():
        size = sum(segment["length"] for segment in sequence)
        assert size == capacity or size < capacity and sequence_id + 1 not in sequences
    return sequences


@pytest.mark.parametrize(("terms", "lengths"), [(30, (5, 60)), (900, (100, 200))])
def test_scores_match_bm25_formula(terms, lengths):
    rng = Random(1)
    texts = [rng.choices(range(terms), k=rng.randint(*lengths)) for _ in range(25)]
    doc_freqs = np.bincount([term for text in texts for term in set(text)])
    offsets = lengths_to_offsets(np.array([len(text) for text in texts]))
    statistics = CorpusStatistics.of(doc_freqs, 25, offsets[-1])
    index = InvertedIndex(np.array(sum(texts, []), np.uint16), offsets, statistics)

    def score_term(term: int, text: list[int]) -> float:
        idf = math.log(1 + (25 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * len(text) * 25 / offsets[-1])
        return idf * text.count(term) * 2.2 / (text.count(term) + length_norm)

    query = [term for term in set(texts[3]) if doc_freqs[term] > 1]
    expected = [sum(score_term(term, text) for term in query) for text in texts]
    assert index.scores(3) == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("capacity", [40, 600])
def test_search_skips_packed_documents_and_returns_best_remaining_match(capacity):
    rng, scored_counts = Random(3), []
    texts = [rng.choices(range(120), k=rng.randint(1, 30)) for _ in range(200)] * 2
    sizes = np.array([len(text) for text in texts])
    doc_freqs = np.bincount([term for text in texts for term in set(text)])
    statistics = CorpusStatistics.of(doc_freqs, 400, sizes.sum())
    shard = np.array(sum(texts, []), np.uint16), lengths_to_offsets(sizes), statistics

    class SpyIndex(InvertedIndex):
        def scores(self, seed: int) -> np.ndarray:
            scored_counts.append(len(scores := super().scores(seed)))
            return scores

    full_index = InvertedIndex(*shard)
    remaining = set(range(400))
    for doc_index, _, _, score in fill_sequences(SpyIndex(*shard), sizes, capacity):
        if score is None:
            expected = full_index.scores(doc_index)
        else:
            assert (-score, doc_index) == min((-expected[n], n) for n in remaining)
        remaining.discard(doc_index)
    assert not remaining and np.mean(scored_counts) < 0.7 * 400


def test_neighbour_scores_use_all_terms_of_long_seed_document(spark, word_bpe):
    rows = [(n, random_text(n, 80)) for n in range(8)]
    texts = [[*reference_token_ids(WORD_BPE_FILE, text), 2] for _, text in rows]
    doc_freqs = Counter(term for text in texts for term in set(text))
    query = [term for term in set(texts[0]) if doc_freqs[term] > 1]
    assert len(query) > 50

    def score_term(term: int, text: list[int]) -> float:
        idf = math.log(1 + (8 - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
        length_norm = 1.2 * (0.25 + 0.75 * len(text) * 8 / sum(map(len, texts)))
        return idf * text.count(term) * 2.2 / (text.count(term) + length_norm)

    segments = to_records(pack_by_retrieval(documents(spark, rows), word_bpe, 2))
    scores = {
        segment["doc_id"]: segment["score"] for segment in segments if segment["offset"]
    }
    expected = {
        n: sum(score_term(term, texts[n]) for term in query) for n in range(1, 8)
    }
    assert scores == pytest.approx(expected, rel=1e-5)


def test_every_token_of_edge_case_rows_is_packed_once(spark, word_bpe):
    rows = (
        edge_case_rows()
        + [(n, random_text(n, n)) for n in range(60)]
        + [(77, random_text(77, 20))] * 300
    )
    segments = to_records(
        pack_by_retrieval(documents(spark, rows), word_bpe, 2, 128, shard_tokens=2000)
    )
    group_and_check_sequences(segments, 128)
    packed = Counter(
        (segment["doc_id"], segment["doc_tokens"], segment["start"] + pos, token)
        for segment in segments
        for pos, token in enumerate(np.frombuffer(segment["ids"], "<u4").tolist())
    )
    encoded = (
        (doc_id, [*reference_token_ids(WORD_BPE_FILE, text), 2])
        for doc_id, text in rows
    )
    assert packed == Counter(
        (n, len(ids), *indexed_token)
        for n, ids in encoded
        for indexed_token in enumerate(ids)
    )
    assert (
        len(
            {
                segment["sequence_id"] >> 32
                for segment in segments
                if segment["doc_id"] == 77
            }
        )
        > 3
    )


def test_sequences_are_grouped_by_topic_regardless_of_partitioning(spark, word_bpe):
    rng = Random(2)
    texts = (" ".join(rng.choices(TOPICS[n % 3], k=12)) for n in range(300))
    docs = documents(spark, enumerate(texts))
    segments = pack_by_retrieval(docs, word_bpe, 2, 64)
    sequences = group_and_check_sequences(to_records(segments), 64)
    mixed_topic = [
        sequence
        for sequence in sequences.values()
        if len({s["doc_id"] % 3 for s in sequence}) > 1
    ]
    assert len(mixed_topic) <= 2 and len(sequences) > 50
    assert to_multiset(segments) == to_multiset(
        pack_by_retrieval(docs.repartition(5), word_bpe, 2, 64)
    )
    for row in to_records(assemble_sequences(segments)):
        assert row["ids"] == b"".join(
            segment["ids"] for segment in sequences[row["sequence_id"]]
        )


def test_sample_is_packed_without_token_loss(spark, sample_dir, sample_rows):
    segments = to_records(packed_sequences(spark, sample_dir))
    group_and_check_sequences(segments, 4096)
    token_ids = {
        n: np.array([*reference_token_ids(WORD_BPE_FILE, text), 2], "<u4")
        for n, text in sample_rows
    }
    packed_counts = dict.fromkeys(token_ids, 0)
    for segment in sorted(segments, key=lambda segment: segment["start"]):
        doc_id, start = segment["doc_id"], segment["start"]
        assert (start, segment["doc_tokens"]) == (
            packed_counts[doc_id],
            len(token_ids[doc_id]),
        )
        packed_counts[doc_id] += segment["length"]
        assert segment["ids_crc32"] == crc32(
            token_ids[doc_id][start : packed_counts[doc_id]]
        )
    assert packed_counts == {
        doc_id: len(tokens) for doc_id, tokens in token_ids.items()
    }


def test_empty_input_returns_no_rows(spark, word_bpe):
    assert not to_records(pack_by_retrieval(documents(spark, []), word_bpe, 2))
