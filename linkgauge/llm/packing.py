"""Pack lexically related documents into training sequences.

1. Tokenise the corpus once and compute global document frequencies.
2. Range-partition the documents by their highest-weighted BM25 term into shards with roughly equal
   token counts. A term that ranks first in many documents is spread over many shards.
3. Build an inverted index per shard. Start each sequence with a seed document and fill it with the
   seed's top-scoring unused neighbours. The remainder of an overflowing document is the next seed.

The token ids are shuffled once. Only the last sequence of a shard can be short, and each sequence
splits at most one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    spark_partition_id,
    struct,
    xxhash64,
)

from linkgauge.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    run_offsets,
    rebatch_by_size,
)
from linkgauge.llm.bm25 import CorpusStatistics, InvertedIndex, count_terms
from linkgauge.llm.tokens import Vocabulary, count_token_ids, sum_by_token_id, tokenize
from linkgauge.llm.words import splitmix64
from linkgauge.sources.scratch import materialize

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,"
    " score double, ids binary"
)
# Prune packed documents from the index when the unused fraction falls below this threshold.
_MIN_UNUSED_FRACTION = 0.8
# This many top neighbours usually fill a sequence, which avoids sorting the other candidates.
_SHORTLIST_SIZE = 32


def pack_by_retrieval(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_token_id: int,
    sequence_tokens: int = 4096,
    shard_tokens: int = 1 << 21,
) -> DataFrame:
    """Pack documents into sequences and return one row per document piece.

    Every input token belongs to exactly one piece. A piece covers ``length`` of the ``doc_tokens``
    tokens of ``doc_id``, beginning at ``start``, stored in ``ids`` as little-endian uint32. It is
    placed at ``offset`` in ``sequence_id``. Sequences have no gaps, and sequence ids are not
    consecutive. ``score`` is the BM25 score against the sequence's seed, or null for the seed.

    Each document ends with ``eos_token_id``; a null or empty text yields only that token. Rows with
    a null or duplicate ``doc_id`` are packed like any other. Ties go to the smaller ``doc_id``.
    """
    dtype = vocabulary.dtype
    n_tokens = (octet_length("ids") / dtype.itemsize).cast("long").alias("n_tokens")
    tokenized = materialize(
        tokenize(docs, vocabulary, eos_token_id).select("*", n_tokens)
    )
    n_docs, total_tokens = tokenized.agg(count("*"), F.sum("n_tokens")).first()
    doc_freqs = count_token_ids(
        tokenized, vocabulary, lambda *ragged: count_terms(*ragged)[1]
    )
    statistics = CorpusStatistics.of(doc_freqs, n_docs, total_tokens or 0)

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("ids", "ascending")])
        ids, offsets = from_binary_array(shard["ids"].combine_chunks(), dtype)
        index = InvertedIndex(ids, offsets, statistics)
        doc_lengths = np.diff(offsets)
        *span_columns, scores = zip(
            *fill_sequences(index, doc_lengths, sequence_tokens)
        )
        rows, starts, lengths = map(np.array, span_columns)
        positions = lengths_to_offsets(lengths)
        pieces = [
            ids[start : start + n] for start, n in zip(offsets[rows] + starts, lengths)
        ]
        packed = np.concatenate(pieces, dtype="<u4")
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(rows),
                "start": starts,
                "length": lengths,
                "doc_tokens": doc_lengths[rows],
                "sequence_id": shard["shard"][0].as_py() << 32
                | positions[:-1] // sequence_tokens,
                "offset": positions[:-1] % sequence_tokens,
                "score": pa.array(scores, pa.float64()),
                "ids": to_binary_array(packed, positions),
            }
        )

    sharded = _with_shards(tokenized, statistics, dtype, shard_tokens)
    return sharded.groupBy("shard").applyInArrow(pack_shard, _PIECES_SCHEMA)


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its concatenated ``ids`` and piece ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces)
    offsets = col("pieces.offset").alias("offsets")
    return sequences.select("sequence_id", ids.alias("ids"), offsets)


def fill_sequences(
    index: InvertedIndex, doc_lengths: np.ndarray, capacity: int
) -> Iterator[tuple[int, int, int, float | None]]:
    """Yield the document index, start, length and score of each piece, in packing order."""
    remaining, seed = doc_lengths.copy(), 0
    while remaining[seed]:
        token_budget, ranking = capacity, [(seed, None)]
        if remaining[seed] < capacity:
            ranking += _retrieve_neighbours(
                index, seed, remaining, capacity - remaining[seed]
            )
        for document, score in ranking:
            length = min(remaining[document], token_budget)
            yield document, doc_lengths[document] - remaining[document], length, score
            remaining[document] -= length
            token_budget -= length
        seed = document if remaining[document] else np.argmax(remaining > 0)


def _retrieve_neighbours(
    index: InvertedIndex, seed: int, remaining: np.ndarray, token_budget: int
) -> Iterator[tuple[int, float]]:
    """Return the seed's top unused neighbours and their scores, enough to fill ``token_budget``."""
    unused = remaining[index.candidates] > 0
    if np.count_nonzero(unused) < _MIN_UNUSED_FRACTION * len(unused):
        index.narrow(unused)
        unused = unused[unused]
    unused &= index.candidates != seed
    documents = index.candidates[unused]
    scores = index.scores(seed)[unused]
    if len(scores) > _SHORTLIST_SIZE:
        in_shortlist = (
            scores >= np.partition(scores, -_SHORTLIST_SIZE)[-_SHORTLIST_SIZE]
        )
        if remaining[documents[in_shortlist]].sum() >= token_budget:
            documents = documents[in_shortlist]
            scores = scores[in_shortlist]
    order = np.argsort(-scores, kind="stable")
    order = order[
        : np.searchsorted(np.cumsum(remaining[documents[order]]), token_budget) + 1
    ]
    return zip(documents[order], scores[order])


def _with_shards(
    tokenized: DataFrame,
    statistics: CorpusStatistics,
    dtype: np.dtype,
    shard_tokens: int,
) -> DataFrame:
    n_terms = len(statistics.idf)

    def count_tokens_by_top_term(batch: pa.RecordBatch) -> np.ndarray:
        ids, offsets = from_binary_array(batch["ids"], dtype)
        return np.bincount(
            statistics.leading_terms(ids, offsets), np.diff(offsets), n_terms
        )

    bounds = lengths_to_offsets(
        sum_by_token_id(tokenized.select("ids"), n_terms, count_tokens_by_top_term)
    )

    def assign_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch_index, batch in enumerate(rebatch_by_size(batches, "ids")):
            term = statistics.leading_terms(*from_binary_array(batch["ids"], dtype))
            batch_id = batch["partition"][0].as_py() << 20 | batch_index
            salt = _hash_to_uniform(batch["hash"].to_numpy(), batch_id) * (
                bounds[term + 1] - bounds[term]
            )
            shard = (bounds[term] + salt.astype(np.int64)) // shard_tokens
            yield pa.record_batch(
                {"shard": shard, "doc_id": batch["doc_id"], "ids": batch["ids"]}
            )

    row_hash = xxhash64("doc_id", "ids").alias("hash")
    hashed = tokenized.select(
        "doc_id", "ids", row_hash, spark_partition_id().alias("partition")
    )
    return hashed.mapInArrow(assign_shards, "shard long, doc_id long, ids binary")


def _hash_to_uniform(hashes: np.ndarray, batch_id: int) -> np.ndarray:
    """Map each row hash to a uniform value in [0, 1).

    Later duplicates in a batch are seeded by their position in the materialized table instead, so
    that they spread across shards.
    """
    order = np.argsort(hashes, kind="stable")
    seeds = np.arange(len(hashes)) + (batch_id << 20)
    first_indices = order[run_offsets(hashes[order])[:-1]]
    seeds[first_indices] = hashes[first_indices]
    return (splitmix64(seeds) >> np.uint64(11)) / float(1 << 53)
