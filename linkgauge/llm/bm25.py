"""BM25 over token ids: term weights from corpus-wide statistics and a per-shard inverted index."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from linkgauge.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1 = 1.2
B = 0.75
# For terms in at least this fraction of documents, adding a dense row beats traversing postings.
_DENSE_FRACTION = 1 / 8


def count_terms(
    ids: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document, term and count of each distinct pair, sorted by document and term."""
    shift = 8 * ids.itemsize
    packed_dtype = np.uint32 if len(offsets) << shift < 1 << 32 else np.int64
    doc_prefixes = np.arange(len(offsets) - 1, dtype=packed_dtype) << shift
    pairs = np.sort(np.repeat(doc_prefixes, np.diff(offsets)) | ids)
    pair_offsets = run_offsets(pairs)
    pairs = pairs[pair_offsets[:-1]]
    return (
        pairs >> shift,
        pairs.astype(ids.dtype),
        np.diff(pair_offsets).astype(np.float32),
    )


class CorpusStatistics(NamedTuple):
    idf: np.ndarray
    mean_length: float

    @classmethod
    def of(
        cls, doc_freqs: np.ndarray, num_docs: int, num_tokens: int
    ) -> CorpusStatistics:
        """Compute the statistics. A term unique to one document matches no other, so its IDF is 0."""
        idf = np.log1p((num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)) * (
            doc_freqs > 1
        )
        return cls(idf.astype(np.float32), num_tokens / max(num_docs, 1))

    def weigh(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
        """Like ``count_terms``, but return BM25 weights instead of counts."""
        doc_indices, terms, counts = count_terms(ids, offsets)
        length_norm = (K1 * (1 - B + B * np.diff(offsets) / self.mean_length)).astype(
            np.float32
        )
        return (
            doc_indices,
            terms,
            self.idf[terms] * counts * (K1 + 1) / (counts + length_norm[doc_indices]),
        )

    def leading_terms(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return each document's highest-weighted term, breaking ties by largest term id.

        Documents must be non-empty.
        """
        doc_indices, terms, weights = self.weigh(ids, offsets)
        # Non-negative floats sort in the same order as their bit patterns.
        sort_keys = weights.view(np.int32).astype(np.int64) << 32 | terms
        return (
            np.maximum.reduceat(sort_keys, run_offsets(doc_indices)[:-1]) & 0xFFFFFFFF
        )


class InvertedIndex:
    """An inverted index over a set of documents, queried with all the terms of one of them.

    ``candidates`` holds the documents that a search scores, initially all of them.
    """

    def __init__(
        self, ids: np.ndarray, offsets: np.ndarray, statistics: CorpusStatistics
    ) -> None:
        doc_indices, terms, weights = statistics.weigh(ids, offsets)
        self.candidates = np.arange(len(offsets) - 1)
        self._terms = terms
        self._by_document = run_offsets(doc_indices)
        doc_freqs = np.bincount(terms)
        self._is_dense = doc_freqs >= _DENSE_FRACTION * len(self.candidates)
        self._row_of = np.cumsum(self._is_dense) - 1
        self._rows = np.zeros((self._is_dense.sum(), len(self.candidates)), np.float32)
        is_dense = self._is_dense[terms]
        self._rows[self._row_of[terms[is_dense]], doc_indices[is_dense]] = weights[
            is_dense
        ]
        self._by_term = lengths_to_offsets(np.where(self._is_dense, 0, doc_freqs))
        order = np.flatnonzero(~is_dense)[np.argsort(terms[~is_dense], kind="stable")]
        self._posted_documents = doc_indices[order]
        self._posted_weights = weights[order]

    def narrow(self, kept: np.ndarray) -> None:
        """Filter the candidates and their postings by the ``kept`` mask. Scores are unchanged."""
        self.candidates, self._rows = self.candidates[kept], self._rows.compress(
            kept, axis=1
        )
        posting_mask = kept[self._posted_documents]
        self._by_term = lengths_to_offsets(posting_mask)[self._by_term]
        self._posted_documents = lengths_to_offsets(kept)[
            self._posted_documents[posting_mask]
        ]
        self._posted_weights = self._posted_weights[posting_mask]

    def scores(self, query_doc: int) -> np.ndarray:
        """Return each candidate's BM25 score, using the terms of ``query_doc`` as the query."""
        query = self._terms[
            slice(*self._by_document[query_doc : query_doc + 2])
        ].astype(np.int64)
        dense_rows = self._rows[self._row_of[query[self._is_dense[query]]]]
        postings = concat_ranges(
            self._by_term[query], self._by_term[query + 1] - self._by_term[query]
        )
        doc_indices = self._posted_documents[postings]
        weights = self._posted_weights[postings]
        sparse_scores = np.bincount(doc_indices, weights, len(self.candidates))
        return dense_rows.sum(axis=0, dtype=np.float64) + sparse_scores
