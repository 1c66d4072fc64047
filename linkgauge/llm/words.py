"""Vectorised word splitting, n-gram hashing and exact n-gram ranking for batches of texts.

A word is a run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from linkgauge.llm.arrays import (
    to_binary_array,
    binary_to_bytes,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
)

ROLLING_BASE = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with the SplitMix64 output function, a bijection on 64-bit values."""
    mixed = values.astype(np.uint64) + ROLLING_BASE
    mixed ^= mixed >> np.uint64(30)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> np.uint64(27)
    mixed *= np.uint64(0x94D049BB133111EB)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def load_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Load the first eight bytes of each span as one integer, zero-padding shorter spans."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    strided_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        strided_view[np.minimum(starts, len(data))]
        & _LOW_BYTE_MASKS[np.clip(lengths, 0, 8)]
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the full contents of each span."""
    hashes = splitmix64(load_span_prefixes(data, starts, lengths)) + lengths.astype(
        np.uint64
    )
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_spans] - 1) >> 3
    span_indices = np.repeat(long_spans, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_chunks = load_span_prefixes(
        data,
        starts[span_indices] + chunk_offsets,
        lengths[span_indices] - chunk_offsets,
    )
    hashes[long_spans] += np.add.reduceat(
        splitmix64(tail_chunks + splitmix64(chunk_offsets)),
        lengths_to_offsets(n_tail_chunks)[:-1],
    )
    return splitmix64(hashes)


def rolling_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` values starting at each position, zero-padding past the end."""
    window_hashes = hashes.copy()
    for step in range(1, width):
        window_hashes *= ROLLING_BASE
        window_hashes[:-step] += hashes[step:]
    return splitmix64(window_hashes)


def window_ranks(codes: np.ndarray, width: int) -> np.ndarray:
    """Rank each window of ``width`` codes so that only identical windows share a rank.

    Uses prefix doubling: longer windows are ranked by sorting the rank pairs of two shorter ones.
    """
    ranks, covered = codes.astype(np.int64), 1
    while covered < width:
        step = min(covered, width - covered)
        ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[1]
        covered += step
    return ranks


class WordSpans:
    """The byte spans (``starts``, ``ends``) in ``data`` of all words in a batch, in text order.

    The words of text ``i`` are those from ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, texts: pa.Array, fold_ascii_case: bool = False) -> None:
        data, self.byte_offsets = binary_to_bytes(texts)
        if fold_ascii_case:
            data = data | (data - np.uint8(ord("A")) < 26).view(np.uint8) * np.uint8(
                0x20
            )
        self.data = data
        in_word = (data != 0x20) & (data - np.uint8(0x09) > 4)
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[self.byte_offsets] = False
        self.starts = np.flatnonzero(in_word & ~continues_word[:-1])
        self.ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        self.offsets = np.searchsorted(self.starts, self.byte_offsets)
        self.counts = np.diff(self.offsets)

    def texts(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends - self.starts)

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. The codes are only comparable within this batch."""
        return (
            self._as_array(np.arange(len(self.starts)))
            .dictionary_encode()
            .indices.to_numpy()
        )

    def joined(self, word_indices: np.ndarray, counts: np.ndarray) -> pa.Array:
        """Join the selected words with single spaces, with ``counts[i]`` words in string ``i``."""
        words = self._as_array(word_indices).view(pa.string())
        return pc.binary_join(to_list_array(words, lengths_to_offsets(counts)), " ")

    def _as_array(self, word_indices: np.ndarray) -> pa.Array:
        boundaries = np.append(
            np.stack([self.starts, self.ends], axis=1), len(self.data)
        )
        return to_binary_array(self.data, boundaries).take(2 * word_indices)
