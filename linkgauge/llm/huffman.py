"""Length-limited canonical Huffman codes, with encoding and decoding vectorised across blocks."""

from __future__ import annotations

from functools import cached_property

import numpy as np

from linkgauge.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

# A codeword plus its bit offset within the first byte must fit in the decoder's 32-bit window.
MAX_CODE_LENGTH = 24


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits``. Unused symbols get length 0.

    Uses package-merge (Larmore and Hirschberg, 1990). Ties are broken by symbol index.
    """
    used_symbols = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_LENGTH or len(used_symbols) > 1 << max_bits:
        raise ValueError(
            f"cannot give {len(used_symbols)} symbols codes of at most {max_bits} bits"
        )
    used_symbols = used_symbols[np.argsort(counts[used_symbols], kind="stable")]
    weights = np.zeros(0, np.int64)
    is_symbol_by_level = []
    for _ in range(max_bits):
        weights = np.concatenate([counts[used_symbols], weights[:-1:2] + weights[1::2]])
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        is_symbol_by_level.append(order < len(used_symbols))

    lengths = np.zeros(len(counts), np.uint8)
    n_selected = max(2 * len(used_symbols) - 2, len(used_symbols))
    for is_symbol in reversed(is_symbol_by_level):
        n_symbols = int(is_symbol[:n_selected].sum())
        lengths[used_symbols[:n_symbols]] += 1
        n_selected = 2 * (n_selected - n_symbols)
    return lengths


class CanonicalCode:
    """A canonical Huffman code, with codewords ordered by length and then by symbol."""

    def __init__(self, lengths: np.ndarray) -> None:
        self.lengths = lengths.astype(np.uint8)
        self._width = int(lengths.max(initial=1))
        used_symbols = np.flatnonzero(lengths)
        self._in_order = used_symbols[np.argsort(lengths[used_symbols], kind="stable")]
        self._table_rows = 1 << (self._width - lengths[self._in_order].astype(np.int64))
        # Codewords are left-aligned in 64-bit integers.
        self._words = np.zeros(len(lengths), np.uint64)
        table_offsets = lengths_to_offsets(self._table_rows)[:-1].astype(np.uint64)
        self._words[self._in_order] = table_offsets << np.uint64(64 - self._width)

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each bit pattern of the longest code length to its first symbol."""
        symbols = self._in_order.astype(np.min_scalar_type(len(self.lengths)))
        return np.repeat(symbols, self._table_rows)

    def encode(
        self, symbols: np.ndarray, offsets: np.ndarray, block: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Encode non-empty symbol sequences, each byte-aligned, most significant bit first.

        Returns the encoded bytes, their per-sequence offsets, the checkpoints and their
        per-sequence offsets. Checkpoints are the bit positions of every ``block``-th symbol,
        relative to the start of its sequence.
        """
        symbols = symbols.astype(np.intp)
        counts = np.diff(offsets)
        unpadded_offsets = lengths_to_offsets(self.lengths[symbols])
        seq_starts = unpadded_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(seq_starts) + 7) >> 3)
        bit_positions = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - seq_starts)[:-1], counts
        )

        # OR together codewords that start in the same 32-bit word, carrying overflow into the next.
        shifted_codes = self._words[symbols] >> (bit_positions & 31).view(np.uint64)
        word_starts = run_offsets(bit_positions >> 5)[:-1]
        packed = np.bitwise_or.reduceat(shifted_codes, word_starts)
        word_indices = bit_positions[word_starts] >> 5
        buffer = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        buffer[word_indices] = packed >> np.uint64(32)
        buffer[word_indices + 1] |= packed.astype(np.uint32)

        block_counts = -(-counts // block)
        block_starts = np.repeat(offsets[:-1], block_counts) + block * concat_ranges(
            0, block_counts
        )
        checkpoints = unpadded_offsets[block_starts] - np.repeat(
            seq_starts[:-1], block_counts
        )
        data = buffer.astype(">u4").view(np.uint8)[: byte_offsets[-1]]
        return data, byte_offsets, checkpoints, lengths_to_offsets(block_counts)

    def decode(
        self, data: np.ndarray, bit_positions: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` symbols from each ``bit_positions[i]``, vectorised across blocks."""
        n_steps = int(counts.max(initial=0))
        padded = np.concatenate([data, np.zeros(4 + 3 * n_steps, np.uint8)])
        windows = np.ndarray(len(padded) - 3, ">u4", padded, strides=(1,)).astype(
            np.uint32
        )
        symbols = np.empty((n_steps, len(bit_positions)), self._table.dtype)
        bit_positions = bit_positions.astype(np.int64)
        for step in range(n_steps):
            lookahead = (
                windows[bit_positions >> 3] << (bit_positions & 7)
            ) & 0xFFFFFFFF
            # Clip the index because a single-symbol code covers only half of the bit patterns.
            self._table.take(
                lookahead >> (32 - self._width), mode="clip", out=symbols[step]
            )
            bit_positions += self.lengths[symbols[step]]
        return symbols.T[np.arange(n_steps) < counts[:, None]]
