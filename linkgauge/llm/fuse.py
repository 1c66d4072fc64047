"""Binary fuse filters (Graf and Lemire, "Binary Fuse Filters", 2022).

A filter is built once for a fixed set of 64-bit keys. It uses about nine bits per key, with no
false negatives and a false positive rate of 1/256.
"""

from __future__ import annotations

import math
from itertools import count
from typing import NamedTuple

import numpy as np

from linkgauge.llm.words import splitmix64


class FuseFilter(NamedTuple):
    """A filter that stores each key's fingerprint as the XOR of three cells in consecutive segments."""

    seed: int
    segment_length: int
    cells: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray) -> FuseFilter:
        keys = np.unique(keys)
        # Sizing formulas from the paper for the 3-wise variant.
        n = max(len(keys), 2)
        segment_length = min(1 << int(math.log(n, 3.33) + 2.25), 1 << 18)
        capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
        num_cells = max(math.ceil(capacity / segment_length), 3) * segment_length
        attempts = (
            cls(seed, segment_length, np.zeros(num_cells, np.uint8)) for seed in count()
        )
        return next(attempt for attempt in attempts if attempt._fill(keys))

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        cell_indices, fingerprints = self._locate(keys)
        return np.bitwise_xor.reduce(self.cells[cell_indices], axis=1) == fingerprints

    def _locate(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        segment_hash = splitmix64(splitmix64(keys) + np.uint64(self.seed))
        cell_hash = splitmix64(segment_hash).view(np.int64)
        segment = (
            segment_hash % np.uint64(len(self.cells) // self.segment_length - 2)
        ).view(np.int64)
        offsets = cell_hash[:, None] >> np.array([8, 26, 44]) & self.segment_length - 1
        cell_indices = (segment[:, None] + np.arange(3)) * self.segment_length + offsets
        return cell_indices, cell_hash.astype(np.uint8)

    def _fill(self, keys: np.ndarray) -> bool:
        """Peel keys from singleton cells in rounds, then assign cell values in reverse order.

        Returns False in the rare case that some keys cannot be peeled with this seed.
        """
        cell_indices, fingerprints = self._locate(keys)
        key_counts = np.bincount(cell_indices.ravel(), minlength=len(self.cells))
        # The sum of a cell's key indices identifies the remaining key once only one is left.
        key_index_sums = np.zeros(len(self.cells), np.int64)
        np.add.at(
            key_index_sums, cell_indices.ravel(), np.repeat(np.arange(len(keys)), 3)
        )
        rounds = []
        singletons = np.flatnonzero(key_counts == 1)
        while len(singletons):
            peeled, first_indices = np.unique(
                key_index_sums[singletons], return_index=True
            )
            rounds.append((peeled, singletons[first_indices]))
            affected_cells = cell_indices[peeled].ravel()
            np.subtract.at(key_counts, affected_cells, 1)
            np.subtract.at(key_index_sums, affected_cells, np.repeat(peeled, 3))
            singletons = affected_cells[key_counts[affected_cells] == 1]
        for peeled, target_cells in reversed(rounds):
            current_xor = np.bitwise_xor.reduce(
                self.cells[cell_indices[peeled]], axis=1
            )
            self.cells[target_cells] = fingerprints[peeled] ^ current_xor
        return not key_counts.any()
