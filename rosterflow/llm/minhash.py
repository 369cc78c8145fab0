"""Shingle sets and their circulant MinHash signatures (Li and Li, "C-MinHash", ICML 2022)."""

import numpy as np

from rosterflow.llm.hashing import hash_ngrams, mix64, hash_words_64

_NUM_CELLS = 1 << 16
_CELL_SHIFT = np.uint64(48)


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return sorted, distinct shingle hashes after ASCII lowercasing. A text under ``width`` words is one shingle."""
    words = text.lower().split()
    return np.unique(hash_ngrams(hash_words_64(words), min(width, len(words))))


class CirculantMinHash:
    """A MinHash variant that derives all signature coordinates from two permutations.

    The first permutes the 64-bit shingle hashes, distributing them over the cells of a circular array. The second
    ranks the cells and is circularly shifted by one cell per coordinate. Each coordinate is the smallest hash in the
    occupied cell of minimum rank, so two sets agree on it with probability equal to their Jaccard similarity.

    With the defaults, a pair with similarity 0.85 has a one in four million chance of sharing no LSH band.
    """

    def __init__(self, bands: int = 32, rows_per_band: int = 6, seed: int = 0):
        rng = np.random.default_rng(seed)
        self._bands = bands
        self._shifts = np.arange(bands * rows_per_band, dtype=np.uint16)
        self._key = rng.integers(1 << 63, dtype=np.uint64)
        ranks = rng.permutation(_NUM_CELLS).astype(np.uint16)
        self._cell_of_rank = np.argsort(ranks).astype(np.uint16)
        self._ranks = np.concatenate([ranks, ranks[: len(self._shifts) - 1]])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a non-empty shingle set."""
        permuted = np.sort(mix64(shingles ^ self._key))
        cells, first_indices = np.unique(
            (permuted >> _CELL_SHIFT).astype(np.uint16), return_index=True
        )
        shifted_ranks = np.lib.stride_tricks.sliding_window_view(
            self._ranks, len(self._shifts)
        )
        min_rank_cells = (
            self._cell_of_rank[shifted_ranks[cells].min(axis=0)] - self._shifts
        )
        return permuted[first_indices[np.searchsorted(cells, min_rank_cells)]]

    def buckets(self, shingles: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per band, or no keys for an empty set. Sets sharing a key are candidate pairs."""
        if not len(shingles):
            return np.empty(0, np.int64)
        coordinates = mix64(self.signature(shingles) + self._shifts)
        return coordinates.reshape(self._bands, -1).sum(axis=1).view(np.int64)
