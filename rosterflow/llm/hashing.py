"""Hashes of words and of runs of words, computed with NumPy inside tasks."""

from collections.abc import Callable, Sequence

import numpy as np
import xxhash

# The constants of SplitMix64.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A fixed pseudo-random permutation of the unsigned 64-bit numbers."""
    values = (values ^ (values >> np.uint64(30))) * _MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_words_64(words: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash per word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def hash_words_128(words: Sequence[bytes]) -> np.ndarray:
    """A 128-bit hash per word, as rows of two numbers."""
    return np.frombuffer(
        b"".join(map(xxhash.xxh3_128_digest, words)), np.uint64
    ).reshape(-1, 2)


def sliding_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Reduce every run of ``width`` values in log2(width) steps, each of which combines two runs that may overlap."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of every run of ``width`` consecutive words, given the words' hashes. The width is part of it."""
    return sliding_reduce(
        hashes, width, lambda left, right: mix64(left * _GOLDEN_GAMMA + right)
    ) ^ np.uint64(width)
