"""Word vectors trained by random indexing (Sahlgren, 2005) and pooled into one vector per document.

Each token has a fixed sparse *index vector* with a few random +1/-1 entries. Its *word vector* is the sum of its
neighbours' index vectors over the whole corpus, so tokens with similar contexts get similar vectors. Tokens are hashed
into a fixed number of buckets, which bounds the table size regardless of the vocabulary size.
"""

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rosterflow.llm.columns import utf8
from rosterflow.llm.hashing import hash_words_64

# Punctuation runs and line breaks are tokens too, because they signal low-quality text as much as words do.
_TOKEN = re.compile(rb"[\w\x80-\xff]+|[^\w\s\x80-\xff]+|\n")
_TEXT_BATCH_SIZE = 512
_ROW_BATCH_SIZE = 512


@dataclass(frozen=True)
class RandomIndexing:
    """Random indexing settings: the word vector table size and the number of +1/-1 entries per index vector."""

    rows: int = 1 << 15
    dimensions: int = 64
    signs: int = 4
    seed: int = 0


def learn_word_vectors(
    docs: DataFrame, config: RandomIndexing = RandomIndexing()
) -> np.ndarray:
    """Train the word vector table on the documents' ``text``. The last column holds the scaled log token frequency.

    Each task accumulates integer sums in a single table, so the result does not depend on partitioning.
    """
    sum_columns = [f"sum{i}" for i in range(config.dimensions + 1)]

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = _sum_context_vectors((batch.column(0) for batch in batches), config)
        used_buckets = np.flatnonzero(sums[:, -1])
        yield pa.record_batch(
            [used_buckets, *np.ascontiguousarray(sums[used_buckets].T)],
            ["row", *sum_columns],
        )

    partial_sums = docs.select(utf8()).mapInArrow(
        compute_partial_sums,
        ", ".join(f"{name} bigint" for name in ["row", *sum_columns]),
    )
    return _normalise_vectors(
        partial_sums.groupBy("row").sum(*sum_columns).toArrow(), config
    )


def pool_word_vectors(text: bytes, vectors: np.ndarray) -> np.ndarray:
    """Concatenate the word vectors pooled over all tokens and over distinct tokens, and the distinct-token ratio.

    Both pooled sums are divided by the total token count.
    """
    hashes = _token_hashes(text)
    unique_hashes, counts = np.unique(hashes, return_counts=True)
    weights = np.stack([counts, np.ones_like(counts)]).astype(np.float32) / max(
        len(hashes), 1
    )
    return np.append(
        weights @ vectors[unique_hashes % np.uint64(len(vectors))], weights[1].sum()
    )


def _token_hashes(text: bytes) -> np.ndarray:
    return hash_words_64(_TOKEN.findall(text))


def _sum_context_vectors(
    text_arrays: Iterator[pa.Array], config: RandomIndexing
) -> np.ndarray:
    """Sum neighbour index vectors and count tokens per bucket. Left and right contexts use separate index vectors."""
    rng = np.random.default_rng(config.seed)
    shape = (2, config.rows, config.signs)
    indices = rng.integers(config.dimensions, size=shape)
    signs = rng.integers(2, size=shape) * 2 - 1
    sums = np.zeros((config.rows, config.dimensions + 1), np.int64)
    for text_array in text_arrays:
        for start in range(0, len(text_array), _TEXT_BATCH_SIZE):
            texts = text_array.slice(start, _TEXT_BATCH_SIZE).to_pylist()
            token_ids = [
                (_token_hashes(text) % np.uint64(config.rows)).astype(np.int64)
                for text in texts
            ]
            sums[:, -1] += np.bincount(np.concatenate(token_ids), minlength=config.rows)
            left_ids = np.concatenate([t[:-1] for t in token_ids])
            right_ids = np.concatenate([t[1:] for t in token_ids])
            for side, (target_ids, context_ids) in enumerate(
                [(right_ids, left_ids), (left_ids, right_ids)]
            ):
                flat_indices = target_ids[:, None] * sums.shape[1] + indices[side].take(
                    context_ids, axis=0
                )
                np.add.at(
                    sums.ravel(),
                    flat_indices.ravel(),
                    signs[side].take(context_ids, axis=0).ravel(),
                )
    return sums


def _normalise_vectors(sums: pa.Table, config: RandomIndexing) -> np.ndarray:
    """Mean-centre and L2-normalise the vectors, then down-weight rare tokens, whose vectors are mostly noise.

    The sums are processed in batches, so the driver holds no intermediate copies of the whole table.
    """
    *context_totals, total_tokens = (
        float(column.to_numpy().sum()) for column in sums.columns[1:]
    )
    max_log_count = max(np.log1p(sums.columns[-1].to_numpy().max(initial=0)), 1)
    vectors = np.zeros((config.rows, config.dimensions + 1), np.float32)
    for batch in sums.to_batches(_ROW_BATCH_SIZE):
        buckets, *context_sums, counts = (column.to_numpy() for column in batch.columns)
        centred = np.column_stack(context_sums) - np.outer(
            counts, context_totals
        ) / max(total_tokens, 1)
        log_frequency = np.log1p(counts[:, None]) / max_log_count
        unit_vectors = centred / np.maximum(
            np.linalg.norm(centred, axis=1, keepdims=True), 1e-9
        )
        vectors[buckets] = np.hstack([unit_vectors * log_frequency, log_frequency])
    return vectors
