"""Likelihood ratio of a text under a trusted versus a raw corpus, using hashed n-grams (Xie et al., NeurIPS 2023).

Each corpus is modelled as a multinomial over hash buckets of word unigrams, word bigrams and byte trigrams. Byte
trigrams capture stray symbols and all-caps text even in words that are rare in both corpora.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.columns import utf8
from rosterflow.llm.hashing import hash_ngrams, hash_words_64
from rosterflow.llm.tasks import flat_map_rows

# Weights are fixed-point integers with this many units per nat, so scores do not depend on summation order.
_FIXED_POINT_SCALE = 1 << 20
_MULTIPLIER = np.uint32(0x9E3779B1)
_MAX_BROADCAST_IDS = 1_000_000
# The score floor is estimated in bins of 0.01 nats. Up to _OUTLIER_FRACTION of trusted texts may score below it.
_BINS_PER_NAT = 100
_OUTLIER_FRACTION = 0.01


@dataclass(frozen=True)
class LikelihoodRatio:
    """A model holding the log ratio of trusted to raw probability for each of the ``2 ** bits`` buckets.
    ``floor`` is the score that nearly all trusted texts reach, capped at 0.
    """

    weights: np.ndarray
    bits: int
    floor: float

    @classmethod
    def from_table(cls, table: DataFrame) -> Self:
        """Load a model serialised by ``as_table``."""
        row = table.first()
        return cls(np.frombuffer(row.weights, "<i4"), row.bits, row.floor)

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the model to a single row, so it can be saved and used to score later crawls consistently."""
        row = {
            "weights": self.weights.astype("<i4").tobytes(),
            "bits": self.bits,
            "floor": self.floor,
        }
        return spark.createDataFrame(pa.Table.from_pylist([row]))

    def score(self, text: bytes, word_hashes: np.ndarray) -> float:
        """Return the mean log-likelihood ratio of the text's n-grams in nats, or 0 if it has no n-grams."""
        bucket_ids = buckets(text, word_hashes, self.bits)
        return int(self.weights.take(bucket_ids).sum(dtype=np.int64)) / (
            max(len(bucket_ids), 1) * _FIXED_POINT_SCALE
        )


def buckets(text: bytes, word_hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the hash bucket of each n-gram in a text, given its word hashes."""
    codes = np.frombuffer(text, np.uint8).astype(np.uint32)
    byte_buckets = (codes[:-2] << 16 | codes[1:-1] << 8 | codes[2:]) * _MULTIPLIER >> (
        32 - bits
    )
    word_buckets = np.concatenate(
        [word_hashes, hash_ngrams(word_hashes, 2)]
    ) >> np.uint64(64 - bits)
    return np.concatenate([word_buckets, byte_buckets], dtype=np.intp, casting="unsafe")


def fit_likelihood_ratio(
    trusted: DataFrame, raw: DataFrame, bits: int = 18, prior: float = 5.0
) -> LikelihoodRatio:
    """Fit the model on the n-gram counts of both ``text`` columns. Only per-task partial counts are shuffled.

    Raw counts are scaled to the trusted total, and both are smoothed by adding ``prior`` to each bucket, so sparse
    buckets get small weights. If either input has no text, all weights are 0. Null texts are treated as empty, long
    texts are not truncated, duplicate rows are all counted, and other columns are ignored.
    """
    observed = _count_ngrams(trusted, bits)
    raw_counts = _count_ngrams(raw, bits)
    expected = (
        raw_counts * (observed.sum() / raw_counts.sum())
        if raw_counts.any()
        else observed
    )
    weights = np.rint(
        np.log((observed + prior) / (expected + prior)) * _FIXED_POINT_SCALE
    ).astype(np.int32)
    return LikelihoodRatio(
        weights, bits, _estimate_score_floor(trusted, observed, expected, bits, prior)
    )


def select_trusted_texts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Select the ``text`` of rows whose ``doc_id`` is labelled with ``quality`` 1 and has no conflicting label.

    Nulls never match. Up to a million ids are broadcast to avoid shuffling the texts.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_and(F.col("quality") == 1).alias("is_good")
    )
    ids = doc_labels.where("is_good").select("doc_id")
    can_broadcast = ids.count() <= _MAX_BROADCAST_IDS
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(ids) if can_broadcast else ids, "doc_id", "left_semi")
        .select("text")
    )


def _count_ngrams(docs: DataFrame, bits: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << bits, np.int64)
        for text in (text.as_py() for batch in batches for text in batch.column(0)):
            np.add.at(counts, buckets(text, hash_words_64(text.split()), bits), 1)
        yield pa.record_batch(
            {"bucket": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = docs.select(utf8()).mapInArrow(
        count_partition, "bucket bigint, count bigint"
    )
    bucket_ids, sums = partial_counts.groupBy("bucket").sum("count").toArrow().columns
    totals = np.zeros(1 << bits, np.int64)
    totals[bucket_ids.to_numpy()] = sums.to_numpy()
    return totals


def _estimate_score_floor(
    trusted: DataFrame,
    observed: np.ndarray,
    expected: np.ndarray,
    bits: int,
    prior: float,
) -> float:
    """Estimate the floor from leave-one-out scores of the trusted texts, which approximate those of unseen good texts.

    A language or topic that is rarer in the trusted corpus than in the raw one scores below 0 regardless of quality.
    """
    broadcast_counts = trusted.sparkSession.sparkContext.broadcast(
        np.column_stack([observed, expected])
    )
    total = observed.sum()

    def bin_score(text: bytes) -> Iterator[tuple]:
        bucket_ids, counts = np.unique(
            buckets(text, hash_words_64(text.split()), bits).astype(np.int32),
            return_counts=True,
        )
        if n_ngrams := counts.sum():
            observed_counts, expected_counts = broadcast_counts.value.take(
                bucket_ids, axis=0
            ).T
            ratios = (observed_counts - counts + prior) / (
                expected_counts * (1 - n_ngrams / total) + prior
            )
            yield (
                math.floor((np.log(ratios) * counts).sum() / n_ngrams * _BINS_PER_NAT),
            )

    histogram = sorted(
        flat_map_rows(trusted.select(utf8()), bin_score, "step int")
        .groupBy("step")
        .count()
        .collect()
    )
    cumulative = np.cumsum([n_texts for _, n_texts in histogram])
    return (
        min(
            0,
            histogram[np.argmax(cumulative > _OUTLIER_FRACTION * cumulative[-1])].step,
        )
        / _BINS_PER_NAT
        if histogram
        else 0.0
    )
