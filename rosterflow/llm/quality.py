"""A quality classifier: random-indexing word vectors, pooled per document, then a calibrated two-layer network.

The word vectors are learned from the whole corpus without labels. The network is fitted on a bounded sample of labelled
documents. Scoring reads each text once and requires no shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.columns import utf8
from rosterflow.llm.network import Network, fit_network
from rosterflow.llm.tasks import map_rows
from rosterflow.llm.word_vectors import (
    RandomIndexing,
    learn_word_vectors,
    pool_word_vectors,
)


@dataclass(frozen=True)
class QualityModel:
    """Word vectors and the network trained on them. ``RandomIndexing`` determines their size: 8.5 MB by default."""

    vectors: np.ndarray
    network: Network

    def score(self, spark: SparkSession, text_col: str = "text") -> Column:
        """Return the probability that ``text_col`` is high quality. Null counts as empty; text is not truncated."""
        broadcast_vectors = spark.sparkContext.broadcast(self.vectors)
        network = self.network

        def predict_probabilities(texts: pa.Array) -> pa.Array:
            features = (
                pool_word_vectors(text.as_py(), broadcast_vectors.value)
                for text in texts
            )
            return pa.array(map(network.probabilities, features), pa.float64())

        return F.arrow_udf(predict_probabilities, "double")(utf8(text_col))


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 20_000,
    vector_config: RandomIndexing = RandomIndexing(),
) -> QualityModel:
    """Train a model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` of 0 or 1).

    The network is fitted on at most ``max_examples`` labelled documents, sampled by id hash. Text is its only input.

    Labels are dropped if they are null, have no id or matching document, or conflict. Duplicate rows produce one
    example. Unless both classes are present (for example, with empty input), every text gets the same score: the
    smoothed proportion of label 1. Other columns are ignored.
    """
    vectors = learn_word_vectors(docs, vector_config)
    network = fit_network(
        *_collect_training_examples(docs, labels, vectors, max_examples),
        vector_config.seed,
    )
    # Arrow would otherwise hold the collected tables' memory for the lifetime of the application.
    pa.default_memory_pool().release_unused()
    return QualityModel(vectors, network)


def _collect_training_examples(
    docs: DataFrame, labels: DataFrame, vectors: np.ndarray, max_examples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample labelled documents and collect their pooled features and labels to the driver."""
    broadcast_vectors = docs.sparkSession.sparkContext.broadcast(vectors)
    mean_labels = (
        labels.where(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    valid_labels = mean_labels.where(F.col("label").isin(0, 1)).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = (
        valid_labels.withColumn("lot", F.xxhash64("doc_id"))
        .orderBy("lot")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", utf8().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = map_rows(
        texts.groupBy("lot", "label").agg(F.min("text")),
        lambda id_hash, label, text: (
            id_hash,
            label,
            pool_word_vectors(text, broadcast_vectors.value),
        ),
        "lot bigint, label double, features array<float>",
    )
    table = examples.toArrow().sort_by("lot")
    broadcast_vectors.destroy()
    features = (
        table["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(pool_word_vectors(b"", vectors)))
    )
    return features, table["label"].to_numpy()


def score_quality(docs: DataFrame, model: QualityModel, threshold: float) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 at or above ``threshold``) for every row, regardless of id.

    Null text is scored as empty, and long text is not truncated. Duplicate rows are preserved. Empty input returns no
    rows. Other columns are ignored.
    """
    scored = docs.select("doc_id", model.score(docs.sparkSession).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Keep the rows that score at least ``threshold``, preserving all columns.

    Rows are scored on their text as in ``score_quality``, so duplicates get the same result. Columns may have any names.
    """
    return docs.where(model.score(docs.sparkSession) >= threshold)
