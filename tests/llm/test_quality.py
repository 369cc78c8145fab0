"""Tests for the quality classifier on held-out labels and for its components on synthetic data."""

import tracemalloc
import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from rosterflow.llm import jobs
from rosterflow.llm.corpus import read_table
from rosterflow.llm.network import Network, best_temperature, fit_network
from rosterflow.llm.quality import (
    filter_by_quality_score,
    score_quality,
    train_quality_model,
)
from rosterflow.llm.word_vectors import (
    RandomIndexing,
    learn_word_vectors,
    pool_word_vectors,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    numbered,
    edge_case_rows,
    sample_rows,
    table,
    with_clashing_columns,
)

LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_held_out_recall_is_high_for_both_classes(spark, data_root, scale):
    scored = collect_tuples(jobs.quality_scores(spark, str(data_root / scale)))
    labels = dict(sample_rows(data_root, "labels", *LABELS_SCHEMA.names, scale=scale))
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row[3] == label
                    for row in scored
                    if row[1] and labels.get(row[0]) == label
                ]
            )
            >= 0.97
        )


def test_held_out_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    sample_dir = data_root / "sf0.001"
    (tmp_path / "documents.parquet").symlink_to(sample_dir / "documents.parquet")
    flip_expr = "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    read_table(spark, sample_dir, "labels").selectExpr(
        "doc_id", flip_expr
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_same_rows(
        collect_tuples(jobs.quality_scores(spark, tmp_path)),
        collect_tuples(jobs.quality_scores(spark, sample_dir)),
    )


def test_words_in_similar_contexts_have_similar_vectors(spark):
    generator = TextGenerator(11)
    texts = [f"the {pet} sleeps {generator.text(9)}" for pet in ("cat", "dog")] * 30 + [
        "we pay taxes yearly"
    ] * 30
    vectors = learn_word_vectors(numbered(spark, texts).repartition(3))
    cat, dog, taxes = (
        pool_word_vectors(word, vectors)[:64] for word in (b"cat", b"dog", b"taxes")
    )
    assert cat @ dog > 0.9 * cat @ cat and cat @ taxes < 0.4 * cat @ cat
    assert (vectors == learn_word_vectors(numbered(spark, texts[::-1]))).all()


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(12).normal(size=(3000, 2))
    labels = (points.prod(axis=1) > 0).astype(float)
    network = fit_network(points[:2000], labels[:2000])
    assert np.mean((network.probabilities(points[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(13)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < 1 / (1 + np.exp(-logits))
    assert best_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_edge_case_rows(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    labels = [
        (1, 0),
        (2, 0),
        (5, 1),
        (5, 1),
        (7, 1),
        (8, 0),
        (8, 1),
        (4, None),
        (None, 1),
        (99, 0),
    ]
    model = train_quality_model(
        docs_df,
        with_clashing_columns(spark.createDataFrame(table(labels, LABELS_SCHEMA))),
    )
    scored = collect_tuples(score_quality(docs_df, model, 0.3))
    assert [row[0] for row in scored] == [row[0] for row in edge_case_rows()] and all(
        0 <= row[1] <= 1 for row in scored
    )
    assert {(doc_id, predicted) for doc_id, _, predicted in scored} >= {
        (1, 0),
        (2, 0),
        (5, 1),
        (7, 1),
    }
    expected = [
        row
        for row, (_, _, predicted) in zip(collect_tuples(docs_df), scored)
        if predicted
    ]
    assert collect_tuples(filter_by_quality_score(docs_df, model, 0.3)) == expected


def test_empty_input(spark):
    model = train_quality_model(
        make_documents_df(spark, []), spark.createDataFrame(table([], LABELS_SCHEMA))
    )
    assert score_quality(make_documents_df(spark, []), model, 0.3).isEmpty()
    assert collect_tuples(score_quality(numbered(spark, ["anything"]), model, 0.3)) == [
        (0, 0.5, 1)
    ]


def test_vectors_pooling_and_forward_pass_match_reference(spark):
    generator = TextGenerator(29)
    config = RandomIndexing(rows=16, dimensions=6, signs=2)
    texts = [
        generator.choices(["a", "b", "cé", "d", "e", "!!", ","], k=n)
        for n in range(1, 30)
    ]
    rng = np.random.default_rng(config.seed)
    indices = rng.integers(6, size=(2, 16, 2))
    signs = rng.integers(2, size=(2, 16, 2)) * 2 - 1

    def hash_token(token):
        return xxhash.xxh3_64_intdigest(token.encode()) % 16

    contexts, counts = np.zeros((16, 6)), np.zeros(16)
    for tokens in texts:
        for n, token in enumerate(tokens):
            counts[hash_token(token)] += 1
            for side, neighbours in enumerate((tokens[:n][-1:], tokens[n + 1 :][:1])):
                for neighbour, k in product(map(hash_token, neighbours), range(2)):
                    contexts[hash_token(token), indices[side, neighbour, k]] += signs[
                        side, neighbour, k
                    ]
    expected = np.zeros((16, 7))
    for n in np.flatnonzero(counts):
        centred = contexts[n] - counts[n] / counts.sum() * contexts.sum(axis=0)
        expected[n] = (
            np.append(centred / np.linalg.norm(centred), 1)
            * np.log1p(counts[n])
            / np.log1p(counts.max())
        )
    vectors = learn_word_vectors(numbered(spark, map(" ".join, texts)), config)
    assert vectors == pytest.approx(expected, abs=1e-6)

    tokens = texts[-1]
    sums = [
        sum(expected[hash_token(token)] for token in token_group)
        for token_group in (tokens, set(tokens))
    ]
    features = np.array([*sums[0], *sums[1], len(set(tokens))]) / len(tokens)
    assert pool_word_vectors(" ".join(tokens).encode(), vectors) == pytest.approx(
        features, abs=1e-6
    )

    hidden_weights, bias, output_weights = (
        rng.normal(size=shape) for shape in ((15, 4), 4, 4)
    )
    hidden = [
        max(
            0,
            bias[h]
            + sum((x - 0.1) / 2 * hidden_weights[i, h] for i, x in enumerate(features)),
        )
        for h in range(4)
    ]
    network = Network(
        np.full(15, 0.1),
        2.0,
        (hidden_weights, bias, output_weights, 0.5),
        temperature=3.0,
    )
    assert network.probabilities(features) == pytest.approx(
        1 / (1 + np.exp(-(0.5 + sum(hidden * output_weights)) / 3))
    )


def test_word_vectors_are_not_copied_on_driver(spark):
    docs_df = numbered(spark, ["the cat sleeps", "the dog sleeps"])
    vectors = learn_word_vectors(docs_df)
    tracemalloc.start()
    try:
        learn_word_vectors(docs_df)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 2 * vectors.nbytes
