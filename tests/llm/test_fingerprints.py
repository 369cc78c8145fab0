"""Test fingerprints against the generalised Jaccard similarity they estimate. All texts are synthetic."""

import math
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rosterflow.llm import fingerprints, jobs
from rosterflow.llm.fingerprints import fingerprint_documents, fingerprint_similarity
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    numbered,
    edge_case_rows,
    sample_rows,
    with_clashing_columns,
    split_words,
)

# Term frequency vectors for pairs of texts over a shared vocabulary.
WORD_COUNT_PAIRS = [
    ((1,), (4,)),
    ((10, 1), (1, 10)),
    ((1, 1, 1, 0), (0, 1, 1, 1)),
    ((50, 3, 2, *[1] * 40), (35, 9, 0, *[1] * 40)),
]


def test_sample_collision_rate_matches_generalised_jaccard_similarity(spark):
    generator, texts = TextGenerator(20), []
    for n in range(100 * len(WORD_COUNT_PAIRS)):
        words = [f"{word}{n}" for word in generator.words(43)]
        texts += [
            " ".join(Counter(dict(zip(words, counts))).elements())
            for counts in WORD_COUNT_PAIRS[n % len(WORD_COUNT_PAIRS)]
        ]
    pairs = fingerprint_documents(numbered(spark, texts)).groupBy(
        F.floor(F.col("doc_id") / 2).alias("pair")
    )
    rows = collect_tuples(
        pairs.agg(fingerprint_similarity(F.min("fingerprint"), F.max("fingerprint")))
        .orderBy("pair")
        .drop("pair")
    )
    for (left, right), estimates in zip(
        WORD_COUNT_PAIRS, np.reshape(rows, (-1, len(WORD_COUNT_PAIRS))).T
    ):
        similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
        assert estimates.mean() == pytest.approx(similarity, abs=0.02)
        assert estimates.std() == pytest.approx(
            np.sqrt(similarity * (1 - similarity) / 64), rel=0.25
        )


def test_term_pruning_does_not_change_fingerprints(spark, data_root, monkeypatch):
    baseline = collect_tuples(jobs.document_fingerprints(spark, data_root / "sf0.001"))
    monkeypatch.setattr(fingerprints, "_HORIZON", 2000.0)
    assert_same_rows(
        collect_tuples(jobs.document_fingerprints(spark, data_root / "sf0.001")),
        baseline,
    )
    texts = dict(sample_rows(data_root, "documents", "doc_id", "text", scale="sf0.001"))
    assert len(
        {(texts[doc_id], fingerprint) for doc_id, fingerprint in baseline}
    ) == len(set(texts.values()))


def reference_fingerprint(text, num_samples):
    """Compute a fingerprint without pruning any terms. As in Spark, each hash is seeded with the previous one."""

    def hash_int64(value, seed=42):
        return xxhash.xxh64_intdigest(value.to_bytes(8, "little"), seed)

    def draw_sample(term, weight, sample):
        extra_bits = hash_int64(seed := hash_int64(term ^ sample))
        u = [
            ((seed >> 16 * n & 0xFFFF) + ((extra_bits >> 11 * n & 0x7FF) + 0.5) / 2**11)
            / 2**16
            for n in range(4)
        ]
        r = -math.log(u[0] * u[1])
        c = -math.log(u[2] * u[3])
        b = (extra_bits >> 44) / 2**20
        t = math.floor(math.log(weight) / r + b)
        return c / math.exp(r * (t - b + 1)), hash_int64(t, extra_bits) % 2**16

    weights = Counter(
        xxhash.xxh64_intdigest(word.encode(), 42) for word in split_words(text)
    ) or {0: 1}
    return "".join(
        f"{min(draw_sample(*term, sample) for term in weights.items())[1]:04x}"
        for sample in range(num_samples)
    )


@pytest.mark.parametrize(
    ("horizon", "samples"), [(fingerprints._HORIZON, 64), (0.2, 3)]
)
def test_fingerprints_match_reference_even_beyond_pruning_threshold(
    spark, monkeypatch, horizon, samples
):
    monkeypatch.setattr(fingerprints, "_HORIZON", horizon)
    generator = TextGenerator(25)
    texts = [
        "w31264054",
        "",
        *(
            " ".join(generator.choices(generator.words(n), k=3 * n))
            for n in range(1, 30)
        ),
    ]
    actual = collect_tuples(
        fingerprint_documents(numbered(spark, texts), samples=samples)
    )
    assert_same_rows(
        actual,
        [(n, reference_fingerprint(text, samples)) for n, text in enumerate(texts)],
    )


def test_handles_edge_case_rows(spark):
    result_df = fingerprint_documents(
        with_clashing_columns(make_documents_df(spark, edge_case_rows())),
        ["doc_id", "text", "hashes"],
        16,
    )
    rows = collect_tuples(result_df)
    assert_same_rows([row[:2] for row in rows], {row[:2] for row in edge_case_rows()})
    words_and_fingerprints = {
        (tuple(split_words(text)), fingerprint) for _, text, _, fingerprint in rows
    }
    assert (
        len(words_and_fingerprints)
        == len(dict(words_and_fingerprints))
        == len({row[3] for row in rows if len(row[3]) == 64})
    )


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
