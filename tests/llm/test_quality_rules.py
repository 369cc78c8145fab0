"""Tests for the quality rules against reference counts and held-out labels. Texts defined here are synthetic."""

import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from rosterflow.llm import jobs, quality_rules
from rosterflow.llm.corpus import read_table
from rosterflow.llm.hashing import hash_words_64
from rosterflow.llm.likelihood_ratio import (
    buckets,
    select_trusted_texts,
    fit_likelihood_ratio,
)
from rosterflow.llm.quality_rules import (
    COUNT_COLUMNS,
    QualityRules,
    apply_quality_rules,
    filter_by_quality_rules,
)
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


def reference_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [tuple(words[n : n + 8]) for n in range(len(words) - 7)]
    window_counts = Counter(windows)
    n_repeated = len(
        {
            n + k
            for n, window in enumerate(windows)
            if window_counts[window] > 1
            for k in range(8)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
    )
    return *counts, n_repeated, len(words) < 20 or 100 * n_repeated > 30 * len(words)


def ngrams(text):
    encoded, words = text.encode(), split_words(text)
    return [
        *words,
        *zip(words, words[1:]),
        *(encoded[n : n + 3] for n in range(len(encoded) - 2)),
    ]


def test_counts_match_reference_on_sample_and_edge_case_rows(spark, data_root):
    rng = random.Random(0)
    generator = TextGenerator(0)
    tokens = ["a", "a", "a", "é😀", "#|", "\n", "\r\n", "\xa0", "\x1c", " \x0b"]
    passage = generator.text(9)
    boundary_texts = [
        generator.text(19),
        generator.text(20),
        *(f"{passage} {generator.text(n)} {passage}" for n in (41, 42)),
    ]
    synthetic_texts = [
        *boundary_texts,
        "a " * 8,
        "a " * 9,
        *(" ".join(rng.choices(tokens, k=n)) for n in range(150)),
    ]
    rows = [
        *edge_case_rows(),
        *sample_rows(data_root, "documents", "doc_id", "text"),
        *enumerate(synthetic_texts),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "0 AS n_words", "0 AS kept"
    )
    verdicts_df = apply_quality_rules(docs_df, fit_likelihood_ratio(docs_df, docs_df))
    expected = [
        (row[0], *(counts := reference_counts(row[1])), not counts[-1], 0.0)
        for row in rows
    ]
    assert verdicts_df.columns == [
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        "kept",
        "score",
    ]
    assert_same_rows(collect_tuples(verdicts_df), expected)


def test_hash_collisions_are_not_counted_as_repeats():
    words = TextGenerator(0).text(30).encode().split()
    assert quality_rules._count_words_in_repeats(words, np.zeros(30, np.uint64), 8) == 0


def test_score_matches_mean_multinomial_log_likelihood_ratio(spark):
    trusted, spam = ["the cat sat on the mat", "the dog sat too"] * 20, [
        "BUY ### NOW ###",
        "the $$$ cat",
    ] * 9
    trusted_counts, raw_counts = (
        Counter(gram for text in texts for gram in ngrams(text))
        for texts in (trusted, trusted + spam)
    )
    texts = [*dict.fromkeys(trusted + spam), "unheard of"]
    used_buckets = {
        bucket
        for text in texts
        for bucket in buckets(text.encode(), hash_words_64(text.encode().split()), 22)
    }
    assert len(used_buckets) == len({gram for text in texts for gram in ngrams(text)})

    def reference_score(text):
        ratios = [
            (trusted_counts[gram] + 5)
            / (raw_counts[gram] * trusted_counts.total() / raw_counts.total() + 5)
            for gram in ngrams(text)
        ]
        return sum(map(math.log, ratios)) / len(ratios)

    model = fit_likelihood_ratio(
        numbered(spark, trusted),
        numbered(spark, trusted + spam).repartition(5),
        bits=22,
    )
    scores = dict(
        collect_tuples(
            apply_quality_rules(numbered(spark, texts), model), "doc_id", "score"
        )
    )
    assert [scores[n] for n in range(len(texts))] == pytest.approx(
        [reference_score(text) for text in texts], abs=1e-6
    )
    at_threshold_df = apply_quality_rules(
        numbered(spark, texts),
        replace(model, floor=scores[3]),
        QualityRules(1, margin=0),
    )
    assert dict(collect_tuples(at_threshold_df, "doc_id", "kept")) == {
        0: True,
        1: True,
        2: False,
        3: True,
        4: True,
    }


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_verdicts_agree_with_held_out_labels(spark, data_root, scale):
    docs_df, labels_df = (
        read_table(spark, str(data_root / scale), name)
        for name in ("documents", "labels")
    )
    model = fit_likelihood_ratio(
        select_trusted_texts(docs_df, labels_df.where("doc_id % 2 = 0")), docs_df
    )
    eval_df = (
        apply_quality_rules(docs_df, model)
        .where("NOT base_failed")
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
    )
    confusion_matrix = Counter(collect_tuples(eval_df, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_trusted_texts_have_only_positive_labels(spark):
    label_rows = [(0, 1), (0, 1), (1, 1), (1, 0), (2, None), (None, 1), (9, 1)]
    labels_df = spark.createDataFrame(
        label_rows, "doc_id bigint, quality int"
    ).selectExpr("*", "'extra' AS text")
    docs_df = make_documents_df(
        spark, [(0, "good"), (1, "disputed"), (2, "unknown"), (None, "nameless")]
    )
    assert collect_tuples(
        select_trusted_texts(docs_df.selectExpr("*", "0 AS quality"), labels_df)
    ) == [("good",)]


def test_falls_back_to_count_rules_when_trusted_or_raw_corpus_is_empty(spark):
    docs_df = numbered(spark, [TextGenerator(0).text(30), "short"])
    empty_df = make_documents_df(spark, [])
    for model in (
        fit_likelihood_ratio(empty_df, docs_df),
        fit_likelihood_ratio(docs_df, empty_df),
    ):
        verdicts = collect_tuples(
            apply_quality_rules(docs_df, model), "doc_id", "kept", "score"
        )
        assert sorted(verdicts) == [(0, True, 0), (1, False, 0)]
    assert apply_quality_rules(
        empty_df, fit_likelihood_ratio(empty_df, empty_df)
    ).isEmpty()


def test_filter_runs_per_row_without_shuffle_and_preserves_columns(spark):
    good, spam = (
        " ".join(f"{word} {n}" for n in range(30)) for word in ("the garden", "$$$ BUY")
    )
    model = fit_likelihood_ratio(
        numbered(spark, [good] * 20), numbered(spark, [good, spam] * 20)
    )
    rows = [*edge_case_rows(), (9, good, None), (9, spam, None)]
    docs_df = with_clashing_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "'no' AS kept", "0 AS n_words"
    )
    passing_df = filter_by_quality_rules(docs_df, model)
    assert passing_df.columns == docs_df.columns
    expected = [
        row
        for row in collect_tuples(docs_df)
        if row[1] != spam and not reference_counts(row[1])[-1]
    ]
    assert_same_rows(collect_tuples(passing_df), expected)
    plan = passing_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and plan.count("measures(") == 1
    assert filter_by_quality_rules(make_documents_df(spark, []), model).isEmpty()


def test_saved_model_gives_same_verdicts_on_unlabelled_crawl(
    spark, data_root, tmp_path
):
    sample_dir = str(data_root / "sf0.01")
    crawl_dir = str(tmp_path / "later")
    model_dir = str(tmp_path / "model")
    verdicts = [
        row
        for row in collect_tuples(jobs.quality_verdicts(spark, sample_dir))
        if row[0] % 2
    ]
    jobs.quality_verdicts(spark, sample_dir, model_dir=model_dir)
    read_table(spark, sample_dir, "documents").where("doc_id % 2 != 0").write.parquet(
        f"{crawl_dir}/documents.parquet"
    )
    assert_same_rows(
        collect_tuples(jobs.quality_verdicts(spark, crawl_dir, model_dir=model_dir)),
        verdicts,
    )
    passing_df = jobs.passing_documents(spark, crawl_dir, model_dir=model_dir)
    assert_same_rows(
        collect_tuples(passing_df, "doc_id"), [row[:1] for row in verdicts if row[-2]]
    )
