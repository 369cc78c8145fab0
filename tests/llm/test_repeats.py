"""Tests for repeated-passage removal against a brute-force window count. The texts are synthetic."""

import hashlib
from collections import Counter

import pytest

from rosterflow.llm import jobs
from rosterflow.llm.repeats import WindowConfig, remove_repeated_passages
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

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "text")


def brute_force_remove_repeats(rows, window_size):
    docs = [(doc_id, split_words(text)) for doc_id, text, *_ in rows]
    windows = [
        [
            " ".join(words[n : n + window_size])
            for n in range(len(words) - window_size + 1)
        ]
        for _, words in docs
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, words), doc_windows in zip(docs, windows):
        removed = {
            n + offset
            for n, window in enumerate(doc_windows)
            if counts[window] > 1
            for offset in range(window_size)
        }
        yield doc_id, len(words), len(removed), " ".join(
            word for n, word in enumerate(words) if n not in removed
        )


def test_sample_corpus_matches_brute_force(spark, data_root):
    expected = brute_force_remove_repeats(
        sample_rows(data_root, "documents", "doc_id", "text"), 35
    )
    expected_hashed = [
        (*counts, hashlib.sha256(text.encode()).hexdigest())
        for *counts, text in expected
    ]
    assert_same_rows(
        collect_tuples(jobs.repeated_passages(spark, str(data_root / "sf0.01"))),
        expected_hashed,
    )


@pytest.mark.parametrize(
    "windows",
    [
        WindowConfig(1, 8),
        WindowConfig(11, 3),
        WindowConfig(12, 12),
        WindowConfig(14, 10),
    ],
)
def test_overlapping_repeats_match_brute_force(spark, windows):
    generator = TextGenerator(5)
    texts = [
        " ".join(generator.choices("ab", k=generator.randrange(80))) for _ in range(60)
    ] + ["c " * 15, "d " * 11]
    result_df = remove_repeated_passages(numbered(spark, texts), windows)
    assert_same_rows(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force_remove_repeats(list(enumerate(texts)), windows.words),
    )


def test_removes_all_occurrences_only_when_passage_spans_full_window(spark):
    generator = TextGenerator(6)
    long = generator.text(35)
    short = generator.text(34)
    texts = [f"A {long} B {short} C", f"{short} D\n{long}\tE {long}", long.upper()]
    actual = collect_tuples(
        remove_repeated_passages(numbered(spark, texts)).orderBy("doc_id"),
        "text",
        "spans",
    )
    assert actual == [
        (f"A B {short} C", ((1, 36),)),
        (f"{short} D E", ((35, 70), (71, 106))),
        (long.upper(), ()),
    ]


def test_edge_case_rows(spark):
    result_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    )
    assert_same_rows(
        collect_tuples(result_df, *RESULT_COLUMNS),
        brute_force_remove_repeats(edge_case_rows(), 35),
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).isEmpty()
