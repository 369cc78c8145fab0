"""Test collocation mining against brute-force phrase counts. All texts are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from rosterflow.llm import collocations, phrase_counts
from rosterflow.llm.collocations import CollocationConfig, mine_collocations
from tests.helpers import assert_same_rows, arrow_to_tuples, collect_tuples
from tests.llm.corpus import TextGenerator, sample_rows, table, with_clashing_columns

TEXTS_SCHEMA = pa.schema({"lang": pa.string(), "text": pa.string()})


def make_texts_df(spark, rows):
    return spark.createDataFrame(table(rows, TEXTS_SCHEMA))


def count_phrases(rows):
    counts = defaultdict(Counter)
    for lang, text in rows:
        for clause in re.split(rb"[.,;:!?\x0A-\x0D]", (text or "").encode().lower()):
            words = tuple(clause.split())
            phrases = (
                words[n : n + size]
                for size in (1, 2, 3)
                for n in range(len(words) - size + 1)
            )
            counts["und" if lang is None else lang].update(phrases)
    return counts


def brute_force_collocations(rows, config):
    for lang, counts in count_phrases(rows).items():
        candidates = {
            phrase: count
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= config.min_count
        }
        subphrases = (
            (part, count)
            for phrase, count in candidates.items()
            for part in (phrase[:-1], phrase[1:])
        )
        subsumed = {
            part
            for part, count in subphrases
            if 100 * count >= config.absorbing_percent * counts[part]
        }
        scored = []
        for phrase in candidates.keys() - subsumed:
            count, splits = counts[phrase], [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, left, right = min(
                (10**6 * count * count // (left * right), k, left, right)
                for k, left, right in splits
            )
            scored.append((-score, -count, b" ".join(phrase), left, right))
        total_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        for rank, (score, count, phrase, left, right) in enumerate(
            sorted(scored)[: config.top], 1
        ):
            yield lang, rank, phrase.decode(), -count, left, right, total_words, -score


@pytest.fixture
def expansions(monkeypatch):
    """Capture the trigram counts DataFrame from each round."""
    trigram_dfs = []
    original_triples = phrase_counts.PhraseCounter.triples

    def record_trigrams(*args):
        trigram_dfs.append(original_triples(*args))
        return trigram_dfs[-1]

    monkeypatch.setattr(phrase_counts.PhraseCounter, "triples", record_trigrams)
    return trigram_dfs


def test_bounds_prune_most_trigrams_without_losing_phrases(
    spark, data_root, expansions
):
    generator = TextGenerator(1)
    idioms = [("en", f"{generator.text(2 + n % 2)}. " * (10 + n)) for n in range(90)]
    rows = sample_rows(data_root, "documents", "lang", "text") + idioms
    config = CollocationConfig(top=20)
    assert_same_rows(
        collect_tuples(mine_collocations(make_texts_df(spark, rows), config)),
        brute_force_collocations(rows, config),
    )
    num_trigrams = sum(len(phrase) == 3 for phrase in count_phrases(rows)["en"])
    assert expansions[0].where("lang = 'en'").count() < num_trigrams / 10


def test_search_expands_until_each_language_has_enough_phrases(
    large_scale_spark, expansions
):
    # Each high-scoring bigram is subsumed by a low-scoring trigram, so the first round yields nothing.
    subsumed_rows = [("en", f"the a{n} b{n}. " * 10) for n in range(60)]
    rows = [
        *subsumed_rows,
        ("en", "x y. " * 10 + "x. y. " * 20),
        *(("de", f"c{n} d{n}. " * 12) for n in range(30)),
    ]
    docs_df = make_texts_df(large_scale_spark, rows)
    config = CollocationConfig(top=3)
    assert_same_rows(
        collect_tuples(mine_collocations(docs_df, config)),
        brute_force_collocations(rows, config),
    )
    assert len(expansions) > 1


@pytest.mark.parametrize(
    "selection",
    [CollocationConfig(), CollocationConfig(top=5, min_count=2, absorbing_percent=20)],
)
def test_handles_edge_case_rows_ties_and_frontier_table_collisions(
    spark, monkeypatch, selection
):
    monkeypatch.setattr(collocations, "_MOST_SLOTS", 64)
    monkeypatch.setattr(phrase_counts, "_BYTES_AT_ONCE", 2_000)
    rng = random.Random(2)
    tokens = [
        "a",
        "A",
        "b",
        "É",
        "é",
        "😀",
        "￮",
        "x\xa0y",
        "z\x00",
        *" \t.,;:!?\n\x0b\x0c\r",
    ]
    weights = [9] * 9 + [1] * 12
    langs = ["en", "und", "", None]
    rows = [
        (rng.choice(langs), " ".join(rng.choices(tokens, weights, k=300)))
        for _ in range(60)
    ]
    rows += [
        ("en", None),
        (None, None),
        ("fr", ""),
        ("it", "solo"),
        ("la", "la " * 150_000),
        *[("es", "o sea")] * 10,
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, rows)).selectExpr(
        "*", "1 AS count", "2 AS phrase", "NULL AS doc_id"
    )
    assert_same_rows(
        collect_tuples(mine_collocations(docs_df, selection)),
        brute_force_collocations(rows, selection),
    )


def test_merges_partial_counts_for_hot_key_in_bounded_memory(monkeypatch):
    buffer_sizes = []
    original_merge = phrase_counts._merged
    monkeypatch.setattr(phrase_counts, "_COUNTS_AT_ONCE", 500)
    monkeypatch.setattr(
        phrase_counts,
        "_merged",
        lambda counts: buffer_sizes.append(sum(map(len, counts)))
        or original_merge(counts),
    )
    partial_counts = (
        {"phrases": [f"the\nthe {n % 2}"] * 50, "counts": [[2**31 - 1, 1]] * 50}
        for n in range(200)
    )
    schema = pa.schema({"phrases": pa.string(), "counts": pa.list_(pa.int32())})
    totals = phrase_counts._merge_partial_counts(
        pa.record_batch(batch, schema) for batch in partial_counts
    )
    assert dict(arrow_to_tuples(totals)) == {
        "the": 10_000 * (2**31 - 1),
        "the 0": 5_000,
        "the 1": 5_000,
    }
    assert max(buffer_sizes) <= 600


def test_bucket_can_span_multiple_arrow_batches(spark):
    session = spark.newSession()
    generator = TextGenerator(3)
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "2")
    rows = [
        ("en", f"of the {generator.text(5)}. in spite of {n % 3}") for n in range(70)
    ]
    result_df = mine_collocations(make_texts_df(session, rows).repartition(7))
    assert_same_rows(
        collect_tuples(result_df), brute_force_collocations(rows, CollocationConfig())
    )


def test_scores_are_exact_beyond_64_bits(spark):
    count = 10**15 - 1
    left = 10**15
    right = 10**15 + 1
    rows = [("en", "x y", count), ("en", "x", left), ("en", "y", right)]
    counts_df = spark.createDataFrame(rows, ["lang", "phrase", "count"])
    scored_df = collocations._score_phrases(
        counts_df.where("phrase = 'x y'"), counts_df, words=2
    )
    assert collect_tuples(scored_df) == [("en", "x y", count, left, right, 999_999)]


def test_empty_input_returns_no_rows(spark):
    assert mine_collocations(make_texts_df(spark, [])).isEmpty()
