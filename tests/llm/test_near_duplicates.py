"""Test near-duplicate clustering against a brute-force pairwise comparison. All texts are synthetic."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from rosterflow.llm import jobs, near_duplicates
from rosterflow.llm.minhash import CirculantMinHash
from rosterflow.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from rosterflow.llm.rare_shingles import select_candidate_shingles
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    numbered,
    edge_case_rows,
    sample_rows,
    with_clashing_columns,
)


def shingles(text):
    words = (text or "").encode().lower().split()
    return {
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    }


def brute_force_clusters(rows, threshold_percent):
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text, *_ in rows]
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(
        [pair for pair in shingle_sets if pair[1] and pair[0] is not None], 2
    ):
        if 2 * min(len(left), len(right)) > max(
            len(left), len(right)
        ) and not left.isdisjoint(right):
            if 100 * len(left & right) >= threshold_percent * len(left | right):
                min_root, max_root = sorted((components[left_id], components[right_id]))
                components = {
                    node: min_root if root == max_root else root
                    for node, root in components.items()
                }
    return [
        (doc_id, len(doc_shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, doc_shingles in shingle_sets
    ]


def test_sample_corpus_matches_brute_force(spark, data_root):
    groups_df = jobs.near_duplicates(spark, str(data_root / "sf0.01"))
    assert_same_rows(
        collect_tuples(groups_df),
        brute_force_clusters(sample_rows(data_root, "documents", "doc_id", "text"), 85),
    )


def test_handles_dense_clusters_singletons_and_chains_across_small_blocks(
    large_scale_spark,
):
    generator = TextGenerator(1)
    original = generator.text(200)
    chain = [generator.text(100)]
    for _ in range(25):
        chain.append(generator.edited(chain[-1], 1))
    texts = [
        generator.edited(original, generator.choice([0, 1, 1, 2, 3, 4, 8]))
        for _ in range(90)
    ] + chain
    texts += [generator.edited(text, 2) for text in texts[:20]] + [
        generator.text(30) for _ in range(20)
    ]
    generator.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        numbered(large_scale_spark, texts), SimilarityConfig(0.85), block_size=6
    )
    assert_same_rows(
        collect_tuples(groups_df), brute_force_clusters(list(enumerate(texts)), 85)
    )


def test_similarity_threshold_is_inclusive(spark):
    words = TextGenerator(2).words(104)
    texts = [" ".join(words), " ".join(words[:89]), " ".join(words[16:])]
    groups_df = find_near_duplicate_groups(
        numbered(spark, texts), SimilarityConfig(0.85)
    )
    assert sorted(collect_tuples(groups_df)) == [
        (0, 100, 0, True),
        (1, 85, 0, False),
        (2, 84, 2, True),
    ]


def test_short_texts_match_only_when_words_are_identical(spark):
    texts = [
        "a b c",
        "a b b c",
        "A  b\tC",
        "a",
        "a a",
        "a a a",
        "a a a a",
        "a a a a a",
        "a a a a a a",
        "ab c",
    ]
    assert_same_rows(
        collect_tuples(find_near_duplicate_groups(numbered(spark, texts))),
        brute_force_clusters(list(enumerate(texts)), 80),
    )


@pytest.fixture
def tile_sizes(monkeypatch):
    """Capture the number of texts in each tile compared during the test."""
    sizes = []
    original_map_groups = near_duplicates.map_groups

    def record_tile_sizes(df, key, *args):
        sizes.extend(size for _, size in df.groupBy(key).count().collect())
        return original_map_groups(df, key, *args)

    monkeypatch.setattr(near_duplicates, "map_groups", record_tile_sizes)
    return sizes


def test_large_cluster_scales_linearly_with_bounded_tile_size(spark, tile_sizes):
    generator = TextGenerator(3)
    original = generator.text(400)
    groups_df = find_near_duplicate_groups(
        numbered(spark, [generator.edited(original, 1) for _ in range(1500)]),
        block_size=16,
    )
    assert set(collect_tuples(groups_df, "component_id")) == {(0,)}
    assert max(tile_sizes) < 64 and sum(tile_sizes) < 4 * 1500


def test_hot_buckets_from_shared_template_scale_linearly_without_missing_matches(
    spark, tile_sizes
):
    generator = TextGenerator(23)
    template = generator.text(100)
    texts = [
        f"{template} {generator.text(generator.randint(11, 40))}" for _ in range(800)
    ]
    texts += [f"{text} more" for text in texts[::10]] + [
        f"{texts[n % 2]} {generator.text(2)}" for n in range(120)
    ]
    groups_df = find_near_duplicate_groups(
        numbered(spark, texts), SimilarityConfig(0.85), block_size=16
    )
    assert_same_rows(
        collect_tuples(groups_df), brute_force_clusters(list(enumerate(texts)), 85)
    )
    assert sum(tile_sizes) < 4 * len(texts)


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(4, 5), Fraction(1)])
def test_near_duplicates_always_share_a_candidate_shingle(spark, threshold):
    generator = TextGenerator(24)
    word_sets = [
        set(generator.sample("abcdefghijkl", generator.randint(1, 12)))
        for _ in range(150)
    ]
    texts_df = numbered(spark, map(" ".join, word_sets)).selectExpr(
        "doc_id", "binary(text) AS text"
    )
    candidate_shingles = defaultdict(set)
    for doc_id, shingle in collect_tuples(
        select_candidate_shingles(texts_df, 1, threshold), "doc_id", "shingle"
    ):
        candidate_shingles[doc_id].add(shingle)
    similar_pairs = [
        (m, n)
        for (m, a), (n, b) in combinations(enumerate(word_sets), 2)
        if len(a & b) >= threshold * len(a | b)
    ]
    assert similar_pairs and all(
        candidate_shingles[m] & candidate_shingles[n] for m, n in similar_pairs
    )


@pytest.mark.parametrize(("size", "shared"), [(10, 5), (300, 270), (200_000, 100_000)])
def test_minhash_agreement_estimates_jaccard_similarity(size, shared):
    elements = np.random.default_rng(4).integers(
        1 << 63, size=2 * size - shared, dtype=np.uint64
    )
    minhash = CirculantMinHash(bands=250, rows_per_band=4)
    agreement = np.mean(
        minhash.signature(elements[:size]) == minhash.signature(elements[-size:])
    )
    assert agreement == pytest.approx(shared / len(elements), abs=0.05)


def test_handles_edge_case_rows(spark):
    docs_df = with_clashing_columns(make_documents_df(spark, edge_case_rows()))
    assert_same_rows(
        collect_tuples(find_near_duplicate_groups(docs_df)),
        brute_force_clusters(edge_case_rows(), 80),
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_tuples(deduplicated_df, "doc_id"),
        zip([1, 2, 3, 4, 5, 6, 7, 8, None, None]),
    )


def test_blank_row_sharing_id_with_near_duplicate_adds_no_matches(spark):
    text = TextGenerator(22).text(100)
    rows = [(1, None), (1, text), (2, " "), (2, f"{text} more"), (3, "")]
    assert_same_rows(
        collect_tuples(find_near_duplicate_groups(make_documents_df(spark, rows))),
        brute_force_clusters(rows, 80),
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).isEmpty()


def test_tie_break_for_same_id_and_text_is_independent_of_row_order(spark):
    rows = [
        (doc_id, "the same text", f"source {n}")
        for doc_id in (1, None)
        for n in range(9)
    ]
    results = [
        collect_tuples(
            drop_near_duplicates(make_documents_df(spark, ordering).coalesce(1))
        )
        for ordering in (rows, rows[::-1])
    ]
    assert len(results[0]) == 2
    assert_same_rows(*results)
