"""Test detection of injected benchmark contamination, and SimHash against its definition. All texts are synthetic."""

import math
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rosterflow.llm import decontamination, jobs
from rosterflow.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
)
from rosterflow.llm.simhash import HammingIndex, with_simhash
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

ITEMS_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})


def make_benchmark_df(spark, rows):
    return spark.createDataFrame(table(rows, ITEMS_SCHEMA))


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def test_sample_corpus_matches_brute_force(spark, data_root):
    def build_shingles(rows):
        tokenized = [(n, re.findall(r"[^\W_]+", text.lower())) for n, text in rows]
        return [
            (n, set(zip(*(words[offset:] for offset in range(5)))))
            for n, words in tokenized
        ]

    items = build_shingles(sample_rows(data_root, "benchmark", "item_id", "text"))
    expected = [
        (
            doc_id,
            [
                item_id
                for item_id, item_shingles in items
                if len(item_shingles & doc_shingles) >= 0.8 * len(item_shingles)
            ],
        )
        for doc_id, doc_shingles in build_shingles(
            sample_rows(data_root, "documents", "doc_id", "text")
        )
    ]
    result_df = jobs.benchmark_contamination(spark, str(data_root / "sf0.01"))
    assert any(ids for _, ids in expected)
    assert_same_rows(
        collect_tuples(result_df.drop("similarity")),
        [(doc_id, bool(ids), ids) for doc_id, ids in expected],
    )


@pytest.mark.parametrize("index_rows", [1_000_000, 100])
def test_broadcast_and_shuffle_joins_find_items_of_any_length_at_any_offset(
    large_scale_spark, index_rows
):
    generator = TextGenerator(16)
    items = {
        length: f"{length}{generator.text(length)}"
        for length in (*range(1, 32), 43, 44, 68, 69, 400)
    }
    cases = [(length, offset) for length in items for offset in range(12)]
    texts = [
        f"{generator.text(offset)} {items[length]} {generator.text(offset % 3)}"
        for length, offset in cases
    ]
    texts += [" ".join(reversed(items[length].split())) for length in range(2, 6)]
    docs_df = numbered(large_scale_spark, texts)
    benchmark_df = make_benchmark_df(large_scale_spark, items.items())
    matches_df = find_benchmark_matches(
        docs_df, benchmark_df, index_rows=index_rows
    ).drop("text_hash")
    assert_same_rows(
        collect_tuples(matches_df),
        [(n, length, 1.0, offset) for n, (length, offset) in enumerate(cases)],
    )


def test_finds_embedded_items_in_scripts_without_spaces(spark):
    generator = TextGenerator(26)
    scripts = (range(0x4E00, 0x9FA0), range(0x0E01, 0x0E3A), range(0x3041, 0x3094))

    def generate_text(script, length):
        return "".join(map(chr, generator.choices(script, k=length)))

    items = [
        (script, generate_text(script, length))
        for script in scripts
        for length in (4, 9, 40)
    ]
    texts = [
        generate_text(script, 7) + item + generate_text(script, 5)
        for script, item in items
    ]
    docs_df = numbered(
        spark, [*texts, *(generate_text(script, 200) for script in scripts)]
    )
    matches_df = find_benchmark_matches(
        docs_df, make_benchmark_df(spark, enumerate(item for _, item in items))
    ).drop("text_hash")
    assert_same_rows(
        collect_tuples(matches_df), [(n, n, 1.0, 7) for n in range(len(items))]
    )


def test_large_benchmark_matches_idf_weighted_reference_and_fingerprints_inputs_once(
    spark, monkeypatch
):
    generator = TextGenerator(27)
    calls = []
    original_fingerprinted = decontamination._fingerprinted
    monkeypatch.setattr(
        decontamination,
        "_fingerprinted",
        lambda *args: calls.append(1) or original_fingerprinted(*args),
    )
    template = generator.text(9)
    items = [f"{template * (n % 2)} {generator.text(45)}" for n in range(1_500)]
    texts = [
        f"{generator.text(n)} {generator.edited(items[n], n % 3 > 0)} {generator.text(9)}"
        for n in range(40)
    ]

    def build_shingles(text):
        return set(zip(*(text.split()[offset:] for offset in range(5))))

    item_frequency = Counter(
        shingle for item in items for shingle in build_shingles(item)
    )

    def sum_idf(shingles):
        return sum(
            math.log1p(len(items) / item_frequency[shingle]) for shingle in shingles
        )

    similarities = [
        sum_idf(build_shingles(item) & build_shingles(text))
        / sum_idf(build_shingles(item))
        for item, text in zip(items, texts)
    ]
    matches_df = find_benchmark_matches(
        numbered(spark, [*texts, generator.text(99)]),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert_same_rows(
        collect_tuples(matches_df, "doc_id", "item_id", "similarity"),
        [(n, n, s) for n, s in enumerate(similarities)],
    )
    assert len(calls) == len(["items", "documents"])


def test_larger_corpus_uses_longer_keys_with_fewer_collisions(spark):
    indexes = [
        HammingIndex().suited_to(num_queries, filed=1_000_000)
        for num_queries in (10**7, 10**8, 10**10)
    ]
    assert [index.blocks for index in indexes] == [5, 4, 3] and indexes[
        -1
    ].meeting_rate < 0.001
    fingerprints_df = spark.range(4_000).select("id", F.xxhash64("id").alias("bits"))
    for index in indexes:
        entries_df = fingerprints_df.where("id < 200").select(
            F.explode(index.entries("bits", "7"))
        )
        num_collisions = (
            fingerprints_df.where("id >= 200")
            .select(F.explode(index.probes("bits", "7")))
            .join(entries_df, "col")
            .count()
        )
        assert num_collisions / (200 * 3_800) == pytest.approx(
            index.meeting_rate, rel=0.2
        )


def test_flags_near_duplicates_but_not_shuffled_words_fragments_or_templates(spark):
    generator = TextGenerator(17)
    template = generator.text(60)
    items = [generator.text(60) for _ in range(20)] + [
        f"{template} {generator.text(12)}" for _ in range(20)
    ]
    leaks = [generator.edited(item, 1) for item in items[:20]]
    leaks += [
        items[0].upper().replace(" ", ",\n"),
        re.sub(r"^((?:\S+ ){55})", r"\1extra ", items[1]),
        items[20],
    ]
    clean = [
        " ".join(generator.sample(items[2].split()[:42], 42)),
        items[3][:150],
        f"{template} {generator.text(12)}",
    ]
    docs_df = numbered(
        spark,
        [
            f"{generator.text(n)} {text} {generator.text(9)}"
            for n, text in enumerate(leaks + clean)
        ],
    )
    flags = collect_tuples(
        flag_contaminated(docs_df, make_benchmark_df(spark, enumerate(items))).orderBy(
            "doc_id"
        ),
        "contaminated",
    )
    assert flags == [(True,)] * len(leaks) + [(False,)] * len(clean)


def test_simhash_equals_bitwise_majority(spark):
    generator = TextGenerator(18)
    hashes = [to_signed_int64(generator.getrandbits(64)) for _ in range(60)]
    rows = [(hashes, width % 9, width) for width in range(1, 52, 2)]
    result_df = with_simhash(
        spark.createDataFrame(rows, "hashes array<bigint>, start int, width int"), 51
    )
    for start, width, fingerprint in collect_tuples(result_df.drop("hashes")):
        bit_counts = [
            sum(value >> bit & 1 for value in hashes[start : start + width])
            for bit in range(64)
        ]
        assert fingerprint == to_signed_int64(
            sum((2 * count > width) << bit for bit, count in enumerate(bit_counts))
        )


@pytest.mark.parametrize(
    "index", [HammingIndex(*args) for args in ((9, 5), (9, 4), (9, 3), (3, 4), (1, 1))]
)
def test_fingerprints_within_hamming_radius_always_share_a_key(spark, index):
    generator = TextGenerator(19)
    flip_masks = [
        sum(1 << bit for bit in generator.sample(range(64), index.radius))
        for _ in range(3000)
    ]
    rows = [
        (
            to_signed_int64(bits := generator.getrandbits(64)),
            to_signed_int64(bits ^ mask),
        )
        for mask in flip_masks
    ]
    pairs_df = spark.createDataFrame(rows, "one long, other long")
    assert pairs_df.where(
        ~F.arrays_overlap(index.probes("one", "7"), index.entries("other", "7"))
    ).isEmpty()


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows()
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    leaked_text = rows[8][1]
    long_text_suffix = rows[7][1].split(" ", 119_000)[-1]
    items = [
        (1, None),
        (2, ""),
        (3, "three words"),
        (4, leaked_text),
        (4, leaked_text),
        (5, leaked_text),
        (None, long_text_suffix),
    ]
    benchmark_df = with_clashing_columns(make_benchmark_df(spark, items))
    item_ids_by_text = {leaked_text: (4, 5), rows[3][1]: (3,), rows[7][1]: ()}
    expected = [
        (doc_id, text in item_ids_by_text, item_ids_by_text.get(text, ()))
        for doc_id, text, _ in rows
    ]
    assert_same_rows(
        collect_tuples(flag_contaminated(docs_df, benchmark_df).drop("similarity")),
        expected,
    )
    clean_rows = [
        row
        for row, (_, contaminated, _) in zip(collect_tuples(docs_df), expected)
        if not contaminated
    ]
    assert_same_rows(
        collect_tuples(drop_contaminated(docs_df, benchmark_df)), clean_rows
    )


def test_handles_empty_inputs(spark):
    assert flag_contaminated(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a b c d e f")])
    ).isEmpty()
    assert collect_tuples(
        flag_contaminated(
            numbered(spark, ["a b c d e f"]), make_benchmark_df(spark, [])
        )
    ) == [(0, False, (), 0.0)]
