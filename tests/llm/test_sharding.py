"""Tests that shards are complete, balanced in size and have contiguous slots. The texts are synthetic."""

import zlib
from collections import defaultdict
from itertools import accumulate

import pytest
import xxhash
from pyspark.sql import functions as F

from rosterflow.llm import jobs
from rosterflow.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    TextGenerator,
    make_documents_df,
    numbered,
    edge_case_rows,
    sample_rows,
    with_clashing_columns,
)


def bytes_per_shard(sharded_df):
    """Assert that slots are contiguous from zero and return the size in bytes of each non-empty shard."""
    shards = defaultdict(list)
    for shard, slot, size in collect_tuples(sharded_df, "shard", "slot", "size"):
        shards[shard].append((slot, size))
    assert all(
        sorted(slot for slot, _ in records) == list(range(len(records)))
        for records in shards.values()
    )
    return {
        shard: sum(size for _, size in records) for shard, records in shards.items()
    }


def test_sample_corpus_shards_are_complete_and_balanced(spark, data_root):
    manifest_df = jobs.document_shards(spark, str(data_root / "sf0.1"))
    texts = [
        (doc_id, text.encode())
        for doc_id, text in sample_rows(
            data_root, "documents", "doc_id", "text", scale="sf0.1"
        )
    ]
    expected = [
        (doc_id, len(text) + 16, zlib.crc32(text), "bytes", None)
        for doc_id, text in texts
    ]
    assert_same_rows(collect_tuples(manifest_df.drop("shard", "slot")), expected)
    sizes = bytes_per_shard(manifest_df)
    assert sorted(sizes) == list(range(40))
    assert all(
        abs(size - sum(sizes.values()) / 40) <= max(row[1] for row in expected)
        for size in sizes.values()
    )


@pytest.mark.parametrize("same_id", [False, True])
def test_shards_are_balanced_with_heavily_duplicated_text(spark, same_id):
    generator = TextGenerator(9)
    rows = [(n, generator.text(generator.randrange(40))) for n in range(9000) if n % 3]
    rows += [(0 if same_id else n, "same " * 40) for n in range(0, 9000, 3)]
    sizes = bytes_per_shard(assign_shards(make_documents_df(spark, rows), 8))
    assert len(sizes) == 8 and max(sizes.values()) < 1.1 * min(sizes.values())


def test_duplicate_texts_do_not_cause_partition_skew(large_scale_spark):
    large_scale_spark.conf.set("spark.sql.shuffle.partitions", "16")
    large_scale_spark.conf.set("spark.sql.adaptive.enabled", "false")
    sharded_df = assign_shards(
        numbered(
            large_scale_spark, [f"{n:05}" if n % 3 else "equal" for n in range(9000)]
        ),
        4,
    )
    assert (
        max(
            count
            for _, count in sharded_df.groupBy(F.spark_partition_id())
            .agg(F.count("slot"))
            .collect()
        )
        < 1500
    )


def test_shard_assignment_is_deterministic_and_preserved_on_write(spark, tmp_path):
    rows = list(enumerate(TextGenerator(10).words(500)))
    write_shards(
        assign_shards(make_documents_df(spark, rows[::-1]).repartition(3), 4),
        str(tmp_path / "shards"),
    )
    expected_df = assign_shards(make_documents_df(spark, rows), 4)
    assert_same_rows(
        collect_tuples(
            spark.read.parquet(str(tmp_path / "shards")), *expected_df.columns
        ),
        collect_tuples(expected_df),
    )


def test_edge_case_rows(spark):
    sharded_df = assign_shards(
        with_clashing_columns(make_documents_df(spark, edge_case_rows())), 40
    )
    assert set(bytes_per_shard(sharded_df)) <= set(range(40))
    expected = [
        (*row, "extra", len((row[1] or "").encode()) + 16) for row in edge_case_rows()
    ]
    assert_same_rows(
        collect_tuples(sharded_df, "doc_id", "text", "source", "key", "size"), expected
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), 40).isEmpty()


def test_shards_follow_hash_order_and_split_near_size_quantiles(spark):
    generator = TextGenerator(28)
    texts = [f"{n} {generator.text(generator.randrange(60))}" for n in range(6_000)]
    sorted_texts = sorted(
        texts, key=lambda text: xxhash.xxh64_intdigest(text.encode(), 42) ^ 2**63
    )
    sharded_rows = sorted(
        collect_tuples(
            assign_shards(numbered(spark, texts), 6), "shard", "slot", "text"
        )
    )
    assert [text for *_, text in sharded_rows] == sorted_texts
    cumulative_sizes = list(
        accumulate(len(text.encode()) + 16 for text in sorted_texts)
    )
    assert all(
        -3 / 64 < 6 * size / cumulative_sizes[-1] - shard < 1 + 3 / 64
        for (shard, *_), size in zip(sharded_rows, cumulative_sizes)
    )
