"""Tests for incremental batch tables and the shared checkpoint directory."""

from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rosterflow.sources import batches, folders, skipping
from rosterflow.sources.batches import BatchLog, MergedTable
from tests.helpers import collect_tuples

SCHEMA = "id bigint, value string"


def rows(spark, value, *ids):
    return (
        spark.range(10, numPartitions=1)
        .where(F.col("id").isin(*ids))
        .withColumn("value", F.lit(value))
    )


def make_failing_df(spark):
    return rows(spark, "lost", 1).withColumn(
        "value", F.raise_error("disk on fire").cast("string")
    )


def test_batch_append_is_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path / "log"), SCHEMA)
    assert log.read().isEmpty()
    log.append(0, rows(spark, "a", 1))
    assert collect_tuples(log.append(0, rows(spark, "again", 1))) == [(1, "a")]
    log.append(1, rows(spark, "b", 2))
    assert sorted(collect_tuples(log.read())) == [(1, "a"), (2, "b")]
    assert collect_tuples(log.read(before=1)) == [(1, "a")]


def test_ignores_write_attempt_without_success_marker(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    no_marker_writer = rows(spark, "half", 1).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    )
    no_marker_writer.parquet(str(tmp_path / "batch=0" / "attempt=a0"))
    assert log.batches() == {}
    log.append(0, rows(spark, "whole", 1))
    assert collect_tuples(log.read()) == [(1, "whole")]


def test_unseen_includes_out_of_order_keys(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), SCHEMA)
    log.append(0, rows(spark, "old", 2, 5))
    log.append(1, rows(spark, "own batch", 3))
    assert sorted(
        collect_tuples(
            log.unseen(rows(spark, "new", 1, 3, 5, 6), ["id"], before=1), "id"
        )
    ) == [(1,), (3,), (6,)]


@pytest.mark.parametrize("compact_every", [1, 2, 16])
def test_table_versions_are_independent_of_compaction_interval(
    spark, tmp_path, compact_every
):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_every)
    table.seed(rows(spark, "seed", 1, 2))
    table.seed(rows(spark, "ignored", 9))
    for batch_id, ids in enumerate([(2, 3), (3,), (4,)]):
        table.merge(batch_id, rows(spark, f"batch {batch_id}", *ids))
    assert dict(collect_tuples(table.read())) == {
        1: "seed",
        2: "batch 0",
        3: "batch 1",
        4: "batch 2",
    }
    assert dict(collect_tuples(table.read(before=1))) == {
        1: "seed",
        2: "batch 0",
        3: "batch 0",
    }
    assert table.read().count() == 4
    assert len(list(tmp_path.glob("snapshots/*"))) == 1 + 3 // compact_every


def test_small_merge_does_not_compact_large_table(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["id"], compact_every=1)
    table.seed(spark.range(100).withColumn("value", F.lit("seed")))
    table.merge(0, rows(spark, "changed", 1, 2))
    assert len(list(tmp_path.glob("snapshots/*"))) == 1


def test_partition_reads_and_listings_stay_bounded_as_small_batches_accumulate(
    spark, tmp_path, monkeypatch
):
    session, listings = spark.newSession(), []
    session.conf.set(batches.ROWS_PER_PART, "20")
    monkeypatch.setattr(
        batches, "find", lambda *args: listings.append(args[-1]) or folders.find(*args)
    )
    table = MergedTable(
        session,
        str(tmp_path),
        SCHEMA,
        ["id"],
        compact_every=3,
        alive="value IS NOT NULL",
    )
    table.seed(session.range(1000).withColumn("value", F.lit("seed")))
    expected = {1: "seed", 2: "seed"}
    for batch_id in range(11):
        expected[1 + batch_id % 2] = None if batch_id % 5 == 0 else f"batch {batch_id}"
        updates_df = rows(session, expected[1 + batch_id % 2], 1 + batch_id % 2)
        table.merge(batch_id, updates_df.selectExpr("id", "string(value) AS value"))
        result_df = table.get(session.range(1, 3), before=batch_id + 1)
        assert dict(collect_tuples(result_df)) == {
            key: value for key, value in expected.items() if value
        }
        assert (
            len({file.rpartition("/")[0] for file in result_df.inputFiles()})
            <= 2 + 1 + 2
        )
    assert len(list(tmp_path.glob("snapshots/*/*/part=*"))) == 50
    assert sum("batch" in pattern for pattern in listings) == 3
    assert table.read().count() == 999


@pytest.mark.parametrize(
    ("key", "key_type"),
    [("id * -7", "bigint"), ("md5(string(id)) || '\\'é$\\\\'", "string")],
)
def test_lookup_skips_unmatched_pages_when_keys_outnumber_partitions(
    spark, tmp_path, rows_scanned, key, key_type
):
    session, num_rows = spark.newSession(), 1_000_000
    table = MergedTable(session, str(tmp_path), f"key {key_type}, id bigint", ["key"])
    table.seed(session.range(num_rows).selectExpr(f"{key} AS key", "id"))

    existing_ids = range(5, num_rows, 3_000)
    result_df = table.get(
        session.range(existing_ids.start, num_rows, existing_ids.step).selectExpr(key),
        before=0,
    )
    assert sorted(collect_tuples(result_df, "id")) == [(n,) for n in existing_ids]
    assert (
        len(existing_ids)
        <= sum(rows_scanned)
        <= len(existing_ids) * skipping.ROWS_PER_PAGE
        < num_rows / 20
    )

    rows_scanned.clear()
    missing_keys_df = session.range(300).selectExpr(
        f"({key}) * 1000 - 1" if key_type == "bigint" else f"{key} || 'x'"
    )
    assert (
        table.get(missing_keys_df, before=0).isEmpty()
        and sum(rows_scanned) < num_rows / 200
    )
    assert session.conf.get("spark.sql.parquet.pushdown.inFilterThreshold") == "10"


def test_lookup_joins_full_partitions_when_keys_exceed_pushdown_limit(
    spark, tmp_path, monkeypatch, rows_scanned
):
    monkeypatch.setattr(skipping, "MOST_PUSHED_KEYS", 3)
    session = spark.newSession()
    session.conf.set(batches.ROWS_PER_PART, "1000")
    table = MergedTable(session, str(tmp_path), SCHEMA, ["id"])
    table.seed(session.range(5_000).withColumn("value", F.lit("seed")))
    assert table.get(session.range(4), before=0).count() == 4 and not rows_scanned
    assert table.get(session.range(3), before=0).count() == 3 and rows_scanned
    assert table.get(session.range(0), before=0).isEmpty()


def test_deduplication_skips_batches_outside_key_range(spark, tmp_path, monkeypatch):
    for batch_id in range(4):
        BatchLog(spark, str(tmp_path), SCHEMA).append(
            batch_id, rows(spark, "old", 2 * batch_id)
        )
    monkeypatch.setattr(batches, "materialize", lambda df: df)
    unseen_df = BatchLog(spark, str(tmp_path), SCHEMA).unseen(
        rows(spark, "new", 5, 6, 7), ["id"], before=4
    )
    assert sorted(collect_tuples(unseen_df, "id")) == [(5,), (7,)]
    assert {"batch=3" in file for file in unseen_df.inputFiles()} == {True}


def test_failed_merge_leaves_table_readable(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.seed(rows(spark, "seed", 1))
    with pytest.raises(Exception, match="disk on fire"):
        table.merge(0, make_failing_df(spark))
    assert collect_tuples(table.read()) == [(1, "seed")]
    table.merge(0, rows(spark, "retried", 1))
    assert collect_tuples(table.read()) == [(1, "retried")]


def test_cleanup_removes_only_intermediates_created_in_context(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(folders, "shared_folder", lambda _: str(tmp_path))
    existing_df = folders.materialize(rows(spark, "kept", 1))
    with folders.discarding_intermediates(spark):
        folders.materialize(existing_df)
        assert len(list(tmp_path.glob("*/step-*"))) == 2
    assert len(list(tmp_path.glob("*/step-*"))) == 1
    assert collect_tuples(existing_df) == [(1, "kept")]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    file, *_ = folders.materialize(rows(spark, "x", 1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        folders.shared_folder(session)


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    dirs = [None]
    context = SimpleNamespace(
        master="local[2]",
        getCheckpointDir=lambda: dirs[-1],
        setCheckpointDir=dirs.append,
    )
    assert folders.shared_folder(
        SimpleNamespace(conf={}, sparkContext=context)
    ).startswith(str(tmp_path))


def test_bulk_lookup_does_not_shuffle_table(large_scale_spark, tmp_path):
    def count_shuffled_rows(node):
        if node.nodeName().endswith("QueryStage"):
            return count_shuffled_rows(node.plan())
        rows_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return rows_written + sum(
            count_shuffled_rows(node.children().apply(i))
            for i in range(node.children().size())
        )

    table = MergedTable(large_scale_spark, str(tmp_path), SCHEMA, ["id"])
    table.seed(large_scale_spark.range(20_000).withColumn("value", F.lit("old")))
    table.merge(0, rows(large_scale_spark, "new", 0, 1))
    result_df = table.get(
        large_scale_spark.range(-4, 200).selectExpr(
            "nullif(int(id div 2 * 100), -100)"
        ),
        before=1,
    )
    assert sorted(map(tuple, result_df.collect())) == [
        (0, "new"),
        *((n * 100, "old") for n in range(1, 100)),
    ]
    assert (
        0
        < count_shuffled_rows(
            result_df._jdf.queryExecution().executedPlan().executedPlan()
        )
        < 2_000
    )


def test_merged_tables_use_zstd_compression(spark, tmp_path):
    table = MergedTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.seed(rows(spark, "old", 1, 2))
    table.merge(0, rows(spark, "new", 2))
    codecs = [
        pq.read_metadata(path).row_group(0).column(1).compression
        for path in tmp_path.rglob("*.parquet")
    ]
    assert codecs == ["ZSTD", "ZSTD"]
