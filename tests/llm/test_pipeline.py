"""Test each stage of the corpus pipeline. The edge case rows are synthetic."""

import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rosterflow.llm import jobs
from rosterflow.llm.corpus import read_table
from rosterflow.sources.folders import write_table
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpus import (
    make_documents_df,
    edge_case_rows,
    sample_rows,
    with_clashing_columns,
)
from tests.llm.test_near_duplicates import brute_force_clusters


def test_pipeline_chains_stages_and_resumes_after_failure(
    spark, data_root, tmp_path, monkeypatch
):
    def fail_stage(*_):
        raise RuntimeError("killed")

    data_dir = str(data_root / "sf0.01")
    stages = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*stages[:3], ("mixing", fail_stage)]
    )
    with pytest.raises(RuntimeError, match="killed"):
        corpus_pipeline.run(spark, data_dir, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, fail_stage) for name, _ in stages[:3]), *stages[3:]],
    )
    sharded_df = corpus_pipeline.run(spark, data_dir, str(tmp_path))

    stage_dfs = [spark.read.parquet(str(tmp_path / name)) for name, _ in stages[:4]]
    assert all(
        df.dtypes == read_table(spark, data_dir, "documents").dtypes for df in stage_dfs
    )
    filtered, deduplicated, decontaminated, mixed = (
        collect_tuples(df, "doc_id", "text") for df in stage_dfs
    )
    labels = sample_rows(data_root, "labels", "doc_id", "quality")
    assert sum((doc_id in dict(filtered)) != label for doc_id, label in labels) <= 2
    assert set(dict(deduplicated)) == {
        row[0] for row in brute_force_clusters(filtered, 80) if row[3]
    }

    def normalise_text(text):
        return " ".join(re.findall(r"\w+", text.lower()))

    items = [
        normalise_text(text) for (text,) in sample_rows(data_root, "benchmark", "text")
    ]
    contaminated_ids = {
        doc_id
        for doc_id, text in deduplicated
        if any(map(normalise_text(text).__contains__, items))
    }
    assert (
        contaminated_ids
        and set(dict(decontaminated)) == set(dict(deduplicated)) - contaminated_ids
    )
    assert set(mixed) < set(decontaminated) and 1 < max(Counter(mixed).values()) <= 3
    assert_same_rows(collect_tuples(sharded_df, "doc_id", "text"), mixed)
    curriculum_df = corpus_pipeline.mix_sources(spark, stage_dfs[2], data_dir)
    assert collect_tuples(
        sharded_df.orderBy("shard", "slot"), "doc_id"
    ) == collect_tuples(curriculum_df, "doc_id")


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
@pytest.mark.parametrize(
    ("name", "stage"), corpus_pipeline.STAGES, ids=dict(corpus_pipeline.STAGES)
)
def test_stage_preserves_or_drops_edge_case_rows(
    spark, data_root, tmp_path, name, stage, rows
):
    docs_df = with_clashing_columns(make_documents_df(spark, rows))
    stage(spark, docs_df, str(data_root / "sf0.001")).write.parquet(
        str(tmp_path / name)
    )
    output_table = pq.read_table(tmp_path / name)
    overwritten_cols = ["size", "shard", "slot"] if name == "sharding" else []
    assert sorted(output_table.column_names) == sorted(docs_df.columns) and bool(
        len(output_table)
    ) == bool(rows)
    assert {
        tuple(row.values()) for row in output_table.drop(overwritten_cols).to_pylist()
    } <= set(collect_tuples(docs_df.drop(*overwritten_cols)))


@pytest.mark.parametrize(
    "job",
    [
        jobs.source_mix,
        jobs.document_shards,
        jobs.benchmark_contamination,
        jobs.document_fingerprints,
    ],
)
def test_native_jobs_use_no_python_udfs_or_cross_joins(
    spark, data_root, capsys, monkeypatch, job
):
    def explain_and_write(df, path):
        df.explain()
        write_table(df, path)

    monkeypatch.setattr("rosterflow.sources.folders.write_table", explain_and_write)
    job(spark, str(data_root / "sf0.001")).explain()
    assert not re.search(
        "Python|Pandas|Arrow|Cartesian|NestedLoop", capsys.readouterr().out
    )
