"""Run the corpus jobs through the CLI and compare their output with the reference SQL."""

import duckdb
import pytest

from rosterflow import cli
from rosterflow.llm import jobs, jobs_sql
from tests.helpers import assert_same_rows, collect_tuples


@pytest.mark.parametrize(
    "job", ["near_duplicates", "repeated_passages", "phrase_collocations"]
)
def test_job_output_matches_reference_sql(spark, data_root, tmp_path, job):
    data_dir = str(data_root / "sf0.001")
    result_dir = str(tmp_path / "result")
    cli.main(
        [job, "--data-dir", data_dir, "--result-dir", result_dir],
        cli.find_jobs_in_modules(jobs),
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(jobs_sql, job.upper()))
        result_df = spark.read.parquet(result_dir)
        assert result_df.columns == expected.columns
        assert_same_rows(collect_tuples(result_df), expected.fetchall())
