"""Build training shards from raw documents: quality filtering, near-deduplication, decontamination, mixing, sharding.

Each stage takes the session, the previous stage's full output and the corpus directory. Stages exchange data only
through Parquet tables on the shared file system, so losing an executor only recomputes a few tasks, and a rerun with
the same ``output_dir`` resumes after the last completed stage.

Every stage treats null text as empty, never truncates long text, returns empty output for empty input, and passes extra
columns through regardless of their names. Handling of null ids and duplicate rows is documented per stage.
"""

from pyspark.sql import DataFrame, SparkSession

from rosterflow.llm import (
    curriculum,
    decontamination,
    jobs,
    near_duplicates,
    quality,
    sharding,
)
from rosterflow.llm.corpus import read_table
from rosterflow.sources.folders import discarding_intermediates
from rosterflow.sources.output import Output


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows accepted by a quality classifier trained on the ``labels`` table. Rows are scored on text only."""
    model = quality.train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return quality.filter_by_quality_score(docs, model, jobs.QUALITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster.

    Duplicate rows collapse to one. Documents with no words or a null id are not clustered.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain an item from the ``benchmark`` table. Rows are matched on text only."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times, in training order.

    A null source is treated as a separate source. Documents with no words are excluded.
    """
    return curriculum.training_stream(docs, jobs.RECIPE)


def cut_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite ``size``, ``shard`` and ``slot`` on every row, including duplicates and rows with null ids.

    The stored row order is preserved, so reading the shards sequentially follows the curriculum.
    """
    return sharding.assign_shards(
        docs, jobs.SHARDS, order=sharding.get_parquet_row_order(docs)
    )


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", cut_into_shards),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing one table per stage, and return the final table."""
    output = Output(spark, output_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with discarding_intermediates(spark):
            docs = output.finish(
                name, lambda stage=stage, docs=docs: stage(spark, docs, sf_dir)
            )
    return docs
