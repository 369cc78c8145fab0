"""Test correctness and partition balance under data skew: a third of the rows duplicate one synthetic row and its ID."""

import pytest
from pyspark.sql import functions as F

from rosterflow.llm import curriculum, jobs
from rosterflow.llm.near_duplicates import drop_near_duplicates
from rosterflow.llm.repeats import remove_repeated_passages
from rosterflow.llm.sharding import assign_shards
from tests.llm.corpus import TextGenerator, make_documents_df

NUM_ROWS = 3000


@pytest.fixture
def flooded(large_scale_spark):
    large_scale_spark.conf.set("spark.sql.shuffle.partitions", "16")
    large_scale_spark.conf.set("spark.sql.adaptive.enabled", "false")
    generator = TextGenerator(21)
    hot_row = (0, generator.text(60), "hot")
    rows = [
        (n, generator.text(60), f"source {n % 7}") if n % 3 else hot_row
        for n in range(NUM_ROWS - 1)
    ]
    return make_documents_df(
        large_scale_spark, [*rows, (NUM_ROWS, f"{hot_row[1]} more", "hot")]
    )


def max_partition_rows(df):
    return max(df.rdd.mapPartitions(lambda rows: [sum(1 for _ in rows)]).collect())


def test_repeated_passage_removal_handles_skew(flooded):
    cleaned_df = remove_repeated_passages(flooded)
    assert (
        max_partition_rows(cleaned_df) < NUM_ROWS / 5
        and cleaned_df.where("n_removed = 60").count() == NUM_ROWS / 3 + 1
    )


def test_sharding_handles_skew(flooded):
    sharded_df = assign_shards(flooded, 4)
    assert (
        max_partition_rows(sharded_df) < NUM_ROWS / 5
        and sharded_df.agg(F.max("slot")).first()[0] < 1.1 * NUM_ROWS / 4
    )


def test_mixing_handles_skew(flooded, monkeypatch):
    max_partition_sizes = []
    monkeypatch.setattr(
        curriculum,
        "materialize",
        lambda df: max_partition_sizes.append(max_partition_rows(df)) or df,
    )
    curriculum_df = curriculum.plan_curriculum(flooded, jobs.RECIPE)
    assert (
        max(*max_partition_sizes, max_partition_rows(curriculum_df)) < NUM_ROWS / 5
        and curriculum_df.count() == NUM_ROWS
    )


def test_near_duplicate_removal_handles_skew(flooded):
    assert drop_near_duplicates(flooded).count() == 2 * NUM_ROWS / 3
