"""Backfill an incremental job from an archived table, committing one batch at a time."""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.folders import COMPACT, find, ensure_folder, rename, write_table
from rosterflow.sources.output import Output
from rosterflow.sources.tables import REPLIES, TURNS, Feed, Tables
from rosterflow.streaming.job import StreamJob


def backfill(job: StreamJob, tables: Tables, num_batches: int) -> DataFrame:
    """Deliver the job's feeds to its inbox batch by batch, run it after each delivery, and return its result.

    Archived files are unordered, but the jobs need their rows in arrival order. An interrupted backfill
    resumes when called again with the same tables and number of batches.
    """
    for feed in job.feeds:
        split_into_batches(
            tables, feed, num_batches, job.output, f"waiting/{feed.name}"
        )
    for batch_id in range(num_batches):
        for feed in job.feeds:
            staging_dir, inbox_dir = (
                job.output.path(f"{subdir}/{feed.name}")
                for subdir in ("waiting", "inbox")
            )
            ensure_folder(job.spark, inbox_dir)
            for folder in find(job.spark, staging_dir, f"batch={batch_id}"):
                rename(job.spark, folder, f"{inbox_dir}/batch={batch_id}")
        job.start(job.output.path("inbox")).awaitTermination()
    return job.result()


def split_into_batches(
    tables: Tables, feed: Feed, num_batches: int, output: Output, name: str
) -> None:
    """Partition a feed, including duplicates, into ``batch=<n>`` folders by arrival order, in a single write."""

    def write(path: str) -> None:
        df = tables.delivered(feed)
        arrival = _arrival_order(feed)
        low, high = (
            bound or 0 for bound in df.agg(F.min(arrival), F.max(arrival)).first()
        )
        batch_id = F.call_function(
            "div", arrival - low, F.lit((high - low) // num_batches + 1)
        )
        write_table(
            df.withColumn("batch", batch_id),
            path,
            partition_by=["batch"],
            options=COMPACT,
        )

    output.unless_finished(name, write)


def _arrival_order(feed: Feed) -> Column:
    if feed is TURNS:
        # Most chats are short and a few are long, so turns are binned on a logarithmic scale.
        return F.floor(F.asinh("turn"))
    return F.unix_seconds("ts") if feed is REPLIES else F.col(feed.key[0])


def list_batch_folders(spark: SparkSession, folder: str) -> dict[int, str]:
    """Return the ``batch=<n>`` subfolders, keyed and sorted by batch id."""
    paths_by_id = {
        int(re.search(r"\d+$", path)[0]): path
        for path in find(spark, folder, "batch=*[0-9]")
    }
    return dict(sorted(paths_by_id.items()))
