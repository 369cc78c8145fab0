"""Shared base for streaming jobs: file ingestion, checkpointing and duplicate detection."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rosterflow.sources.folders import discarding_intermediates, materialize
from rosterflow.sources.output import Output
from rosterflow.sources.tables import Feed


class StreamJob(ABC):
    """Reads Parquet files arriving under ``<inbox>/<feed name>/`` and maintains the tables in one output folder.

    The checkpoint is stored in that folder too, so starting a job on the same folder resumes it. Spark may replay
    a micro-batch, so ``process`` must be idempotent: it reads its tables as they were before the batch, and writes
    only to tables that skip batches they have already committed.
    """

    feeds: ClassVar[tuple[Feed, ...]]
    # Whether ``prepare`` uses stateful operators. Spark commits state as the batch is read, so the batch must be
    # read exactly once and in full. It is therefore materialized before being passed to ``process``.
    stateful: ClassVar[bool] = False

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.output = Output(spark, folder)

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Build the streaming plan from one input stream per feed."""
        return stream

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the output tables with one micro-batch from the streaming plan."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Read the job's current result from its output tables."""

    def start(self, input_dir: str, interval: str | None = None) -> StreamingQuery:
        """Start the query, triggering every ``interval``. Without an interval, process the available files and stop."""
        streams = (
            self.spark.readStream.schema(feed.schema).parquet(
                f"{input_dir}/{feed.name}", recursiveFileLookup=True
            )
            for feed in self.feeds
        )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self.prepare(*streams)
            .writeStream.outputMode("update")
            .option("checkpointLocation", self.output.path("checkpoint"))
            .trigger(**trigger)
            .foreachBatch(self._process_and_tidy)
            .start()
        )

    def _process_and_tidy(self, batch_df: DataFrame, batch_id: int) -> None:
        with discarding_intermediates(self.spark):
            self.process(
                materialize(batch_df, self.spark) if self.stateful else batch_df,
                batch_id,
            )


def aggregate_with_state(
    stream: DataFrame,
    key: Sequence[str],
    *aggregates: Column,
    firsts: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Aggregate a stream by key in Spark's state store, adding an ``is_first`` flag for keys first seen in this batch.

    ``firsts`` replaces that flag with custom flags, each of which considers only the rows matching its condition.

    Unlike streaming ``dropDuplicates``, an aggregation combines duplicates before the shuffle. ``current_timestamp``
    is the batch timestamp recorded in the checkpoint, so a replayed batch produces the same result.
    """
    firsts = firsts or {"is_first": F.lit(True)}
    arrival_times = {
        flag: F.when(condition, F.col("_arrived")) for flag, condition in firsts.items()
    }
    single_arrival_aggs = (
        F.when(F.min(ts) == F.max(ts), F.min(ts)).alias(flag)
        for flag, ts in arrival_times.items()
    )
    state = (
        stream.withColumn("_arrived", F.current_timestamp())
        .groupBy(*key)
        .agg(*single_arrival_aggs, *aggregates)
    )
    return state.withColumns(
        {flag: F.equal_null(flag, F.current_timestamp()) for flag in firsts}
    )
