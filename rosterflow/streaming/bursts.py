"""Detect bursts of requests for a single member id, such as retry storms and stuck clients."""

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.domain import FETCH, ONBOARD
from rosterflow.functions.instants import to_micros, micros_between, period_number
from rosterflow.operators import sequences
from rosterflow.operators.cleaning import clean_member_ids
from rosterflow.operators.frames import filter_accepted, union_by_name
from rosterflow.sources.batches import MergedTable
from rosterflow.sources.folders import materialize
from rosterflow.sources.tables import REQUESTS
from rosterflow.streaming.job import StreamJob, aggregate_with_state

_SESSIONS_SCHEMA = "member_id string, first_ts timestamp, last_ts timestamp, requests bigint, onboard_requests bigint"
_SESSION_KEY = ["member_id", "first_ts"]


class BurstStream(StreamJob):
    """Maintains ``bursts``: sessions of at least ``min_requests`` requests for one id, at most ``gap`` apart.

    Each batch's requests are merged with the stored ``sessions`` for the same ids, so a late request can bridge two.
    A session that is merged into another is deleted by writing a tombstone row with no request count.
    """

    feeds = (REQUESTS,)
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        gap: timedelta = timedelta(seconds=60),
        min_requests: int = 5,
    ):
        super().__init__(spark, folder)
        self.gap = gap
        self.min_requests = min_requests
        self.sessions = MergedTable(
            spark,
            self.output.path("sessions"),
            _SESSIONS_SCHEMA,
            _SESSION_KEY,
            alive="requests > 0",
        )
        self.bursts = MergedTable(
            spark,
            self.output.path("bursts"),
            _SESSIONS_SCHEMA,
            _SESSION_KEY,
            alive="requests > 0",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        requests = filter_accepted(
            clean_member_ids(stream.where(F.col("kind").isin(ONBOARD, FETCH)))
        )
        return aggregate_with_state(requests, ["seq", "ts", "kind", "member_id"]).where(
            "is_first"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        requests = batch_df.select(
            "member_id",
            period_number("ts", self.gap).alias("slot"),
            F.col("ts").alias("first_ts"),
            F.col("ts").alias("last_ts"),
            F.lit(1).alias("requests"),
            (F.col("kind") == ONBOARD).cast("int").alias("onboard_requests"),
        )
        # Requests in one gap-sized slot always share a session, so pre-aggregate to shrink spikes before the shuffle.
        slots = requests.groupBy("member_id", "slot").agg(*_merged()).drop("slot")
        existing = materialize(
            self.sessions.get(batch_df.select("member_id"), before=batch_id)
        )
        sessions = materialize(merge_sessions(union_by_name(slots, existing), self.gap))
        upserts = sessions.subtract(existing)
        deletes = existing.join(sessions, _SESSION_KEY, "left_anti")
        for table, threshold in ((self.sessions, 1), (self.bursts, self.min_requests)):
            qualifies = F.col("requests") >= threshold
            table.merge(
                batch_id,
                union_by_name(
                    upserts.where(qualifies),
                    deletes.where(qualifies).select(*_SESSION_KEY),
                ),
            )

    def result(self) -> DataFrame:
        """Return one row per burst, including ongoing bursts."""
        return self.bursts.read()


def merge_sessions(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each id's request intervals that overlap or are at most ``gap`` apart. Hot keys are split to limit skew."""
    distinct = materialize(
        intervals.groupBy("member_id", F.unix_micros("first_ts").alias("start")).agg(
            *_merged()
        )
    )
    prev_end = replace(sequences.running_max(F.col("last_ts")), includes_own_row=False)
    is_skewed = sequences.has_hot_key(distinct, "member_id", "start")
    with_prev_end = sequences.with_running_aggregates(
        distinct, "member_id", "start", {"reached": prev_end}, is_skewed
    )
    is_start = F.coalesce(
        micros_between("reached", "first_ts") > to_micros(gap), F.lit(True)
    )
    sessionized = sequences.with_running_aggregates(
        with_prev_end,
        "member_id",
        "start",
        {"session": sequences.total(is_start)},
        is_skewed,
    )
    return sessionized.groupBy("member_id", "session").agg(*_merged()).drop("session")


def _merged() -> list[Column]:
    """Return the aggregate expressions that combine partial session summaries."""
    agg_funcs = {
        "first_ts": F.min,
        "last_ts": F.max,
        "requests": F.sum,
        "onboard_requests": F.sum,
    }
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]
