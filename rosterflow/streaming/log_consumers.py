"""Streaming jobs that consume domain events from the service log."""

from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.domain import MEMBER_ONBOARDED, MEMBER_REGISTERED
from rosterflow.functions import instants, messages
from rosterflow.functions.checks import first_matching_label, is_ok
from rosterflow.operators.events import (
    earliest_event_aggregates,
    parse_valid_events,
    derive_member_statuses,
    parse_event_log,
)
from rosterflow.operators.frames import filter_accepted, filter_rejected, union_by_name
from rosterflow.operators.lookups import lookup_by_id
from rosterflow.operators.skew import skew_join
from rosterflow.sources.batches import BatchLog, MergedTable
from rosterflow.sources.folders import new_intermediate_path, materialize
from rosterflow.sources.tables import LOG_LINES
from rosterflow.streaming.job import StreamJob, aggregate_with_state

_STATUSES_SCHEMA = "member_id string, email string, status string, goals string, registered_at timestamp, onboarded_at timestamp"
_COUNTS_SCHEMA = "hour_start timestamp, event_type string, event_count bigint"
_OUTBOX_SCHEMA = "member_id string, line_id bigint, email string, welcome string"
_QUARANTINE_SCHEMA = "line_id bigint, member_id string, logged_goals string, occurred_at timestamp, code string"
_STEPS_SCHEMA = "member_id string, event_type string, occurred_at timestamp"
_VERDICTS_SCHEMA = "member_id string, registered_at timestamp, deadline timestamp, onboarded_at timestamp, verdict string"


class EventProjectionStream(StreamJob):
    """Maintains each member's status from the log alone, using the member's earliest event of each type."""

    feeds = (LOG_LINES,)
    stateful = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.statuses = MergedTable(
            spark, self.output.path("statuses"), _STATUSES_SCHEMA, ["member_id"]
        )
        self.quarantine = BatchLog(
            spark, self.output.path("quarantined_lines"), schemas.SERVICE_LOGS
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        # A malformed line has no member id, so the line itself serves as its state key.
        bad_line = F.when(~is_ok(), F.struct(*stream.columns))
        lines = parse_event_log(stream).withColumn("bad_line", bad_line)
        return aggregate_with_state(
            lines, ["member_id", "bad_line"], *earliest_event_aggregates()
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.quarantine.append(
            batch_id,
            batch_df.where("is_first AND bad_line IS NOT NULL").select("bad_line.*"),
        )
        self.statuses.merge(
            batch_id, derive_member_statuses(batch_df.where(F.isnull("bad_line")))
        )

    def result(self) -> DataFrame:
        """Return one row per member that appears in the log."""
        return self.statuses.read()


class EventCountStream(StreamJob):
    """Counts events by type and event-time hour, deduplicating redelivered events."""

    feeds = (LOG_LINES,)
    stateful = True

    def __init__(self, spark: SparkSession, folder: str | None = None):
        super().__init__(spark, folder)
        self.counts = MergedTable(
            spark,
            self.output.path("counts"),
            _COUNTS_SCHEMA,
            ["hour_start", "event_type"],
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        hour_start = instants.period_start(
            instants.period_number("occurred_at", instants.HOUR), instants.HOUR
        )
        new_events = aggregate_with_state(
            parse_valid_events(stream), schemas.EVENT_COLUMNS
        ).where("is_first")
        return new_events.select(hour_start.alias("hour_start"), "event_type")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        key = self.counts.key
        batch_counts = (
            batch_df.groupBy(*key)
            .count()
            .join(self.counts.read(before=batch_id), key, "left")
        )
        self.counts.merge(
            batch_id,
            batch_counts.withColumn(
                "event_count", F.zeroifnull("event_count") + F.col("count")
            ),
        )

    def result(self) -> DataFrame:
        """Return one row per hour and event type with at least one event."""
        return self.counts.read()


class WelcomeStream(StreamJob):
    """Writes one welcome message per member to an outbox on the member's first logged onboarding event.

    Events are quarantined if the member is unknown or their record is corrupt on ``as_of`` (default: today). Members
    are organized by id once per run, so each batch reads only the parts of the table that contain its ids.
    """

    feeds = (LOG_LINES,)

    def __init__(
        self,
        spark: SparkSession,
        members: DataFrame,
        folder: str | None = None,
        as_of: date | None = None,
    ):
        super().__init__(spark, folder)
        self.members = MergedTable(
            spark, new_intermediate_path(spark), schemas.MEMBERS, ["id"]
        )
        self.members.seed(members)
        self.as_of = as_of
        self.outbox = BatchLog(spark, self.output.path("outbox"), _OUTBOX_SCHEMA)
        self.welcomed = MergedTable(
            spark,
            self.output.path("welcomed"),
            "member_id string",
            ["member_id"],
            changes=self.outbox,
        )
        self.set_aside = BatchLog(
            spark, self.output.path("set_aside"), _QUARANTINE_SCHEMA
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        onboardings = parse_valid_events(stream).where(
            F.col("event_type") == MEMBER_ONBOARDED
        )
        return onboardings.select(
            "line_id", "member_id", F.col("goals").alias("logged_goals"), "occurred_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        as_of = self.as_of or datetime.now(UTC).date()
        onboardings = materialize(LOG_LINES.once(batch_df))
        ids = onboardings.select("member_id")
        enriched = materialize(
            lookup_by_id(
                onboardings,
                self.members.get(ids, before=batch_id),
                as_of,
                row_id="line_id",
            )
        )
        self.set_aside.append(
            batch_id,
            self.set_aside.unseen(
                filter_rejected(enriched), ["line_id"], before=batch_id
            ),
        )

        welcome = messages.welcome_message(
            "full_name", "member_id", F.split("logged_goals", ",")
        ).alias("welcome")
        first_welcome = F.min(F.struct("line_id", "email", welcome)).alias("first")
        welcomes = (
            filter_accepted(enriched)
            .groupBy("member_id")
            .agg(first_welcome)
            .select("member_id", "first.*")
        )
        self.welcomed.merge(
            batch_id,
            welcomes.join(
                self.welcomed.get(ids, before=batch_id), "member_id", "left_anti"
            ),
        )

    def result(self) -> DataFrame:
        """Return the welcome messages in the outbox."""
        return self.outbox.read()


class DeadlineStream(StreamJob):
    """Tracks whether each member onboarded within ``allowance`` of registering.

    The clock is the maximum event time in the log. Lines arrive late and out of order, so a verdict is never final:
    each batch re-evaluates the members it contains and those whose deadline has just passed. The clock and the
    pending members (``waiting``) are stored separately, so a batch reads no other member's history.
    """

    feeds = (LOG_LINES,)

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        allowance: timedelta = instants.DAY,
    ):
        super().__init__(spark, folder)
        self.allowance = allowance
        self.steps = MergedTable(
            spark,
            self.output.path("steps"),
            _STEPS_SCHEMA,
            ["member_id", "event_type", "occurred_at"],
        )
        self.clock = BatchLog(spark, self.output.path("clock"), "occurred_at timestamp")
        self.waiting = BatchLog(
            spark, self.output.path("waiting"), "member_id string, deadline timestamp"
        )
        self.verdicts = MergedTable(
            spark, self.output.path("verdicts"), _VERDICTS_SCHEMA, ["member_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return parse_valid_events(stream).select(
            "member_id", "event_type", "occurred_at"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_steps = self.steps.merge(batch_id, batch_df.distinct())
        max_ts_df = union_by_name(new_steps, self.clock.latest(before=batch_id)).agg(
            F.max("occurred_at").alias("occurred_at")
        )
        (clock_micros,) = (
            self.clock.append(batch_id, max_ts_df)
            .select(F.unix_micros("occurred_at"))
            .first()
        )
        is_overdue = F.unix_micros("deadline") < F.lit(clock_micros)
        pending = self.waiting.latest(before=batch_id)
        affected_ids = union_by_name(new_steps, pending.where(is_overdue)).select(
            "member_id"
        )
        steps = materialize(self.steps.get(affected_ids, before=batch_id + 1))

        verdict = first_matching_label(
            {"on_time": F.isnotnull("onboarded_at"), "overdue": is_overdue}, "pending"
        )
        updated_verdicts = self.verdicts.merge(
            batch_id, self._timings(steps).withColumn("verdict", verdict)
        )
        still_pending = pending.join(updated_verdicts, "member_id", "left_anti")
        self.waiting.append(
            batch_id,
            union_by_name(still_pending, updated_verdicts.where("verdict = 'pending'")),
        )

    def result(self) -> DataFrame:
        """Return one row per member with a registration event in the log."""
        return self.verdicts.read()

    def _timings(self, steps: DataFrame) -> DataFrame:
        event_type = F.col("event_type")
        occurred_at = F.col("occurred_at")
        registrations = (
            steps.where(event_type == MEMBER_REGISTERED)
            .groupBy("member_id")
            .agg(F.min(occurred_at).alias("registered_at"))
            .withColumn(
                "deadline", instants.add_duration("registered_at", self.allowance)
            )
        )
        is_on_time = (event_type == MEMBER_ONBOARDED) & occurred_at.between(
            F.col("registered_at"), F.col("deadline")
        )
        return (
            skew_join(
                steps,
                registrations,
                ["member_id"],
                spread_by=["occurred_at"],
                how="inner",
            )
            .groupBy(*registrations.columns)
            .agg(F.min(F.when(is_on_time, occurred_at)).alias("onboarded_at"))
        )
