"""Incremental jobs that process batches, persist their tables in the output directory, and resume from it on restart.

``apply_request_batches`` and ``follow`` process new files as they arrive. The others backfill from the archived
tables in a data directory.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from rosterflow.domain import FETCH, ID_PREFIX, ONBOARD, REGISTER
from rosterflow.plans.defaults import (
    BACKFILL_BATCHES,
    IDLE_MINUTES,
    REQUEST_BATCHES,
    SNAPSHOT_DAY,
    TRAFFIC_ENDS_ON,
)
from rosterflow.plans.members import CHECKED, FETCHED
from rosterflow.sources.members import MemberFiles, scan_members
from rosterflow.sources.output import Output
from rosterflow.sources.tables import REQUESTS, Tables, filter_requests_by_kind
from rosterflow.streaming import (
    bursts,
    chats,
    commits,
    idle_chats,
    log_consumers,
    signups,
)
from rosterflow.streaming.backfill import (
    backfill,
    split_into_batches,
    list_batch_folders,
)
from rosterflow.streaming.store import WEB_REQUESTS, MemberStore
from rosterflow.streaming.store_reader import StoreReader


def apply_request_batches(
    spark: SparkSession,
    requests_dir: str,
    members_path: str,
    output_dir: str,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Apply the request files in ``<requests_dir>/batch=<n>`` in order and return the updated member table.

    The first run initializes the table from ``members_path``. After that it is stored in ``output_dir``, and each
    run resumes at the first uncommitted batch. A batch directory must be complete by the time a run discovers it.
    """
    members = scan_members(spark, MemberFiles(members_path))
    return _apply_batch_folders(
        requests_dir, members, Output(spark, output_dir), id_prefix
    ).members.read()


def follow(
    spark: SparkSession,
    stream: str,
    inbox: str,
    output_dir: str,
    members_path: str | None = None,
    interval: str | None = None,
    id_prefix: str = ID_PREFIX,
    idle_minutes: float | None = None,
) -> DataFrame:
    """Stream the files under ``<inbox>/<table>/``, either once or indefinitely at a trigger interval like "1 minute".

    ``stream`` is the name of a ``stream_`` job without that prefix. Streams that use the member table require
    ``members_path``. ``idle_minutes`` applies to ``intake`` and ``idle_chats``.
    """
    idle_timeout = _minutes_to_timedelta(
        IDLE_MINUTES if idle_minutes is None else idle_minutes
    )

    def load_members() -> DataFrame:
        if members_path is None:
            raise ValueError(f"The stream {stream} needs members_path")
        return scan_members(spark, MemberFiles(members_path))

    stream_factories = {
        "commands": lambda: signups.CommandStream(
            spark, load_members(), output_dir, id_prefix
        ),
        "agent_tasks": lambda: signups.AgentTaskStream(
            spark, load_members(), output_dir, id_prefix
        ),
        "chat_signup": lambda: chats.ChatSignupStream(
            spark, load_members(), output_dir, id_prefix
        ),
        "intake": lambda: chats.IntakeStream(
            spark, output_dir, _minutes_to_timedelta(idle_minutes)
        ),
        "idle_chats": lambda: idle_chats.IdleChatStream(
            spark, output_dir, idle_timeout
        ),
        "member_upserts": lambda: signups.MemberUpsertStream(
            spark, load_members(), output_dir
        ),
        "member_commits": lambda: commits.MemberCommitStream(
            spark, load_members(), output_dir
        ),
        "event_projection": lambda: log_consumers.EventProjectionStream(
            spark, output_dir
        ),
        "event_counts": lambda: log_consumers.EventCountStream(spark, output_dir),
        "welcome_messages": lambda: log_consumers.WelcomeStream(
            spark, load_members(), output_dir
        ),
        "onboarding_deadlines": lambda: log_consumers.DeadlineStream(spark, output_dir),
        "request_bursts": lambda: bursts.BurstStream(spark, output_dir),
    }
    if stream not in stream_factories:
        raise ValueError(
            f"There is no stream {stream}; choose one of {', '.join(stream_factories)}"
        )
    job = stream_factories[stream]()
    job.start(inbox, interval).awaitTermination()
    return job.result()


def update_member_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REQUEST_BATCHES,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Apply the full request log in batches and return the updated member table."""
    return _apply_request_log(
        Tables(spark, data_dir), Output(spark, output_dir), batches, id_prefix
    ).members.read()


def publish_events(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = REQUEST_BATCHES,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Apply the full request log in batches and return the event log, with one event per accepted command."""
    return _apply_request_log(
        Tables(spark, data_dir), Output(spark, output_dir), batches, id_prefix
    ).events.read()


def fetch_members_from_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    after_batch: int | None = None,
    as_of: date = TRAFFIC_ENDS_ON,
) -> DataFrame:
    """Serve each fetch request from a sign-up job's member store, reading only the requested members.

    ``store_dir`` is that job's output directory, and the job may be running. Results reflect its last committed batch,
    or ``after_batch``. Without a ``store_dir``, the request log in ``data_dir`` is first applied to a new store.
    """
    tables = Tables(spark, data_dir)
    return (
        _open_store_reader(tables, store_dir, after_batch)
        .lookup_by_id(tables.requests(FETCH), as_of)
        .select(*FETCHED)
    )


def lookup_by_email_from_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    after_batch: int | None = None,
    as_of: date = TRAFFIC_ENDS_ON,
) -> DataFrame:
    """Look up each email check in a member store, returning whether the address is taken and by which member."""
    tables = Tables(spark, data_dir)
    return (
        _open_store_reader(tables, store_dir, after_batch)
        .lookup_by_email(tables.email_checks(), as_of)
        .select(*CHECKED)
    )


def stream_commands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Stream registrations and onboardings, returning each outcome with the member's final status."""
    tables = Tables(spark, data_dir)
    return backfill(
        signups.CommandStream(spark, tables.members(), output_dir, id_prefix),
        tables,
        batches,
    )


def stream_agent_tasks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Stream agent tasks and return the members they create."""
    tables = Tables(spark, data_dir)
    return backfill(
        signups.AgentTaskStream(spark, tables.members(), output_dir, id_prefix),
        tables,
        batches,
    )


def stream_chat_signup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Process chat turns and model replies as two streams and return the members they create."""
    tables = Tables(spark, data_dir)
    return backfill(
        chats.ChatSignupStream(spark, tables.members(), output_dir, id_prefix),
        tables,
        batches,
    )


def stream_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    idle_minutes: float | None = None,
) -> DataFrame:
    """Stream chats and return the rule-based response to each live turn.

    If ``idle_minutes`` is set, a chat's state expires after that many minutes of inactivity.
    """
    return backfill(
        chats.IntakeStream(spark, output_dir, _minutes_to_timedelta(idle_minutes)),
        Tables(spark, data_dir),
        batches,
    )


def stream_idle_chats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    idle_minutes: float = IDLE_MINUTES,
) -> DataFrame:
    """Detect turns after which an applicant went idle with an incomplete sign-up, and whether they resumed."""
    job = idle_chats.IdleChatStream(
        spark, output_dir, _minutes_to_timedelta(idle_minutes)
    )
    return backfill(job, Tables(spark, data_dir), batches)


def stream_member_upserts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Upsert the stream of saves into a replica of the member table."""
    tables = Tables(spark, data_dir)
    return backfill(
        signups.MemberUpsertStream(spark, tables.members(), output_dir), tables, batches
    )


def stream_member_commits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Check each streamed save against the database constraints. Maintains ``members`` and ``quarantine``."""
    tables = Tables(spark, data_dir)
    return backfill(
        commits.MemberCommitStream(spark, tables.members(), output_dir), tables, batches
    )


def stream_event_projection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Maintain a status table for downstream services, using only the service log."""
    return backfill(
        log_consumers.EventProjectionStream(spark, output_dir),
        Tables(spark, data_dir),
        batches,
    )


def stream_event_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Count registrations and onboardings per hour from the service log."""
    return backfill(
        log_consumers.EventCountStream(spark, output_dir),
        Tables(spark, data_dir),
        batches,
    )


def stream_welcome_messages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Return the outbox, with one welcome message for each member with an onboarding event in the service log."""
    tables = Tables(spark, data_dir)
    return backfill(
        log_consumers.WelcomeStream(spark, tables.members(), output_dir, as_of),
        tables,
        batches,
    )


def stream_onboarding_deadlines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Classify each member in the service log as on time, overdue or pending against a one-day onboarding deadline."""
    return backfill(
        log_consumers.DeadlineStream(spark, output_dir),
        Tables(spark, data_dir),
        batches,
    )


def stream_request_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = BACKFILL_BATCHES,
) -> DataFrame:
    """Detect bursts of calls for the same member id in the request stream."""
    return backfill(
        bursts.BurstStream(spark, output_dir), Tables(spark, data_dir), batches
    )


def _minutes_to_timedelta(minutes: float | None) -> timedelta | None:
    return None if minutes is None else timedelta(minutes=minutes)


def _open_store_reader(
    tables: Tables, store_dir: str | None, after_batch: int | None
) -> StoreReader:
    output = Output(tables.spark, store_dir)
    if store_dir is None:
        store = MemberStore(output, WEB_REQUESTS)
        store.start_from(tables.members())
        store.apply(0, tables.calls(REGISTER, ONBOARD))
    return StoreReader(output, after_batch)


def _apply_request_log(
    tables: Tables, output: Output, batches: int, id_prefix: str
) -> MemberStore:
    members = tables.members()
    split_into_batches(tables, REQUESTS, batches, output, "inbox")
    return _apply_batch_folders(output.path("inbox"), members, output, id_prefix)


def _apply_batch_folders(
    requests_dir: str, members: DataFrame, output: Output, id_prefix: str
) -> MemberStore:
    spark = output.spark
    store = MemberStore(output, WEB_REQUESTS, id_prefix)
    store.start_from(members)
    committed_batches = store.events.batches()
    for batch_id, batch_dir in list_batch_folders(spark, requests_dir).items():
        if batch_id not in committed_batches:
            raw_requests = spark.read.schema(REQUESTS.schema).parquet(
                batch_dir, recursiveFileLookup=True
            )
            store.apply(batch_id, filter_requests_by_kind(raw_requests))
    return store
