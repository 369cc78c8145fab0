"""Jobs that read, export, upsert and audit the member table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.domain import FETCH
from rosterflow.operators import audits, codec, commits, dumps, events, lookups, saves
from rosterflow.operators.frames import filter_accepted, filter_rejected
from rosterflow.plans.defaults import SNAPSHOT_DAY
from rosterflow.schemas import EVENT_COLUMNS, MEMBER_COLUMNS
from rosterflow.sources import members as member_sources
from rosterflow.sources.catalog import MemberIndex
from rosterflow.sources.folders import materialize
from rosterflow.sources.index_versions import IndexVersions, rivals
from rosterflow.sources.output import Output
from rosterflow.sources.publishing import ConstraintViolation, publish_members
from rosterflow.sources.tables import LOG_LINES, SAVES, Tables

FETCHED = ("seq", "member_id", "code", *MEMBER_COLUMNS[1:])
CHECKED = (
    "check_id",
    "email",
    "code",
    "is_taken",
    "member_id",
    "full_name",
    "status",
    "goals",
)


def scan_members(
    spark: SparkSession,
    data_dir: str | None = None,
    jdbc_url: str | None = None,
    table: str = "member",
) -> DataFrame:
    """Read the raw member table from the data directory or over JDBC, failing on a schema mismatch."""
    if (data_dir is None) == (jdbc_url is None):
        raise ValueError("Give either data_dir or jdbc_url")
    if jdbc_url:
        return member_sources.scan_members(
            spark, member_sources.MemberDatabase(jdbc_url, table)
        )
    return Tables(spark, data_dir).members()


def decode_members(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Decode stored rows into typed member records, flagging corrupt rows with an error code."""
    return codec.decode_members(Tables(spark, data_dir).members(), as_of)


def encode_members(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten each member save into the storage schema. Writes ``members``."""
    return Output(spark, output_dir).write(
        "members", _read_encoded_saves(Tables(spark, data_dir)).drop("ts")
    )


def member_views(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the client-facing view of each valid member."""
    return codec.build_member_views(Tables(spark, data_dir).members(), as_of)


def export_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export valid members in the service's JSON response format. Writes ``documents`` as JSON Lines."""
    documents = member_views(spark, data_dir, as_of).select(
        codec.member_response_json()
    )
    written = Output(spark, output_dir).write_lines("documents", documents)
    return written.select(F.get_json_object("document", "$.id").alias("id"), "document")


def member_summaries(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return the welcome message, first name and goal labels for each onboarded member."""
    return codec.build_member_summaries(member_views(spark, data_dir, as_of))


def fetch_members(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Resolve each fetch request against the current member table, returning the member view or an error code."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_by_id(tables.requests(FETCH), tables.members(), as_of).select(
        *FETCHED
    )


def lookup_by_email(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return whether each requested email address is taken, and by which member."""
    tables = Tables(spark, data_dir)
    return lookups.lookup_by_email(
        tables.email_checks(), tables.members(), as_of
    ).select(*CHECKED)


def fetch_members_indexed(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    at_seq: int | None = None,
) -> DataFrame:
    """Like ``fetch_members``, but join against an index bucketed by id, built on the first run and then reused.

    Reads the latest index version or, if ``at_seq`` is given, the latest with no saves after that sequence number.
    """
    tables = Tables(spark, data_dir)
    members = _open_index_versions(tables, index_dir).at(at_seq).by_id()
    return lookups.lookup_by_id(
        tables.requests(FETCH), members, as_of, bucketed=True
    ).select(*FETCHED)


def lookup_by_email_indexed(
    spark: SparkSession,
    data_dir: str,
    index_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
    at_seq: int | None = None,
) -> DataFrame:
    """Like ``lookup_by_email``, but use an index bucketed by email, versioned as in ``fetch_members_indexed``."""
    tables = Tables(spark, data_dir)
    email_index = _open_index_versions(tables, index_dir).at(at_seq).by_email()
    return lookups.lookup_by_email(
        tables.email_checks(), email_index, as_of, bucketed=True
    ).select(*CHECKED)


def upsert_members_indexed(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Upsert unapplied saves into the bucketed member table without shuffling the existing members.

    ``holds_email`` is true if an email lookup resolves to this member rather than another with the same address.
    """
    tables = Tables(spark, data_dir)
    index = _open_index_versions(tables, index_dir).apply(
        codec.encode_members(tables.delivered(SAVES))
    )
    email_conflicts = index.dealt(
        rivals(index).select("id", F.lit(False).alias("holds_email")), "id"
    )
    return (
        index.by_id().join(email_conflicts, "id", "left").fillna({"holds_email": True})
    )


def upsert_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    enforce_constraints: bool = False,
) -> DataFrame:
    """Upsert the latest save for each id into the member table. Writes ``members``.

    With ``enforce_constraints``, the job fails without publishing if the result violates a database constraint.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    merged = saves.upsert_members(tables.members(), _read_encoded_saves(tables))
    return (
        publish_members(output, "members", merged)
        if enforce_constraints
        else output.write("members", merged)
    )


def commit_member_saves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    all_or_nothing: bool = False,
) -> DataFrame:
    """Validate saves against the database constraints. Writes ``verdicts``, ``quarantine`` and then ``members``.

    With ``all_or_nothing``, any rejected save fails the job before ``members`` is written.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    members = tables.members()
    checked_saves = output.finish(
        "verdicts",
        lambda: commits.check_save_constraints(members, _read_encoded_saves(tables)),
    )
    quarantine = output.finish("quarantine", lambda: filter_rejected(checked_saves))
    if all_or_nothing and not quarantine.isEmpty():
        raise ConstraintViolation(
            quarantine.select("seq", "sent_id", "code"), output.path("quarantine")
        )
    output.finish(
        "members", lambda: commits.apply_accepted_saves(members, checked_saves)
    )
    return checked_saves.select("seq", "id", "code", "merge_action", "held_by")


def member_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the SCD Type 2 member history, with each version's valid ``seq`` range. Writes ``history``."""
    tables = Tables(spark, data_dir)
    return Output(spark, output_dir).write(
        "history",
        saves.build_member_history(tables.members(), _read_encoded_saves(tables)),
    )


def audit_member_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find saves that modify immutable fields, revert or overwrite an onboarding, or reuse another member's email."""
    tables = Tables(spark, data_dir)
    return saves.audit_member_saves(tables.members(), _read_encoded_saves(tables))


def audit_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the member dump against the database constraints, returning one row per violation."""
    return audits.audit_members(Tables(spark, data_dir).member_dump())


def audit_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members whose status, profile, timestamps or email violate the lifecycle rules."""
    return audits.audit_lifecycle(Tables(spark, data_dir).members())


def diff_member_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the member dump against the member table, flagging whether each change is expected."""
    tables = Tables(spark, data_dir)
    return dumps.diff_member_dump(tables.member_dump(), tables.members())


def restore_member_dump(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return a restore verdict for each distinct dump row. Writes the restored ``members`` and ``quarantine``."""
    output = Output(spark, output_dir)
    checked_dump = materialize(
        dumps.restore_member_dump(Tables(spark, data_dir).member_dump())
    )
    is_restored = F.col("verdict") == dumps.RESTORED
    output.write("members", checked_dump.where(is_restored).drop("verdict"))
    output.write("quarantine", checked_dump.where(~is_restored))
    return checked_dump


def recover_member_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the member table from the dump and the event log, reporting whether each member is fully recoverable.

    Writes the recovered ``members``, the ``incomplete`` members, ``quarantined_rows`` and ``quarantined_lines``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    checked_dump = materialize(dumps.restore_member_dump(tables.member_dump()))
    parsed_lines = materialize(events.parse_event_log(tables.delivered(LOG_LINES)))
    is_restored = F.col("verdict") == dumps.RESTORED
    is_recovered = F.col("verdict") == dumps.RECOVERED
    members = materialize(
        dumps.recover_members(
            checked_dump.where(is_restored), filter_accepted(parsed_lines)
        )
    )
    output.write("quarantined_rows", checked_dump.where(~is_restored))
    output.write(
        "quarantined_lines",
        LOG_LINES.once(filter_rejected(parsed_lines).drop(*EVENT_COLUMNS)),
    )
    output.write("incomplete", members.where(~is_recovered))
    output.write("members", members.where(is_recovered).select(*MEMBER_COLUMNS))
    return members


def member_events(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Derive registration and onboarding events from the member table."""
    return events.derive_member_events(Tables(spark, data_dir).members(), as_of)


def export_event_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    as_of: date = SNAPSHOT_DAY,
) -> DataFrame:
    """Export events derived from the member table in the service's log format, to backfill a lost log.

    Writes ``service_logs.parquet``, so jobs that read the log can use the output directory as their ``data_dir``.
    """
    lines = events.format_log_lines(member_events(spark, data_dir, as_of))
    return Output(spark, output_dir).write(f"{LOG_LINES.name}.parquet", lines)


def parse_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the domain event lines in the service log and parse them into typed events."""
    lines = LOG_LINES.once(
        events.filter_event_lines(Tables(spark, data_dir).delivered(LOG_LINES))
    )
    return events.parse_event_log(lines).select("line_id", "code", *EVENT_COLUMNS)


def reconcile_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between the service log and the member table, since saving and logging are not atomic."""
    tables = Tables(spark, data_dir)
    return events.reconcile_event_log(
        events.parse_valid_events(tables.delivered(LOG_LINES)), tables.members()
    )


def _open_index_versions(tables: Tables, index_dir: str | None) -> IndexVersions:
    return IndexVersions(MemberIndex(Output(tables.spark, index_dir), tables.members))


def _read_encoded_saves(tables: Tables) -> DataFrame:
    return codec.encode_members(tables.read(SAVES))
