"""Derive domain events from members, parse them from the service log, and reconcile the two.

Events contain neither name nor birth date, so the member table cannot be rebuilt from them.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import (
    GOALS,
    MEMBER_ONBOARDED,
    MEMBER_REGISTERED,
    ONBOARDED,
    REGISTERED,
)
from rosterflow.functions.checks import all_matching_labels, is_ok
from rosterflow.functions.documents import format_iso_timestamp
from rosterflow.functions.identity import ID_PATTERN
from rosterflow.functions.profile import ISO_DATE_PATTERN
from rosterflow.operators.codec import decode_members, encode_members
from rosterflow.operators.frames import (
    filter_accepted,
    with_column_no_pushdown,
    null_unless,
    union_by_name,
    with_code,
)
from rosterflow.schemas import EVENT_COLUMNS

# The service's log format for events. The capture groups are the type, member id, email, goals and timestamp.
EVENT_MARKER = "Domain event: "
_EVENT_FORMAT = EVENT_MARKER + "%s[memberId=%s, %s, occurredAt=%s]"
_GOAL_PATTERN = f"(?:{'|'.join(GOALS)})"
_INSTANT_PATTERN = ISO_DATE_PATTERN + r"T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,9})?Z"
_EVENT_PATTERN = (
    rf"({MEMBER_REGISTERED}|{MEMBER_ONBOARDED})\[memberId=({ID_PATTERN}), "
    rf"(?:email=(\S+)|goals=\[({_GOAL_PATTERN}(?:, {_GOAL_PATTERN})*+)\]), occurredAt=({_INSTANT_PATTERN})\]"
)


def derive_events(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Emit a MemberRegistered event for each ``registered_at`` and a MemberOnboarded for each ``onboarded_at``."""
    event_conditions = {
        MEMBER_REGISTERED: F.isnotnull("registered_at"),
        MEMBER_ONBOARDED: F.isnotnull("onboarded_at"),
    }
    is_registration = F.col("event_type") == MEMBER_REGISTERED
    return df.withColumn(
        "event_type", F.explode(all_matching_labels(event_conditions))
    ).select(
        *extra_columns,
        "event_type",
        "member_id",
        F.when(is_registration, F.col("email")).alias("email"),
        F.when(~is_registration, F.col("goals")).alias("goals"),
        F.when(is_registration, F.col("registered_at"))
        .otherwise(F.col("onboarded_at"))
        .alias("occurred_at"),
    )


def derive_member_events(stored: DataFrame, as_of: date) -> DataFrame:
    """Derive events from the valid rows of the member table, to backfill consumers that start late."""
    members = encode_members(
        filter_accepted(decode_members(stored, as_of))
    ).withColumnRenamed("id", "member_id")
    return derive_events(
        null_unless(members, F.col("status") == ONBOARDED, ["onboarded_at"])
    )


def format_log_lines(events: DataFrame) -> DataFrame:
    """Format each event as a service log line, with its ``event_type``, ``member_id`` and a ``code``.

    Line ids increase with event time but are not consecutive. The service cannot log an onboarding without goals, so
    such an event gets null text and the code GOALS_EMPTY.
    """
    goals = F.concat(
        F.lit("goals=["), F.replace("goals", F.lit(","), F.lit(", ")), F.lit("]")
    )
    payload = F.coalesce(F.concat(F.lit("email="), "email"), goals)
    # Fractional seconds are printed in groups of three digits, omitting trailing all-zero groups.
    timestamp = F.regexp_replace(
        format_iso_timestamp("occurred_at"), r"(?:\.000)?000Z", "Z"
    )
    line = F.format_string(_EVENT_FORMAT, "event_type", "member_id", payload, timestamp)
    return events.orderBy(
        "occurred_at", "member_id", F.col("event_type") != MEMBER_REGISTERED
    ).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("occurred_at").alias("logged_at"),
        F.when(payload.isNotNull(), line).alias("log_text"),
        "event_type",
        "member_id",
        F.when(payload.isNull(), codes.GOALS_EMPTY).otherwise(codes.OK).alias("code"),
    )


def filter_event_lines(lines: DataFrame) -> DataFrame:
    """Return the log lines that contain the event marker, whether or not they can be parsed."""
    return lines.where(F.col("log_text").contains(EVENT_MARKER))


def parse_event_log(lines: DataFrame) -> DataFrame:
    """Parse each event line into typed columns, setting ``code`` to UNPARSEABLE on failure."""
    event_text = F.split("log_text", EVENT_MARKER, 2)[1]
    # Extract all capture groups in one pass, delimited by tabs, which no group can contain. No match leaves them empty.
    groups = F.split(
        F.regexp_replace(
            event_text, rf"(?s)\A(?:{_EVENT_PATTERN}\z|.*)", "$1\t$2\t$3\t$4\t$5"
        ),
        "\t",
    )
    fields = {
        name: F.nullif(F.get("_groups", index), F.lit(""))
        for index, name in enumerate(EVENT_COLUMNS)
    }
    fields["goals"] = F.replace(fields["goals"], F.lit(" "))
    fields["occurred_at"] = fields["occurred_at"].try_cast("timestamp")
    parsed = (
        with_column_no_pushdown(filter_event_lines(lines), "_groups", groups)
        .withColumns(fields)
        .drop("_groups")
    )
    payload_mismatch = (F.col("event_type") == MEMBER_REGISTERED) != F.isnotnull(
        "email"
    )
    checked = with_code(
        parsed, {codes.UNPARSEABLE: F.isnull("occurred_at") | payload_mismatch}
    )
    return null_unless(checked, is_ok(), EVENT_COLUMNS)


def parse_valid_events(lines: DataFrame) -> DataFrame:
    """Return the successfully parsed events of a log, each with its ``line_id``."""
    return filter_accepted(parse_event_log(lines)).select("line_id", *EVENT_COLUMNS)


def earliest_event_aggregates() -> list[Column]:
    """Return aggregate expressions for a member's earliest logged ``registration`` and ``onboarding``."""
    event = F.struct("occurred_at", "line_id", "email", "goals")
    event_type = F.col("event_type")
    steps = {"registration": MEMBER_REGISTERED, "onboarding": MEMBER_ONBOARDED}
    return [
        F.min(F.when(event_type == target_type, event)).alias(step)
        for step, target_type in steps.items()
    ]


def derive_member_statuses(earliest_events: DataFrame) -> DataFrame:
    """Derive the logged state of each ``member_id`` from the results of ``earliest_event_aggregates``."""
    return earliest_events.select(
        "member_id",
        "registration.email",
        F.when(F.isnull("onboarding"), REGISTERED).otherwise(ONBOARDED).alias("status"),
        "onboarding.goals",
        F.col("registration.occurred_at").alias("registered_at"),
        F.col("onboarding.occurred_at").alias("onboarded_at"),
    )


def reconcile_event_log(events: DataFrame, stored: DataFrame) -> DataFrame:
    """Return one row per member and discrepancy between the log and the table. Duplicate events count once.

    Logged events and those derived from the table are unioned and grouped, so events present on both sides are
    matched without a join, however many events one member has.
    """
    derived_events = derive_events(
        stored.withColumnRenamed("id", "member_id"), "status"
    )
    all_events = union_by_name(
        events.select(*EVENT_COLUMNS, F.lit(True).alias("logged")), derived_events
    )
    status = F.col("status")
    distinct_events = all_events.groupBy(*EVENT_COLUMNS).agg(
        F.bool_or("logged").alias("logged"),
        F.bool_or(status == ONBOARDED).alias("onboarded"),
    )
    is_logged_registration = F.col("logged") & (
        F.col("event_type") == MEMBER_REGISTERED
    )
    is_logged_onboarding = F.col("logged") & (F.col("event_type") == MEMBER_ONBOARDED)
    is_stored = F.isnotnull("onboarded")
    is_onboarded = F.col("onboarded")
    per_member = distinct_events.groupBy("member_id").agg(
        F.count_if(is_logged_registration).alias("registrations"),
        F.count_if(is_logged_registration & is_stored).alias("matching_registrations"),
        F.count_if(is_logged_onboarding).alias("onboardings"),
        F.count_if(is_logged_onboarding & is_stored).alias("matching_onboardings"),
        F.bool_or(is_onboarded).alias("onboarded"),
    )
    registration_count = F.col("registrations")
    onboarding_count = F.col("onboardings")
    issues = {
        "UNKNOWN_MEMBER": ~is_stored,
        "REGISTRATION_NOT_LOGGED": is_stored & (registration_count == 0),
        "REGISTRATION_DIFFERS": is_stored
        & (registration_count > 0)
        & (F.col("matching_registrations") == 0),
        "ONBOARDING_NOT_LOGGED": is_onboarded & (onboarding_count == 0),
        "ONBOARDING_NOT_STORED": ~is_onboarded & (onboarding_count > 0),
        "ONBOARDING_DIFFERS": is_onboarded
        & (onboarding_count > 0)
        & (F.col("matching_onboardings") == 0),
        "ONBOARDED_TWICE": is_stored & (onboarding_count > 1),
    }
    return per_member.select(
        "member_id", F.explode(all_matching_labels(issues)).alias("issue")
    )
