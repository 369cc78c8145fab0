"""Compare member table dumps with the live table, and restore a valid table from a dump."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ONBOARDED, REGISTERED
from rosterflow.functions.checks import all_matching_labels, first_matching_label
from rosterflow.functions.identity import canonical_id, id_checks
from rosterflow.functions.profile import normalize_goals, serialize_goals
from rosterflow.operators.audits import row_constraints
from rosterflow.operators.events import (
    earliest_event_aggregates,
    derive_member_statuses,
)
from rosterflow.operators.frames import union_by_name
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.folders import materialize

RESTORED = "RESTORED"
RECOVERED = "RECOVERED"

# Verdicts for dump rows, indexed by the number of restore checks passed.
_VERDICTS = ["INVALID", "SUPERSEDED", "EMAIL_TAKEN", RESTORED]


def diff_member_dump(dump: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per id that differs between an older dump and the member table, with an ``is_expected`` flag."""
    state = F.struct(*MEMBER_COLUMNS[1:])
    dump_states = (
        dump.where(F.isnotnull("id"))
        .groupBy("id")
        .agg(F.min(state).alias("old"), F.max(state).alias("other"))
    )
    change_conditions = {
        "AMBIGUOUS": F.col("old") != F.col("other"),
        "ADDED": F.isnull("old"),
        "REMOVED": F.isnull("new"),
        "CHANGED": F.col("old") != F.col("new"),
    }
    joined = dump_states.join(members.select("id", state.alias("new")), "id", "full")
    differences = joined.withColumn(
        "change_kind", first_matching_label(change_conditions, otherwise=None)
    )

    kind = F.col("change_kind")
    differs = {
        name: ~F.equal_null(f"old.{name}", f"new.{name}") for name in MEMBER_COLUMNS[1:]
    }
    newly_onboarded = (F.col("old.status") == REGISTERED) & (
        F.col("new.status") == ONBOARDED
    )
    same_identity = ~(
        differs["email"] | differs["full_name"] | differs["registered_at"]
    )
    return differences.where(kind.isNotNull()).select(
        "id",
        "change_kind",
        F.when(
            kind == "CHANGED", F.array_join(all_matching_labels(differs), ",")
        ).alias("changed_columns"),
        F.when((kind == "CHANGED") & newly_onboarded & same_identity, True)
        .otherwise(kind == "ADDED")
        .alias("is_expected"),
    )


def restore_member_dump(dump: DataFrame) -> DataFrame:
    """Assign each distinct dump row a ``verdict`` so that the RESTORED rows satisfy all database constraints.

    A row must pass three checks: satisfy the row-level constraints, be the latest state of its id, and be the
    earliest registration of its email. Deduplication uses aggregates, so a placeholder email cannot cause skew.
    """
    rows = dump.withColumn("row", F.struct(*MEMBER_COLUMNS))
    valid = rows.where(
        first_matching_label({**row_constraints(), **id_checks(canonical_id("id"))})
        == codes.OK
    )
    latest_state_first = F.struct(
        F.isnull("onboarded_at"), -F.unix_micros("onboarded_at"), "row"
    )
    latest_per_id = valid.groupBy(F.lower("id")).agg(
        F.min(latest_state_first)["row"].alias("row")
    )
    registration_order = F.struct("row.registered_at", "row.id")
    earliest_per_email = latest_per_id.groupBy("row.email").agg(
        F.min_by("row", registration_order).alias("row")
    )

    stages = (rows, valid, latest_per_id, earliest_per_email)
    stage_rows = union_by_name(
        *(
            stage.select("row", F.lit(index).alias("cleared"))
            for index, stage in enumerate(stages)
        )
    )
    verdicts = stage_rows.groupBy("row").agg(
        F.get(F.lit(_VERDICTS), F.max("cleared")).alias("verdict")
    )
    return verdicts.select("row.*", "verdict")


def recover_members(restored: DataFrame, events: DataFrame) -> DataFrame:
    """Roll restored members forward using the logged events, and add an ``origin`` and a ``verdict`` to each.

    Events contain neither name nor birth date, so a member who appears only in the log cannot be fully recovered.
    """
    logged = derive_member_statuses(
        events.groupBy("member_id").agg(*earliest_event_aggregates())
    ).withColumnRenamed("member_id", "id")
    log_columns = {
        name: F.col(name) if name in logged.columns else F.lit(None)
        for name in MEMBER_COLUMNS[1:]
    }
    log_columns["goals"] = serialize_goals(normalize_goals(F.split("goals", ",")))
    joined = restored.select(
        F.lower("id").alias("id"), F.struct("*").alias("dump")
    ).join(logged, "id", "full")

    is_log_only = F.isnull("dump")
    newly_onboarded = (F.col("status") == ONBOARDED) & (
        F.col("dump.status") != ONBOARDED
    )
    onboarding_columns = ("status", "goals", "date_of_birth", "onboarded_at")
    merged_columns = (
        F.when(
            is_log_only | (newly_onboarded & F.lit(name in onboarding_columns)), value
        )
        .otherwise(F.col("dump")[name])
        .alias(name)
        for name, value in log_columns.items()
    )
    origin = first_matching_label(
        {"log": is_log_only, "rolled_forward": newly_onboarded}, otherwise="dump"
    )
    members = materialize(joined.select("id", *merged_columns, origin.alias("origin")))

    first_owner_id = F.min(F.struct("registered_at", "id"))["id"].alias("id")
    email_owners = (
        members.groupBy("email")
        .agg(first_owner_id)
        .select("id", F.lit(True).alias("holds_email"))
    )
    required_columns = {
        "REGISTRATION_LOST": "email",
        codes.EMAIL_TAKEN: "holds_email",
        "NAME_LOST": "full_name",
    }
    verdict = first_matching_label(
        {label: F.isnull(name) for label, name in required_columns.items()},
        otherwise=RECOVERED,
    )
    return (
        members.join(email_owners, "id", "left")
        .withColumn("verdict", verdict)
        .drop("holds_email")
    )
