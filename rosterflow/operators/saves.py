"""Upsert, version and audit full member records saved by a back-office writer.

Saves use the storage schema plus ``seq``, which determines their order regardless of ``ts``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.domain import ONBOARDED
from rosterflow.functions.checks import all_matching_labels, first_matching_label
from rosterflow.operators import sequences
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import skew_join
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.folders import materialize

_SNAPSHOT_SEQ = -(2**63)


def get_latest_saves(saves: DataFrame) -> DataFrame:
    """Return each id's save with the highest ``seq``, renamed to ``last_seq``. Also supports streaming input."""
    row = F.struct(*MEMBER_COLUMNS[1:], F.col("seq").alias("last_seq"))
    return (
        saves.groupBy("id").agg(F.max_by(row, "seq").alias("row")).select("id", "row.*")
    )


def upsert_members(members: DataFrame, saves: DataFrame) -> DataFrame:
    """Upsert saves into the member table by id. The latest save replaces the whole row, without validation."""
    stored_df = members.select("id", F.struct(*MEMBER_COLUMNS[1:]).alias("stored"))
    merge_actions = {"kept": F.isnull("last_seq"), "inserted": F.isnull("stored")}
    return stored_df.join(get_latest_saves(saves), "id", "full").select(
        "id",
        *(
            F.nvl2("last_seq", name, f"stored.{name}").alias(name)
            for name in MEMBER_COLUMNS[1:]
        ),
        "last_seq",
        first_matching_label(merge_actions, otherwise="replaced").alias("merge_action"),
    )


def build_member_history(members: DataFrame, saves: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, each version valid from ``from_seq`` until ``to_seq``. No-op saves are skipped."""
    states = _with_previous_state(members, saves)
    versions = materialize(
        states.where(~F.struct(*MEMBER_COLUMNS[1:]).eqNullSafe(F.col("before"))).drop(
            "before"
        )
    )
    aggregates = {
        "version_no": sequences.total(F.lit(1)),
        "to_seq": sequences.next_non_null(F.col("seq")),
    }
    return sequences.with_running_aggregates(
        versions, "id", "position", aggregates
    ).select(
        *MEMBER_COLUMNS,
        "version_no",
        F.col("seq").alias("from_seq"),
        "to_seq",
        F.col("ts").alias("saved_at"),
        F.isnull("to_seq").alias("is_current"),
    )


def members_as_of(history: DataFrame, seq: int) -> DataFrame:
    """Return the member snapshot just after save ``seq``, given the output of ``build_member_history``."""
    has_started = F.isnull("from_seq") | (F.col("from_seq") <= seq)
    is_still_valid = F.isnull("to_seq") | (F.col("to_seq") > seq)
    return history.where(has_started & is_still_valid).select(*MEMBER_COLUMNS)


def audit_member_saves(members: DataFrame, saves: DataFrame) -> DataFrame:
    """Compare each save with the state it replaced and return one row per rule violation."""

    def has_changed(name: str) -> Column:
        return ~F.equal_null(name, f"before.{name}")

    was_onboarded = F.col("before.status") == ONBOARDED
    is_onboarded = F.col("status") == ONBOARDED
    profile_changed = (
        has_changed("goals")
        | has_changed("date_of_birth")
        | has_changed("onboarded_at")
    )
    violations = {
        "EMAIL_CHANGED": has_changed("email"),
        "NAME_CHANGED": has_changed("full_name"),
        "REGISTERED_AT_CHANGED": has_changed("registered_at"),
        "STATUS_REVERTED": was_onboarded & ~is_onboarded,
        "PROFILE_OVERWRITTEN": was_onboarded & is_onboarded & profile_changed,
    }
    updates = _with_previous_state(members, saves).where(F.isnotnull("before"))
    return union_by_name(
        updates.select(
            "seq", "id", F.explode(all_matching_labels(violations)).alias("violation")
        ),
        _find_email_reuse(members, saves).select(
            "seq", "id", F.lit("EMAIL_REUSED").alias("violation")
        ),
    )


def _union_member_states(members: DataFrame, saves: DataFrame) -> DataFrame:
    return union_by_name(members, saves).withColumn(
        "position", F.coalesce("seq", F.lit(_SNAPSHOT_SEQ))
    )


def _with_previous_state(members: DataFrame, saves: DataFrame) -> DataFrame:
    previous_state = sequences.previous_non_null(F.struct(*MEMBER_COLUMNS[1:]))
    return sequences.with_running_aggregates(
        _union_member_states(members, saves),
        "id",
        "position",
        {"before": previous_state},
    )


def _find_email_reuse(members: DataFrame, saves: DataFrame) -> DataFrame:
    """Return every save of an email at or after the point where a second id first used it."""
    first_uses = (
        _union_member_states(members, saves)
        .groupBy("email", "id")
        .agg(F.min("position").alias("shared_from"))
    )
    # Filtering on the rank lets Spark keep only two rows per email before the shuffle.
    ranked_df = first_uses.withColumn(
        "place", F.row_number().over(Window.partitionBy("email").orderBy("shared_from"))
    )
    shared_emails = ranked_df.where("place = 2").select("email", "shared_from")
    return skew_join(
        saves, shared_emails, ["email"], spread_by=["seq"], how="inner"
    ).where("seq >= shared_from")
