"""Apply saves while enforcing the database constraints that file storage does not."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.functions.checks import is_ok
from rosterflow.functions.identity import canonical_id, id_checks
from rosterflow.operators.audits import length_constraints
from rosterflow.operators.email_claims import find_rejected_claims
from rosterflow.operators.frames import filter_accepted, union_by_name, with_code
from rosterflow.operators.saves import upsert_members
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.folders import materialize


def check_save_constraints(members: DataFrame, saves: DataFrame) -> DataFrame:
    """Add to each flattened save the ``code`` the database would return if saves ran sequentially in ``seq`` order.

    ``id`` is canonicalized, and ``sent_id`` keeps the original value. Accepted saves get a ``merge_action``. For saves
    whose email is taken, ``held_by`` is the id of its owner. Existing member rows are not validated.
    """
    normalized = saves.withColumns({"sent_id": F.col("id"), "id": canonical_id("id")})
    validated = materialize(
        with_code(normalized, {**id_checks("id"), **length_constraints()})
    )
    conflicts = find_rejected_claims(
        members.select("id", "email"),
        filter_accepted(validated).select("seq", "id", "email"),
    )
    outcomes = with_code(
        validated.join(materialize(conflicts), "seq", "left"),
        {codes.EMAIL_TAKEN: F.isnotnull("held_by")},
    )

    member_versions = union_by_name(
        filter_accepted(outcomes).select("id", "seq"), members.select("id")
    )
    insert_seq = F.when(F.count("seq") == F.count("*"), F.min("seq")).alias("seq")
    inserts = (
        member_versions.groupBy("id")
        .agg(insert_seq)
        .dropna()
        .select("seq", F.lit("inserted").alias("merge_action"))
    )
    merge_action = F.when(is_ok(), F.coalesce("merge_action", F.lit("replaced")))
    return outcomes.join(inserts, "seq", "left").withColumn(
        "merge_action", merge_action
    )


def apply_accepted_saves(members: DataFrame, checked_saves: DataFrame) -> DataFrame:
    """Upsert the accepted saves into the member table."""
    return upsert_members(
        members, filter_accepted(checked_saves).select("seq", *MEMBER_COLUMNS)
    ).select(*MEMBER_COLUMNS)
