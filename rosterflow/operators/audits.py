"""Audit member rows for violations of database constraints and domain invariants. File storage enforces neither."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.domain import MAX_LENGTHS, ONBOARDED, REGISTERED
from rosterflow.functions.checks import Checks, all_matching_labels
from rosterflow.functions.identity import clean_email
from rosterflow.functions.instants import utc_date
from rosterflow.functions.profile import is_not_past
from rosterflow.functions.text import is_blank
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import skew_join, repeat_rows

NOT_NULL_COLUMNS = ("id", "email", "full_name", "status", "registered_at")


def row_constraints() -> Checks:
    """Return the checks for row-level database constraints: NOT NULL and maximum length."""
    return {
        **{f"{name.upper()}_NULL": F.isnull(name) for name in NOT_NULL_COLUMNS},
        **length_constraints(),
    }


def length_constraints() -> Checks:
    """Return the checks for maximum column length, measured in code points."""
    return {
        f"{name.upper()}_TOO_LONG": F.length(name) > limit
        for name, limit in MAX_LENGTHS.items()
    }


def has_duplicate_keys(stored_members: DataFrame) -> bool:
    """Return whether any two rows share an id or an email."""
    keys = stored_members.select(F.explode(_unique_keys())).dropna()
    return not keys.groupBy(keys.columns).count().where("count > 1").isEmpty()


def audit_members(stored_members: DataFrame) -> DataFrame:
    """Return one row per stored row and violated database constraint. Duplicate rows are each reported."""
    row_violations = stored_members.select(
        "id",
        "email",
        F.explode(all_matching_labels(row_constraints())).alias("violation"),
    )
    return union_by_name(row_violations, _find_duplicate_keys(stored_members))


def audit_lifecycle(stored_members: DataFrame) -> DataFrame:
    """Return one row per member and invariant violation that database constraints cannot detect."""
    members = stored_members.withColumn("address", clean_email("email"))
    duplicate_emails = (
        members.groupBy("address")
        .agg((F.count("*") > 1).alias("is_shared"))
        .where("is_shared")
    )
    is_onboarded = F.col("status") == ONBOARDED
    is_registered = F.col("status") == REGISTERED
    has_profile = (
        ~is_blank("goals") | F.isnotnull("date_of_birth") | F.isnotnull("onboarded_at")
    )
    violations = {
        "ONBOARDED_WITHOUT_GOALS": is_onboarded & is_blank("goals"),
        "ONBOARDED_WITHOUT_TIME": is_onboarded & F.isnull("onboarded_at"),
        "PROFILE_TOO_EARLY": is_registered & has_profile,
        "ONBOARDED_BEFORE_REGISTERED": F.col("onboarded_at") < F.col("registered_at"),
        "BIRTH_NOT_PAST": is_not_past("date_of_birth", utc_date("onboarded_at")),
        "EMAIL_NOT_NORMAL": F.col("address") != F.col("email"),
        "EMAIL_SHARED": F.col("is_shared"),
    }
    joined = skew_join(members, duplicate_emails, ["address"], spread_by=["id"])
    return joined.select(
        "id", F.explode(all_matching_labels(violations)).alias("violation")
    )


def _unique_keys() -> Column:
    return F.create_map(
        F.lit("ID_REPEATED"), F.lower("id"), F.lit("EMAIL_REPEATED"), "email"
    )


def _find_duplicate_keys(stored_members: DataFrame) -> DataFrame:
    """Return rows with a duplicate id (case-insensitive) or email.

    Rows with the same id and email are pre-aggregated into a count for the join, then expanded again.
    """
    row_counts = stored_members.groupBy("id", "email").agg(F.count("*").alias("copies"))
    row_keys = row_counts.select(
        "*", F.explode(_unique_keys()).alias("violation", "key")
    ).where(F.isnotnull("key"))
    duplicate_keys = (
        row_keys.groupBy("violation", "key")
        .agg(F.sum("copies").alias("holders"))
        .where("holders > 1")
    )
    violations = skew_join(
        row_keys,
        duplicate_keys,
        ["violation", "key"],
        spread_by=["id", "email"],
        how="inner",
    )
    return repeat_rows(
        violations.select("id", "email", "violation", "copies"), times="copies"
    )
