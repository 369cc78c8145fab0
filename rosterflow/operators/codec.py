"""Conversions between the member table's storage schema, typed members and client-facing views."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ONBOARDED, REGISTERED
from rosterflow.functions import identity, messages, profile
from rosterflow.functions.checks import is_ok
from rosterflow.functions.documents import to_json_document
from rosterflow.functions.text import split_trimmed
from rosterflow.operators.frames import filter_accepted, null_unless, with_code
from rosterflow.schemas import MEMBER_COLUMNS

# Maps each column name to its key in the service's JSON response.
RESPONSE_KEYS = {
    "id": "id",
    "email": "email",
    "full_name": "fullName",
    "status": "status",
    "goals": "goals",
    "date_of_birth": "dateOfBirth",
    "registered_at": "registeredAt",
    "onboarded_at": "onboardedAt",
}


def decode_members(stored_members: DataFrame, as_of: date) -> DataFrame:
    """Decode stored rows into typed members, revalidating every field.

    Blank goals mean there is no profile, so any stored birth date is set to null too. A corrupt row keeps only
    its id and the ``code`` of its first failed check. The status is not validated against the profile.
    """
    cleaned = stored_members.withColumns(
        {
            "email": identity.clean_email("email"),
            "full_name": identity.clean_name("full_name"),
            "goals": split_trimmed("goals"),
        }
    )
    checks = {
        codes.GOAL_UNKNOWN: profile.goal_checks("goals")[codes.GOAL_UNKNOWN],
        codes.GOALS_EMPTY: F.array_size("goals") == 0,
        codes.DOB_NOT_PAST: profile.is_not_past("date_of_birth", F.lit(as_of)),
        **identity.id_checks(identity.canonical_id("id")),
        **identity.email_checks("email"),
        **identity.name_checks("full_name"),
        codes.ROW_CORRUPT: (
            F.isnull("status")
            | F.isnull("registered_at")
            | ~F.col("status").isin(REGISTERED, ONBOARDED)
        ),
    }
    validated = with_code(
        null_unless(cleaned, F.isnotnull("goals"), ["date_of_birth"]), checks
    )
    return null_unless(
        validated.withColumn("goals", profile.normalize_goals("goals")),
        is_ok(),
        MEMBER_COLUMNS[1:],
    )


def encode_members(members: DataFrame) -> DataFrame:
    """Flatten members into the storage schema, with any extra columns first. No validation is performed.

    The profile may be a nested ``profile`` column or the flat columns returned by ``decode_members``.
    """
    if "profile" in members.columns:
        members = members.select("*", "profile.*").drop("profile")
    extra_columns = [name for name in members.columns if name not in MEMBER_COLUMNS]
    return members.withColumn("goals", profile.serialize_goals("goals")).select(
        *extra_columns, *MEMBER_COLUMNS
    )


def build_member_views(stored_members: DataFrame, as_of: date) -> DataFrame:
    """Build the read model: all valid members, with an empty goal list for those without a profile."""
    return filter_accepted(decode_members(stored_members, as_of)).withColumn(
        "goals", F.coalesce("goals", F.array())
    )


def member_response_json() -> Column:
    """Serialize a member view as a line of JSON in the service's response format."""
    return to_json_document(
        *(F.col(name).alias(key) for name, key in RESPONSE_KEYS.items())
    ).alias("document")


def build_member_summaries(views: DataFrame) -> DataFrame:
    """Return the first name, readable goal labels and welcome message for each onboarded member."""
    return views.where(F.col("status") == ONBOARDED).select(
        "id",
        F.substring_index("full_name", " ", 1).alias("first_name"),
        F.translate(F.lower(F.array_join("goals", ", ")), "_", " ").alias(
            "goal_labels"
        ),
        messages.welcome_message("full_name", "id", "goals").alias("welcome"),
    )
