"""Command validation that does not require the member table.

Each operator takes commands with raw fields and returns them normalized, with goals serialized for storage, the
birth date parsed to a date, and the first validation error in ``code``. ``member_id`` identifies the target member:
for a valid registration, it is the id that will be assigned unless it is already in use.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ID_PREFIX, ONBOARD, REGISTER
from rosterflow.functions import identity, profile
from rosterflow.functions.checks import (
    Checks,
    first_matching_label,
    order_checks,
    is_ok,
)
from rosterflow.functions.instants import utc_date
from rosterflow.operators.frames import with_column_no_pushdown, with_code
from rosterflow.operators.ingest import PROFILE_SHAPE_CODES

# Error codes in order of precedence, for a registration and for the profile included in a sign-up task.
REGISTRATION_CODES = (
    codes.EMAIL_BLANK,
    codes.NAME_BLANK,
    codes.EMAIL_INVALID,
    codes.NAME_TOO_LONG,
    codes.EMAIL_TOO_LONG,
)
PROFILE_CODES = (*PROFILE_SHAPE_CODES, codes.DOB_NOT_PAST)


def validate_registrations(
    registrations: DataFrame, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Validate the ``email`` and ``full_name`` columns."""
    validated = with_code(_clean_applicant(registrations), _registration_checks())
    return validated.withColumn(
        "member_id", F.when(is_ok(), identity.derive_member_id("email", id_prefix))
    )


def validate_onboardings(onboardings: DataFrame) -> DataFrame:
    """Validate the ``member_id``, ``goals`` and ``date_of_birth`` columns.

    The check that the birth date is in the past is deferred, because an unknown-member error takes precedence.
    """
    parsed = _parse_profile(onboardings).withColumn(
        "member_id", identity.canonical_id("member_id")
    )
    checks = {
        **order_checks(_profile_checks(), PROFILE_SHAPE_CODES),
        **identity.id_checks("member_id"),
    }
    return _encode_profile(with_code(parsed, checks))


def validate_requests(requests: DataFrame, id_prefix: str = ID_PREFIX) -> DataFrame:
    """Validate a mixed log of register, onboard and fetch requests in one pass, using the rules for each ``kind``."""
    is_register = F.col("kind") == REGISTER
    is_onboard = F.col("kind") == ONBOARD
    parsed = _parse_profile(_clean_applicant(requests)).withColumn(
        "member_id", identity.canonical_id("member_id")
    )
    rules = [
        (is_register, _registration_checks()),
        (is_onboard, order_checks(_profile_checks(), PROFILE_SHAPE_CODES)),
        (~is_register, identity.id_checks("member_id")),
    ]
    validated = with_code(
        parsed,
        {
            code: applies & fails
            for applies, checks in rules
            for code, fails in checks.items()
        },
    )
    member_id = F.when(~is_register, F.col("member_id")).when(
        is_ok(), identity.derive_member_id("email", id_prefix)
    )
    return _encode_profile(validated).withColumn("member_id", member_id)


def validate_intents(intents: DataFrame, id_prefix: str = ID_PREFIX) -> DataFrame:
    """Validate sign-up intents, setting ``code`` for the registration and ``profile_code`` for the onboarding."""
    parsed = _parse_profile(validate_registrations(intents, id_prefix))
    profile_code = first_matching_label(order_checks(_profile_checks(), PROFILE_CODES))
    return _encode_profile(
        with_column_no_pushdown(parsed, "profile_code", profile_code)
    )


def _clean_applicant(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "email": identity.clean_email("email"),
            "full_name": identity.clean_name("full_name"),
        }
    )


def _registration_checks() -> Checks:
    return order_checks(
        {**identity.email_checks("email"), **identity.name_checks("full_name")},
        REGISTRATION_CODES,
    )


def _parse_profile(df: DataFrame) -> DataFrame:
    return df.withColumn("_born", profile.parse_birth_date("date_of_birth"))


def _profile_checks() -> Checks:
    return {
        **profile.goal_checks("goals"),
        **profile.birth_date_checks("date_of_birth", "_born", utc_date("ts")),
    }


def _encode_profile(df: DataFrame) -> DataFrame:
    encoded = {
        "goals": profile.serialize_goals(profile.normalize_goals("goals")),
        "date_of_birth": F.col("_born"),
    }
    return df.withColumns(encoded).drop("_born")
