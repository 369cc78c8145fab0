"""Parse raw JSON bodies into typed commands.

Each operator replaces ``body`` with the fields as they were sent, adds ``code``, and passes the other columns
through. The fields of a malformed body are null. Numbers and booleans in string fields are coerced to strings.
Trailing text after the object is ignored, and a duplicate key makes the body malformed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ONBOARD, REGISTER, REQUIRED_FIELDS
from rosterflow.functions import documents, profile
from rosterflow.functions.checks import all_matching_labels, order_checks, is_ok
from rosterflow.functions.instants import utc_date
from rosterflow.functions.text import is_blank
from rosterflow.operators.frames import with_column_no_pushdown, with_code

# Mappings from JSON key to output column.
REGISTRATION_KEYS = {"email": "email", "fullName": "full_name"}
ONBOARDING_KEYS = {"goals": "goals", "dateOfBirth": "date_of_birth"}
INTENT_KEYS = {
    "full_name": "full_name",
    "email": "email",
    "goals": "goals",
    "date_of_birth": "date_of_birth",
}

# Errors that prevent an onboarding body from being parsed as a profile, in order of precedence.
PROFILE_SHAPE_CODES = (codes.GOAL_UNKNOWN, codes.DOB_INVALID, codes.GOALS_EMPTY)


def ingest_registrations(raw: DataFrame) -> DataFrame:
    """Parse ``email`` and ``full_name``, flagging malformed JSON and blank fields."""
    parsed = _parse_json_bodies(
        raw, REGISTRATION_KEYS, _is_well_typed(REGISTRATION_KEYS)
    )
    return with_code(
        parsed,
        {codes.EMAIL_BLANK: is_blank("email"), codes.NAME_BLANK: is_blank("full_name")},
    )


def ingest_onboardings(raw: DataFrame) -> DataFrame:
    """Parse ``goals`` and ``date_of_birth``, flagging malformed JSON, invalid goals and unparseable dates."""
    parsed = _parse_json_bodies(raw, ONBOARDING_KEYS, _is_well_typed(ONBOARDING_KEYS))
    checks = {
        **profile.goal_checks("goals"),
        **profile.birth_date_checks(
            "date_of_birth", profile.parse_birth_date("date_of_birth"), utc_date("ts")
        ),
    }
    return with_code(parsed, order_checks(checks, PROFILE_SHAPE_CODES))


def ingest_requests(raw: DataFrame) -> DataFrame:
    """Parse a mixed request log in one pass, flagging malformed JSON. Each row gets the fields of its ``kind``."""
    keys_by_kind = {REGISTER: REGISTRATION_KEYS, ONBOARD: ONBOARDING_KEYS}
    is_kind = {kind: F.col("kind") == kind for kind in keys_by_kind}
    well_typed = (
        F.when(is_kind[REGISTER], _is_well_typed(REGISTRATION_KEYS))
        .when(is_kind[ONBOARD], _is_well_typed(ONBOARDING_KEYS))
        .otherwise(True)
    )
    kind_fields = {
        name: F.when(is_kind[kind], F.col(name))
        for kind, keys in keys_by_kind.items()
        for name in keys.values()
    }
    return _parse_json_bodies(
        raw, REGISTRATION_KEYS | ONBOARDING_KEYS, well_typed
    ).withColumns(kind_fields)


def ingest_intents(raw: DataFrame) -> DataFrame:
    """Parse the four fields of a sign-up intent, listing missing required fields in ``missing_fields``."""
    return require_fields(
        _parse_json_bodies(raw, INTENT_KEYS, _is_well_typed(INTENT_KEYS))
    )


def missing_fields() -> Column:
    """Return the names of the required intent fields that are null or empty. A single space is not empty."""
    sizes = {
        name: F.array_size(name) if name == "goals" else F.octet_length(name)
        for name in REQUIRED_FIELDS
    }
    return all_matching_labels(
        {name: F.zeroifnull(size) == 0 for name, size in sizes.items()}
    )


def require_fields(intents: DataFrame) -> DataFrame:
    """Flag the well-formed intents that lack a required field, and list those fields in ``missing_fields``."""
    annotated = intents.withColumn(
        "missing_fields", F.when(is_ok(), F.array_join(missing_fields(), ", "))
    )
    return with_code(
        annotated, {codes.INTENT_INCOMPLETE: F.col("missing_fields") != ""}
    )


def _is_well_typed(keys: Mapping[str, str]) -> Column:
    """Return whether the body is an object with a list of scalars under ``goals`` and scalars under the other keys."""
    well_typed = F.isnotnull("_json")
    for key in keys:
        value = F.col(f"_json.{key}")
        well_typed &= (
            documents.is_optional_scalar_list(value)
            if key == "goals"
            else documents.is_scalar(value)
        )
    return well_typed


def _parse_json_bodies(
    raw: DataFrame, keys: Mapping[str, str], well_typed: Column
) -> DataFrame:
    parsed = with_column_no_pushdown(
        raw,
        "_json",
        documents.parse_leading_object(documents.quote_numbers("body"), keys),
    )
    checked = with_column_no_pushdown(
        parsed, "code", F.when(well_typed, codes.OK).otherwise(codes.MALFORMED_JSON)
    )
    is_well_formed = is_ok()
    fields = {
        name: F.when(
            is_well_formed,
            F.col(f"_json.{key}").try_cast(
                "array<string>" if key == "goals" else "string"
            ),
        )
        for key, name in keys.items()
    }
    return checked.withColumns(fields).drop("body", "_json")
