"""Normalization and validation of member identity fields: email, full name and id."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import MAX_LENGTHS
from rosterflow.functions.checks import Checks, first_matching_label
from rosterflow.functions.text import (
    ColumnOrName,
    is_full_match,
    trim_to_null,
    utf16_length,
)

# Valid email and member id formats. An email has exactly one @, no whitespace, and a dot inside its domain.
# The pattern matches the first such dot and never backtracks, so it runs in linear time on any input.
EMAIL_PATTERN = r"[^@\s]++@[^@\s][^@\s.]*+\.[^@\s]++"
ID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"


def clean_email(email: ColumnOrName) -> Column:
    """Trim and lowercase an email, returning null if it is blank."""
    return F.lower(trim_to_null(email))


def email_checks(cleaned_email: ColumnOrName) -> Checks:
    """Return the validation checks for a cleaned email."""
    return {
        codes.EMAIL_BLANK: F.isnull(cleaned_email),
        codes.EMAIL_INVALID: ~is_full_match(cleaned_email, EMAIL_PATTERN),
        codes.EMAIL_TOO_LONG: F.length(cleaned_email) > MAX_LENGTHS["email"],
    }


def is_valid_email(cleaned_email: ColumnOrName) -> Column:
    """Check whether a cleaned email passes validation."""
    return first_matching_label(email_checks(cleaned_email)) == codes.OK


def local_part(email: ColumnOrName) -> Column:
    """Return the text before the ``@``."""
    return F.substring_index(email, "@", 1)


def mail_domain(email: ColumnOrName) -> Column:
    """Return the text after the ``@``."""
    return F.substring_index(email, "@", -1)


def canonical_mailbox(email: ColumnOrName) -> Column:
    """Canonicalize a valid email by removing the ``+tag`` and any dots from its local part."""
    return F.concat(
        F.regexp_replace(local_part(email), r"(?s)\+.*|\.", ""),
        F.lit("@"),
        mail_domain(email),
    )


def clean_name(name: ColumnOrName) -> Column:
    """Trim a name, preserving case and inner whitespace. Return null if it is blank."""
    return trim_to_null(name)


def name_checks(cleaned_name: ColumnOrName) -> Checks:
    """Return the validation checks for a cleaned name."""
    max_length = MAX_LENGTHS["full_name"]
    # Byte length is a cheap upper bound on UTF-16 length, so check it first.
    too_long = (F.octet_length(cleaned_name) > max_length) & (
        utf16_length(cleaned_name) > max_length
    )
    return {codes.NAME_BLANK: F.isnull(cleaned_name), codes.NAME_TOO_LONG: too_long}


def canonical_id(member_id: ColumnOrName) -> Column:
    """Lowercase an id, returning null if it is malformed. Whitespace is not trimmed."""
    return F.when(is_full_match(member_id, f"(?i){ID_PATTERN}"), F.lower(member_id))


def id_checks(normalized_id: ColumnOrName) -> Checks:
    """Return the validation checks for an id normalized by ``canonical_id``."""
    return {codes.ID_INVALID: F.isnull(normalized_id)}


def derive_member_id(email: ColumnOrName, prefix: str) -> Column:
    """Derive a deterministic member id by hashing the prefix and email, so that reruns produce the same ids."""
    member_id = F.md5(F.concat(F.lit(prefix), email))
    for hyphen_pos in (9, 14, 19, 24):
        member_id = F.overlay(member_id, F.lit("-"), hyphen_pos, 0)
    return member_id
