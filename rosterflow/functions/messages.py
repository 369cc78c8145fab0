"""User-facing messages: welcome messages, follow-up prompts and rejection details."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import REGISTER
from rosterflow.functions.documents import to_json_document
from rosterflow.functions.text import ColumnOrName, as_column

# The service's message templates, as format strings.
WELCOME = "Welcome, %s! Member %s is now ONBOARDED. Goals: %s."
FOLLOW_UP = "I still need your %s before I can register you."
TASK_UNREADABLE = "Expected a JSON onboarding intent, got: %s"
TASK_INCOMPLETE = "Onboarding intent is missing required field(s): %s"
TASK_REJECTED = "Membership API rejected the request (%d): %s"

# Templates for the rejection codes that have a message; %1$s is the email and %2$s is the member id.
REJECTION_MESSAGES = {
    codes.EMAIL_BLANK: "Email must not be blank",
    codes.EMAIL_INVALID: "Email '%1$s' is not a valid email address",
    codes.NAME_BLANK: "Full name must not be blank",
    codes.NAME_TOO_LONG: "Full name must be at most 120 characters",
    codes.EMAIL_TAKEN: "Email %1$s is already registered",
    codes.GOALS_EMPTY: "Onboarding requires at least one wellness goal",
    codes.DOB_NOT_PAST: "Date of birth must be in the past",
    codes.MEMBER_NOT_FOUND: "Member %2$s was not found",
    codes.ALREADY_ONBOARDED: "Member %2$s has already completed onboarding",
}

# Reason phrases for the HTTP error statuses a request can return.
STATUS_TITLES = {
    400: "Bad Request",
    404: "Not Found",
    409: "Conflict",
    500: "Internal Server Error",
}


def welcome_message(
    full_name: ColumnOrName, member_id: ColumnOrName, goals: ColumnOrName
) -> Column:
    """Format the welcome message for an onboarded member, listing their goals."""
    return F.format_string(WELCOME, full_name, member_id, F.array_join(goals, ", "))


def follow_up(missing_fields: ColumnOrName) -> Column:
    """Return the follow-up prompt for the missing fields, or null if there are none."""
    return F.when(
        F.array_size(missing_fields) > 0,
        F.format_string(FOLLOW_UP, F.array_join(missing_fields, ", ")),
    )


def rejection_detail(
    code: ColumnOrName, email: ColumnOrName, member_id: ColumnOrName
) -> Column:
    """Return the message for a rejection code, or null if the code has no template."""
    templates = F.map_from_arrays(
        F.lit(list(REJECTION_MESSAGES)), F.lit(list(REJECTION_MESSAGES.values()))
    )
    return F.printf(F.try_element_at(templates, as_column(code)), email, member_id)


def rejection_status(code: ColumnOrName) -> Column:
    """Map a rejection code to its HTTP status."""
    code = as_column(code)
    is_conflict = code.isin(codes.EMAIL_TAKEN, codes.ALREADY_ONBOARDED)
    return (
        F.when(code == codes.MEMBER_NOT_FOUND, 404)
        .when(is_conflict, 409)
        .otherwise(400)
    )


def http_status(kind: ColumnOrName, code: ColumnOrName) -> Column:
    """Return the web API's HTTP status for a request kind and result code."""
    success_status = F.when(as_column(kind) == REGISTER, 201).otherwise(200)
    return F.when(as_column(code) == codes.OK, success_status).otherwise(
        rejection_status(code)
    )


def problem_details(status_col: str, detail_col: str, path_col: str) -> Column:
    """Build an RFC 7807 JSON error body from the status, detail and path columns."""
    title = F.map_from_arrays(
        F.lit(list(STATUS_TITLES)), F.lit(list(STATUS_TITLES.values()))
    )[F.col(status_col)]
    fields = {
        "type": F.lit("about:blank"),
        "title": title,
        "status": status_col,
        "detail": detail_col,
        "instance": path_col,
    }
    return to_json_document(
        *(as_column(value).alias(key) for key, value in fields.items())
    )
