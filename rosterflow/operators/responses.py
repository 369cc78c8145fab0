"""Reproduce the service's API responses, agent replies and rejection report."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ID_PREFIX, ONBOARD, REGISTER
from rosterflow.functions import messages
from rosterflow.functions.checks import is_ok
from rosterflow.functions.documents import to_json_document
from rosterflow.functions.identity import clean_email
from rosterflow.operators import codec, lifecycle, routing
from rosterflow.operators.frames import null_unless, filter_rejected, union_by_name
from rosterflow.operators.ingest import ingest_intents
from rosterflow.operators.skew import skew_join
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.folders import materialize

MEMBERS_PATH = "/api/members"


def build_rejection_report(
    members: DataFrame, raw_requests: DataFrame, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Build the dead-letter table: each rejected request with its HTTP status, error message and request body."""
    outcomes = _replay_with_raw_payload(members, raw_requests, id_prefix).outcomes
    return filter_rejected(outcomes).select(
        "seq", "kind", "code", "http_status", _error_detail(), "sent.body"
    )


def build_api_responses(
    members: DataFrame, raw_requests: DataFrame, as_of: date, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return the HTTP status, ``location`` and JSON ``response`` for each request.

    A registration returns the new id, an onboarding or fetch returns the member's state just after the request, and
    a rejection returns problem details (RFC 7807). A request that loads a stored member that is corrupt on the date
    ``as_of`` fails without side effects: with 400 if the row violates a rule that has a message, otherwise with 500.
    """
    outcomes = _replay_with_raw_payload(members, raw_requests, id_prefix).outcomes
    enriched_df = materialize(
        outcomes.select("*", _error_detail(), _request_path()).drop("sent")
    )
    result = lifecycle.BatchResult(
        members, materialize(_reject_corrupt_member_calls(enriched_df, members, as_of))
    )

    # Every update to a member changes its status, so (id, status) uniquely identifies a version.
    onboarded_df = result.changed_members().where(F.isnotnull("onboarded_at"))
    versions = codec.build_member_views(
        union_by_name(members, result.registered(), onboarded_df), date.max
    )
    documents = versions.select("id", "status", codec.member_response_json()).toDF(
        "member_id", "member_status", "document"
    )
    joined_df = skew_join(
        result.outcomes,
        materialize(documents),
        ["member_id", "member_status"],
        spread_by=["seq"],
    )

    is_created = is_ok() & (F.col("kind") == REGISTER)
    response = (
        F.when(is_created, to_json_document(F.col("member_id").alias("id")))
        .when(is_ok(), F.col("document"))
        .otherwise(messages.problem_details("http_status", "detail", "path"))
    )
    location = F.when(is_created, F.concat_ws("/", F.lit(MEMBERS_PATH), "member_id"))
    return joined_df.select(
        "seq", "http_status", location.alias("location"), response.alias("response")
    )


def build_task_replies(
    members: DataFrame, raw_tasks: DataFrame, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return the final ``message`` for each agent task: a welcome or an error message."""
    intents = ingest_intents(raw_tasks.withColumn("sent", F.col("body")))
    outcomes = lifecycle.register_and_onboard(members, intents, id_prefix).outcomes
    parse_error = F.format_string(
        messages.TASK_UNREADABLE, F.coalesce("sent", F.lit(""))
    )
    message = F.when(F.col("code") == codes.MALFORMED_JSON, parse_error).otherwise(
        _closing_message()
    )
    return outcomes.select("seq", "task_state", message.alias("message"))


def build_chat_replies(
    members: DataFrame, routed_turns: DataFrame, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return the reply for each routed turn: a follow-up question, or a welcome or rejection after a hand-off."""
    outcomes = lifecycle.register_and_onboard(
        members, routing.build_hand_off_tasks(routed_turns), id_prefix, order="position"
    ).outcomes
    view_columns = {
        "id": F.col("member_id"),
        "status": F.col("member_status"),
        "goals": F.split("goals", ","),
    }
    finished_tasks = outcomes.withColumn("closing", _closing_message()).withColumns(
        view_columns
    )
    document = F.when(is_ok(), codec.member_response_json()).alias("member_document")
    joined_df = routed_turns.select(*TURN_KEY, "route", "follow_up").join(
        finished_tasks, list(TURN_KEY), "left"
    )
    message = F.coalesce("closing", "follow_up").alias("message")
    return joined_df.select(*TURN_KEY, "route", "task_state", "code", message, document)


def _closing_message() -> Column:
    code = F.col("code")
    detail = F.coalesce(messages.rejection_detail(code, "email", "member_id"), code)
    return (
        F.when(
            is_ok(),
            messages.welcome_message("full_name", "member_id", F.split("goals", ",")),
        )
        .when(
            code == codes.INTENT_INCOMPLETE,
            F.format_string(messages.TASK_INCOMPLETE, "missing_fields"),
        )
        .otherwise(
            F.format_string(
                messages.TASK_REJECTED, messages.rejection_status(code), detail
            )
        )
    )


def _reject_corrupt_member_calls(
    outcomes: DataFrame, members: DataFrame, as_of: date
) -> DataFrame:
    """Reject requests that load a corrupt member by id or email. No other request depends on their outcomes."""
    corrupt_df = filter_rejected(
        codec.decode_members(members.withColumn("stored_email", F.col("email")), as_of)
    )
    message = messages.rejection_detail("code", clean_email("stored_email"), "id")
    errors = corrupt_df.select(
        F.struct("id", "code", message.alias("detail")).alias("fault"),
        "id",
        "stored_email",
    )
    errors_by_key = errors.unpivot(
        "fault", ["id", "stored_email"], "by", "key"
    ).groupBy("by", "key")

    is_registration = F.col("kind") == REGISTER
    code = F.col("code")
    loads_by_id = ~is_registration & code.isin(
        codes.OK, codes.DOB_NOT_PAST, codes.ALREADY_ONBOARDED
    )
    join_key = F.when(code == codes.EMAIL_TAKEN, F.col("email")).when(
        loads_by_id, F.col("member_id")
    )
    keyed_df = outcomes.withColumns(
        {"by": F.when(is_registration, "stored_email").otherwise("id"), "key": join_key}
    )
    joined_df = skew_join(
        keyed_df,
        materialize(errors_by_key.agg(F.min("fault").alias("fault"))),
        ["by", "key"],
        spread_by=["seq"],
    )

    is_valid = F.isnull("fault")
    error_status = F.when(F.isnull("fault.detail"), 500).otherwise(400)
    error_columns = {
        "code": F.col("fault.code"),
        "detail": F.col("fault.detail"),
        "http_status": error_status,
    }
    updated_df = joined_df.withColumns(
        {
            name: F.when(is_valid, F.col(name)).otherwise(value)
            for name, value in error_columns.items()
        }
    )
    return null_unless(updated_df, is_valid, ["member_status", "onboarded_at"]).drop(
        "by", "key", "fault"
    )


def _request_path() -> Column:
    raw_id = F.when(F.col("kind") != REGISTER, F.coalesce("sent.member_id", F.lit("")))
    return F.concat_ws(
        "/", F.lit(MEMBERS_PATH), raw_id, F.when(F.col("kind") == ONBOARD, "onboarding")
    ).alias("path")


def _replay_with_raw_payload(
    members: DataFrame, raw_requests: DataFrame, id_prefix: str
) -> lifecycle.BatchResult:
    return lifecycle.replay_requests(
        members,
        raw_requests.withColumn("sent", F.struct("member_id", "body")),
        id_prefix,
    )


def _error_detail() -> Column:
    # A failed onboarding reports an unknown id in its raw form; every other message uses the canonical form.
    uses_raw_id = (F.col("kind") == ONBOARD) & (F.col("code") == codes.MEMBER_NOT_FOUND)
    reported_id = F.when(uses_raw_id, F.col("sent.member_id")).otherwise(
        F.col("member_id")
    )
    return messages.rejection_detail("code", "email", reported_id).alias("detail")
