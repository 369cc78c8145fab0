"""Jobs that register and onboard members from API requests, agent tasks and chats.

The input member table is never modified. The updated table is written to the output directory as ``members``,
along with ``outcomes`` (one row per command), ``refused`` (the rejected commands) and ``events``. Rerunning a job
after a crash writes only the missing tables, so an output directory must not be reused for a different input.
"""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.domain import ID_PREFIX, ONBOARD, REGISTER
from rosterflow.functions.documents import to_json_document
from rosterflow.learning.intents import IntentExtractor
from rosterflow.operators import (
    channels,
    codec,
    extraction,
    ingest,
    lifecycle,
    responses,
    routing,
)
from rosterflow.operators.conversations import get_live_turns
from rosterflow.operators.frames import filter_accepted, filter_rejected
from rosterflow.operators.skew import repartition_for_parallelism
from rosterflow.plans.chats import load_routed_turns
from rosterflow.plans.defaults import TRAFFIC_ENDS_ON
from rosterflow.schemas import MEMBER_COLUMNS, TURN_KEY
from rosterflow.sources.folders import materialize
from rosterflow.sources.output import Output
from rosterflow.sources.tables import REPLIES, TASKS, Tables

_TASK_OUTCOME = (
    "task_state",
    "failed_step",
    "code",
    "member_id",
    "member_status",
    "goals",
    "date_of_birth",
)


def register_members(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Register one member per email and return each request's outcome, including any rejection code."""
    tables = Tables(spark, data_dir)
    registrations = tables.requests(REGISTER, parse=ingest.ingest_registrations)
    result = lifecycle.register_members(tables.members(), registrations, id_prefix)
    outcomes = _write_result(result, Output(spark, output_dir), "seq")
    return outcomes.select(
        "seq", "email", "full_name", "code", "member_id", "registered_at"
    )


def complete_onboarding(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Onboard existing members and return each request's outcome, including any rejection code."""
    tables = Tables(spark, data_dir)
    result = lifecycle.complete_onboarding(
        tables.members(), tables.requests(ONBOARD, parse=ingest.ingest_onboardings)
    )
    outcomes = _write_result(result, Output(spark, output_dir), "seq")
    return outcomes.select(
        "seq", "member_id", "code", "goals", "date_of_birth", "onboarded_at"
    )


def replay_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Replay the request log to reproduce the live service's outcome for each call. Writes only ``outcomes``."""
    tables = Tables(spark, data_dir)
    outcomes = lifecycle.replay_requests(
        tables.members(), tables.calls(), id_prefix
    ).outcomes
    call_outcomes = outcomes.select(
        "seq", "ts", "kind", "member_id", "code", "http_status", "member_status"
    )
    return Output(spark, output_dir).write("outcomes", call_outcomes)


def rejection_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Return each rejected call with its HTTP status, message and body. Writes only ``dead_letters``."""
    tables = Tables(spark, data_dir)
    report = responses.build_rejection_report(
        tables.members(), tables.calls(), id_prefix
    )
    return Output(spark, output_dir).write("dead_letters", report)


def api_responses(
    spark: SparkSession,
    data_dir: str,
    as_of: date = TRAFFIC_ENDS_ON,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Return the HTTP status and JSON response body for each call, using point-in-time member state."""
    tables = Tables(spark, data_dir)
    return responses.build_api_responses(
        tables.members(), tables.calls(), as_of, id_prefix
    )


def register_and_onboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Return each agent task's state and any failed step. Also writes completed tasks' members to ``documents``."""
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    intents = tables.read(TASKS, parse=ingest.ingest_intents)
    result = lifecycle.register_and_onboard(tables.members(), intents, id_prefix)
    outcomes = _write_result(result, output, "seq")
    onboarded_members = _created_members(filter_accepted(outcomes)).withColumn(
        "goals", F.split("goals", ",")
    )
    output.unless_finished(
        "documents", onboarded_members.select(codec.member_response_json()).write.text
    )
    return outcomes.select("seq", *_TASK_OUTCOME)


def task_replies(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return the reply to each agent task: a welcome or an error message."""
    tables = Tables(spark, data_dir)
    return responses.build_task_replies(tables.members(), tables.read(TASKS), id_prefix)


def repair_stranded_signups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Find members that an agent task registered but failed to onboard.

    Writes only the ``onboarding_requests`` that complete these partial signups.
    """
    tables = Tables(spark, data_dir)
    intents = tables.read(TASKS, parse=ingest.ingest_intents)
    partial_signups = materialize(
        lifecycle.repair_partial_signups(tables.members(), intents, id_prefix)
    )
    body = to_json_document(
        F.split("goals", ",").alias("goals"),
        F.col("date_of_birth").alias("dateOfBirth"),
    )
    # Each request reuses the sequence number and timestamp of the retry that supplied its profile.
    requests = partial_signups.where(F.isnotnull("repair_seq")).select(
        F.col("repair_seq").alias("seq"),
        "ts",
        F.lit(ONBOARD).alias("kind"),
        "member_id",
        body.alias("body"),
    )
    Output(spark, output_dir).write("onboarding_requests", requests)
    return partial_signups.drop("ts")


def chat_signup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Run chat signups from model-extracted intents and return the outcome of each hand-off.

    Also writes ``follow_ups`` and ``quarantined_replies``.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    replies = materialize(routing.validate_model_replies(tables.read(REPLIES)))
    output.finish(
        "quarantined_replies",
        lambda: filter_rejected(replies).select(*TURN_KEY, "ts", "reply", "code"),
    )
    intents = routing.join_replies(
        get_live_turns(tables.user_turns()).drop("text"), replies
    )
    return _run_chat_signups(intents, tables, output, id_prefix).select(
        *TURN_KEY, *_TASK_OUTCOME
    )


def chat_signup_with_fallback(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Return the outcome of each hand-off, using small fallback models where the LLM reply is invalid or missing.

    ``model_dir`` points to a ``model`` saved by ``learn_intent_extraction``. If omitted, a model is trained on the
    valid replies. Also writes ``follow_ups`` and the ``intents`` of all live turns, with ``read_by`` identifying
    the extractor used.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)

    def extract_all_intents() -> DataFrame:
        turns = materialize(
            repartition_for_parallelism(
                load_routed_turns(tables).drop("route", "follow_up", "payload"),
                *TURN_KEY
            )
        )
        return (
            IntentExtractor.load(spark, model_dir)
            if model_dir
            else IntentExtractor.train(turns)
        ).fill_in(turns)

    intents = output.finish("intents", extract_all_intents)
    outcomes = _run_chat_signups(intents, tables, output, id_prefix).select(
        *TURN_KEY, *_TASK_OUTCOME
    )
    return (
        routing.route_intents(intents)
        .select(*TURN_KEY, "read_by", "payload")
        .join(outcomes, list(TURN_KEY))
    )


def chat_replies(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return the reply to each live chat turn: a follow-up question, a welcome or a rejection reason."""
    tables = Tables(spark, data_dir)
    routed = materialize(load_routed_turns(tables).drop("text", "payload"))
    return responses.build_chat_replies(tables.members(), routed, id_prefix)


def chat_signup_by_rules(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Return the members created from chats using rule-based intent extraction. Also writes ``follow_ups``."""
    tables = Tables(spark, data_dir)
    intents = extraction.extract_intents(tables.user_turns())
    outcomes = _run_chat_signups(intents, tables, Output(spark, output_dir), id_prefix)
    return _created_members(outcomes).select(*MEMBER_COLUMNS, *TURN_KEY)


def merge_signup_channels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Merge API, agent and chat signups into one table and return the new members with channel attribution."""
    tables = Tables(spark, data_dir)
    result = channels.merge_signup_channels(
        tables.members(),
        tables.requests(REGISTER, ONBOARD, parse=ingest.ingest_requests),
        tables.read(TASKS, parse=ingest.ingest_intents),
        routing.build_hand_off_tasks(load_routed_turns(tables)),
        id_prefix,
    )
    return channels.attribute_signups_to_channels(
        _write_result(result, Output(spark, output_dir), "channel", "seq", *TURN_KEY)
    )


def _run_chat_signups(
    intents: DataFrame, tables: Tables, output: Output, id_prefix: str
) -> DataFrame:
    routed = routing.route_intents(materialize(intents))
    output.finish("follow_ups", lambda: routing.get_follow_up_questions(routed))
    result = lifecycle.register_and_onboard(
        tables.members(),
        routing.build_hand_off_tasks(routed),
        id_prefix,
        order="position",
    )
    return _write_result(result, output, *TURN_KEY)


def _write_result(
    result: lifecycle.BatchResult, output: Output, *command_key: str
) -> DataFrame:
    """Write a batch result and return the persisted outcomes.

    Events are written last so that they never reference an unsaved member.
    """
    persisted = replace(
        result, outcomes=output.finish("outcomes", lambda: result.outcomes)
    )
    output.finish("refused", lambda: filter_rejected(persisted.outcomes))
    output.finish("members", persisted.members)
    output.finish("events", lambda: persisted.events(*command_key))
    return persisted.outcomes


def _created_members(task_outcomes: DataFrame) -> DataFrame:
    """Return the outcomes of tasks that created a member, with columns renamed to match the member table."""
    created = task_outcomes.where(F.isnotnull("registered_at"))
    return created.withColumnsRenamed({"member_id": "id", "member_status": "status"})
