"""Jobs that extract intents from sign-up chats and report on chat outcomes and language model quality."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.analytics import chats as reports
from rosterflow.domain import ID_PREFIX
from rosterflow.functions.profile import serialize_goals
from rosterflow.operators import (
    conversations,
    extraction,
    lifecycle,
    model_calls,
    routing,
)
from rosterflow.operators.pacing import RateLimitConfig
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.folders import materialize
from rosterflow.sources.output import Output
from rosterflow.sources.tables import REPLIES, TURNS, Tables


def load_routed_turns(tables: Tables) -> DataFrame:
    """Load each live turn with its stored model reply and route."""
    replies = tables.read(REPLIES, parse=routing.validate_model_replies)
    return routing.route_intents(
        routing.join_replies(conversations.get_live_turns(tables.user_turns()), replies)
    )


def conversation_contexts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the conversation history up to each live turn, as input for a language model."""
    return conversations.build_conversation_contexts(
        Tables(spark, data_dir).read(TURNS)
    )


def extract_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each chat's rule-based intent and missing fields as of each live turn."""
    intents = extraction.extract_intents(Tables(spark, data_dir).user_turns()).drop(
        "ts"
    )
    return intents.withColumns(
        {
            "goals": serialize_goals("goals"),
            "missing_info": F.array_join("missing_info", ", "),
        }
    )


def extract_intents_with_model(
    spark: SparkSession,
    data_dir: str,
    model: model_calls.Model,
    output_dir: str | None = None,
    calls_per_installment: int = model_calls.CALLS_PER_BATCH,
    installments_at_once: int = 1,
    calls_per_task: int = RateLimitConfig.calls_per_task,
    calls_per_second: float = RateLimitConfig.calls_per_second,
    attempts: int = RateLimitConfig.attempts,
    backoff_seconds: float = RateLimitConfig.backoff_seconds,
) -> DataFrame:
    """Extract the intent as of each live turn with the given model. Persists ``model_calls`` so none is repeated.

    ``calls_per_task`` sets the concurrency per task, and ``calls_per_second`` is the rate limit across all tasks.
    Failed calls are retried with increasing backoff, up to ``attempts`` attempts in total.
    """
    rate_limit = RateLimitConfig(
        calls_per_task, calls_per_second, attempts, backoff_seconds
    )
    turns = Tables(spark, data_dir).read(TURNS)
    store_path = Output(spark, output_dir).path("model_calls")
    return model_calls.extract_intents_with_model(
        turns,
        model,
        store_path,
        calls_per_installment,
        rate_limit,
        installments_at_once,
    )


def export_model_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export a full model request for each live turn without a valid reply. Writes ``requests``, one per line."""
    tables = Tables(spark, data_dir)
    lines = model_calls.build_model_requests(
        tables.read(TURNS), load_routed_turns(tables)
    )
    return model_calls.read_model_requests(
        Output(spark, output_dir).write_lines("requests", lines)
    )


def validate_model_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse stored model replies into typed intents, flagging those that do not match the intent schema."""
    replies = routing.validate_model_replies(Tables(spark, data_dir).read(REPLIES))
    return replies.select(*TURN_KEY, "code", *routing.REPLY_FIELDS)


def route_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each live turn to a follow-up question or a sign-up payload, based on the model's reply."""
    return load_routed_turns(Tables(spark, data_dir)).select(
        *TURN_KEY, "route", "follow_up", "payload"
    )


def conversation_outcomes(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Report each chat's outcome, turn count and remaining missing fields."""
    tables = Tables(spark, data_dir)
    routed = materialize(load_routed_turns(tables).drop("text", "follow_up", "payload"))
    signups = lifecycle.register_and_onboard(
        tables.members(),
        routing.build_hand_off_tasks(routed),
        id_prefix,
        order="position",
    )
    return reports.conversation_outcomes(
        tables.delivered(TURNS), routed, signups.outcomes
    )


def follow_up_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often applicants supply a missing field or drop off after a follow-up, by number of times asked."""
    routed = load_routed_turns(Tables(spark, data_dir))
    return reports.follow_up_effect(
        materialize(routed.select(*TURN_KEY, "missing_info"))
    )


def extractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report agreement between the rules and the model per day and field, to show where rules can replace it."""
    tables = Tables(spark, data_dir)
    rule_intents = extraction.extract_intents(tables.user_turns())
    return reports.extractor_agreement(
        rule_intents, routing.validate_model_replies(tables.read(REPLIES))
    )


def ungrounded_model_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report names and emails that the model hallucinated, and whether they were handed off to sign-up."""
    return reports.ungrounded_model_values(load_routed_turns(Tables(spark, data_dir)))


def model_reply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report failed replies, missing replies and model latency per day."""
    return reports.model_reply_health(load_routed_turns(Tables(spark, data_dir)))
