"""Validate language model replies and route each intent to a follow-up question or to sign-up."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import GOALS, INTENT_FIELDS, REQUIRED_FIELDS
from rosterflow.functions import documents, messages
from rosterflow.functions.checks import first_matching_label, is_ok
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.operators.ingest import require_fields
from rosterflow.schemas import TURN_KEY

# Possible routes for a live turn.
NO_REPLY = "no_reply"
FAILED = "failed"
FOLLOW_UP = "follow_up"
HAND_OFF = "hand_off"

REPLY_FIELDS = (*INTENT_FIELDS, "missing_info")
_LIST_FIELD_ENUMS = {"goals": GOALS, "missing_info": REQUIRED_FIELDS}

# JSON Schema matching exactly the replies that ``validate_model_replies`` accepts.
REPLY_SCHEMA = {
    "type": "object",
    "properties": {
        name: (
            {
                "type": "array",
                "items": {"type": "string", "enum": list(_LIST_FIELD_ENUMS[name])},
            }
            if name in _LIST_FIELD_ENUMS
            else {"type": ["string", "null"]}
        )
        for name in REPLY_FIELDS
    },
}


def validate_model_replies(replies: DataFrame) -> DataFrame:
    """Parse each raw ``reply`` into typed intent columns, setting ``code`` to EXTRACTION_FAILED if it is invalid.

    A reply must be exactly one JSON object that conforms to the intent schema. Values are not coerced or cleaned.
    """
    matches_schema, fields = F.isnotnull("_json"), {}
    for name in REPLY_FIELDS:
        value = F.col(f"_json.{name}")
        if name in _LIST_FIELD_ENUMS:
            matches_schema &= documents.is_absent_or_list_of(
                value, _LIST_FIELD_ENUMS[name]
            )
            fields[name] = F.coalesce(value.try_cast("array<string>"), F.array())
        else:
            matches_schema &= documents.is_optional_string(value)
            fields[name] = value.try_cast("string")
    parsed_df = with_column_no_pushdown(
        replies, "_json", documents.parse_strict_object("reply", REPLY_FIELDS)
    )
    validated_df = with_column_no_pushdown(
        parsed_df,
        "code",
        F.when(matches_schema, codes.OK).otherwise(codes.EXTRACTION_FAILED),
    )
    is_valid = is_ok()
    return validated_df.withColumns(
        {name: F.when(is_valid, value) for name, value in fields.items()}
    ).drop("_json")


def join_replies(live_turns: DataFrame, validated_replies: DataFrame) -> DataFrame:
    """Left-join live turns to their validated replies, adding ``replied_at``. ``code`` is null if there is no reply."""
    replies = validated_replies.select(
        *TURN_KEY, F.col("ts").alias("replied_at"), "code", *REPLY_FIELDS
    )
    return live_turns.join(replies, list(TURN_KEY), "left")


def route_intents(intents: DataFrame) -> DataFrame:
    """Add each intent's ``route``, with a ``follow_up`` question if it is incomplete and a ``payload`` if complete.

    ``missing_info`` is trusted even when the fields contradict it. Model-extracted intents have a ``code`` column.
    """
    routes = {FOLLOW_UP: F.array_size("missing_info") > 0}
    if "code" in intents.columns:
        routes = {NO_REPLY: F.isnull("code"), FAILED: ~is_ok(), **routes}
    return intents.withColumn(
        "route", first_matching_label(routes, otherwise=HAND_OFF)
    ).withColumns(
        {
            "follow_up": messages.follow_up("missing_info"),
            "payload": F.when(
                F.col("route") == HAND_OFF, documents.to_json_document(*INTENT_FIELDS)
            ),
        }
    )


def get_follow_up_questions(routed_turns: DataFrame) -> DataFrame:
    """Return the follow-up question for each turn that needs one."""
    return routed_turns.where(F.col("route") == FOLLOW_UP).select(
        *TURN_KEY, "follow_up"
    )


def build_hand_off_tasks(routed_turns: DataFrame) -> DataFrame:
    """Convert complete intents to sign-up tasks. Chats have no global sequence, so ``position`` orders by timestamp."""
    tasks = routed_turns.where(F.col("route") == HAND_OFF).select(
        *TURN_KEY,
        "ts",
        F.struct("ts", *TURN_KEY).alias("position"),
        *INTENT_FIELDS,
        F.lit(codes.OK).alias("code"),
    )
    return require_fields(tasks)
