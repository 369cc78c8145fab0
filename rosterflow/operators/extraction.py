"""Rule-based extraction of sign-up intents from conversations.

The rules cover only a few phrasings and ignore negation, so they are far less capable than a language model, but
they are free to run and deterministic. The latest name, email and birth date are kept, and goals accumulate.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.domain import INTENT_FIELDS
from rosterflow.functions.profile import goal_mask, mask_to_goals
from rosterflow.functions.text import contains_any, first_match
from rosterflow.operators import sequences
from rosterflow.operators.conversations import (
    is_user_turn,
    with_conversation_aggregates,
    with_text,
)
from rosterflow.operators.ingest import missing_fields
from rosterflow.schemas import TURN_KEY

# Patterns that match a name, an email and a date in free text.
NAME_MENTION_PATTERN = (
    r"(?:I'm|I am|[Mm]y name is) (\p{Lu}[\p{L}'-]*(?: \p{Lu}[\p{L}'-]*)*+)"
)
EMAIL_MENTION_PATTERN = (
    r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
)
DATE_MENTION_PATTERN = (
    r"(?<![\p{L}\p{Nd}_])[0-9]{4}-[0-9]{2}-[0-9]{2}(?![\p{L}\p{Nd}_])"
)

# The lowercase phrases that identify each goal.
GOAL_PHRASES = {
    "SLEEP_BETTER": ("sleep better",),
    "MOVE_MORE": ("move more",),
    "EAT_WELL": ("eat well", "eat healthier"),
    "STRESS_LESS": ("stress less",),
    "BUILD_STRENGTH": ("build strength", "get stronger"),
}

Phrases = Mapping[str, Sequence[str]]


def extract_intents(turns: DataFrame, phrases: Phrases = GOAL_PHRASES) -> DataFrame:
    """Return the cumulative intent at each live turn, listing missing required fields in ``missing_info``."""
    return mentions_to_intents(accumulate_mentions(extract_mentions(turns, phrases)))


def extract_mentions(turns: DataFrame, phrases: Phrases = GOAL_PHRASES) -> DataFrame:
    """Extract the fields mentioned in each user turn, with goals as a bitmask, along with the ``ends`` flag."""
    goal_matches = {
        goal: contains_any("lowered", variants) for goal, variants in phrases.items()
    }
    user_turns = with_text(turns.where(is_user_turn())).withColumn(
        "lowered", F.lower("text")
    )
    return user_turns.select(
        *TURN_KEY,
        "ts",
        "ends",
        first_match(
            "text", NAME_MENTION_PATTERN, cues=["I'm ", "I am ", " name is "], group=1
        ).alias("full_name"),
        first_match("text", EMAIL_MENTION_PATTERN, cues=["@"]).alias("email"),
        goal_mask(goal_matches).alias("goal_mask"),
        first_match("text", DATE_MENTION_PATTERN, cues=["-"]).alias("date_of_birth"),
    )


def accumulate_mentions(mentions: DataFrame) -> DataFrame:
    """Accumulate the output of ``extract_mentions`` per conversation in turn order, keeping the same columns."""
    aggregates = {
        name: sequences.latest(F.col(name))
        for name in ("full_name", "email", "date_of_birth")
    }
    aggregates["goal_mask"] = sequences.running_bit_or(F.col("goal_mask"))
    aggregates["ends"] = sequences.running_max(F.col("ends"))
    return with_conversation_aggregates(mentions, aggregates)


def mentions_to_intents(accumulated: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert the live turns from ``accumulate_mentions`` to intents, passing through any ``extra_columns``."""
    live_turns = accumulated.where(~F.col("ends")).withColumn(
        "goals", mask_to_goals("goal_mask")
    )
    return live_turns.select(
        *TURN_KEY,
        "ts",
        *INTENT_FIELDS,
        missing_fields().alias("missing_info"),
        *extra_columns,
    )
