"""Select the live turns of sign-up conversations and build the history up to each one.

Conversations are ordered by ``turn``, never by ``ts``. A user turn that is empty or says ``exit`` ends the
conversation: that turn and all later ones are dropped. The remaining user turns are the live turns.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.domain import ASSISTANT, USER
from rosterflow.functions.text import is_full_match, strip_white_space
from rosterflow.operators import sequences
from rosterflow.schemas import TURN_KEY


def is_user_turn() -> Column:
    """Return whether the speaker is the user."""
    return F.col("speaker") == USER


def with_text(turns: DataFrame) -> DataFrame:
    """Replace ``utterance`` with ``text``, trimmed for user turns, and flag conversation-ending turns in ``ends``."""
    text = F.when(is_user_turn(), strip_white_space("utterance")).otherwise(
        F.col("utterance")
    )
    ends_conversation = is_user_turn() & (
        F.isnull("text") | is_full_match("text", "(?i:exit)?")
    )
    return (
        turns.withColumn("text", text)
        .withColumn("ends", ends_conversation)
        .drop("utterance")
    )


def with_conversation_aggregates(
    turns: DataFrame, aggregates: Mapping[str, sequences.RunningAggregate]
) -> DataFrame:
    """Add running aggregates partitioned by conversation and ordered by turn."""
    return sequences.with_running_aggregates(turns, "conv_id", "turn", aggregates)


def get_live_turns(
    turns: DataFrame, aggregates: Mapping[str, sequences.RunningAggregate] | None = None
) -> DataFrame:
    """Return the live turns with their ``text``, computing any extra aggregates over all turns in the same pass."""
    aggregated = with_conversation_aggregates(
        with_text(turns),
        {"ends": sequences.running_max(F.col("ends")), **(aggregates or {})},
    )
    return aggregated.where(is_user_turn() & ~F.col("ends")).drop("speaker", "ends")


def build_conversation_contexts(
    turns: DataFrame, target_keys: DataFrame | None = None
) -> DataFrame:
    """Return each live turn with the full ``history`` up to it, using the LLM roles ``user`` and ``model``.

    ``target_keys`` restricts the result to the given turns and must not contain duplicates. Histories are built only
    for the turns that are returned: every other turn is first grouped into the history delta of the next such turn.
    """
    keys, is_target = list(TURN_KEY), is_user_turn()
    messages = with_text(turns).select(*keys, "speaker", "text", "ends")
    if target_keys is not None:
        messages = messages.join(
            target_keys.select(*keys, F.lit(True).alias("wanted")), keys, "left"
        )
        is_target &= F.isnotnull("wanted")
    is_skewed = sequences.has_hot_key(turns, *keys)
    aggregates = {
        "ends": sequences.running_max(F.col("ends")),
        "asked": sequences.total(is_target),
    }
    aggregated = sequences.with_running_aggregates(
        messages, *keys, aggregates, is_skewed
    )
    role = F.when(F.col("speaker") == ASSISTANT, "model").otherwise("user")
    entries = F.sort_array(
        F.collect_list(
            F.struct("turn", F.struct(role.alias("role"), "text").alias("entry"))
        )
    )
    history_deltas = (
        aggregated.where("NOT ends")
        .groupBy("conv_id", F.col("asked") - is_target.cast("int"))
        .agg(
            F.max(F.when(is_target, F.col("turn"))).alias("turn"),
            entries["entry"].alias("history"),
        )
        .select(*keys, "history")
        .where(F.isnotnull("turn"))
    )
    return sequences.with_running_aggregates(
        history_deltas,
        *keys,
        {"history": sequences.running_concat(F.col("history"))},
        is_skewed
    )
