"""Goal extraction from applicant messages, trained on stored language model replies.

Each reply lists the cumulative goals of the chat, so a turn is labelled with the goals added since the previous
reply. Per-turn predictions are then accumulated over the conversation in the same way.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions.profile import (
    GOAL_BITS,
    serialize_goals,
    mask_to_goals,
    goals_to_mask,
)
from rosterflow.learning.classifier import Classifier, feature
from rosterflow.learning.tokens import with_ngram_features
from rosterflow.operators import sequences
from rosterflow.operators.conversations import with_conversation_aggregates
from rosterflow.operators.skew import repartition_for_parallelism
from rosterflow.schemas import TURN_KEY


def train_goal_extractor(paired: DataFrame) -> Classifier:
    """Train the goal classifier on live turns paired with their replies."""
    with_masks = paired.withColumn(
        "reported", F.when(F.isnotnull("goals"), goals_to_mask("goals"))
    )
    turns = with_conversation_aggregates(
        with_masks, {"previous": sequences.previous_non_null(F.struct("reported"))}
    )
    # Null after a turn without a usable reply, since a new goal could have come from either turn.
    previous_mask = F.when(F.isnull("previous"), 0).otherwise(
        F.col("previous.reported")
    )
    goal_bit = F.col("goal_bit")
    candidates = _explode_by_goal(repartition_for_parallelism(turns, *TURN_KEY)).where(
        previous_mask.bitwiseAND(goal_bit) == 0
    )
    examples = candidates.withColumn(
        "label", F.col("reported").bitwiseAND(goal_bit) != 0
    )
    return Classifier.train(examples, shrinkage=1.0, hash_bits=15)


def extract_goals(classifier: Classifier, live_turns: DataFrame) -> DataFrame:
    """Add ``predicted_goals``: the cumulative goals predicted from the conversation's text as of each live turn."""
    scored = classifier.score(_explode_by_goal(live_turns.select(*TURN_KEY, "text")))
    turn_masks = (
        scored.where("probability > 0.5")
        .groupBy(*TURN_KEY)
        .agg(F.bit_or("goal_bit").alias("named"))
    )
    turns = with_conversation_aggregates(
        live_turns.join(turn_masks, list(TURN_KEY), "left"),
        {"named": sequences.running_bit_or(F.col("named"))},
    )
    return turns.withColumn(
        "predicted_goals", serialize_goals(mask_to_goals("named"))
    ).drop("named")


def _explode_by_goal(turns: DataFrame) -> DataFrame:
    """Explode to one row per turn and goal. Features are crossed with the goal, so one model covers all five goals."""
    exploded = with_ngram_features(turns, longest=3).withColumn(
        "goal_bit", F.explode(F.lit(list(GOAL_BITS.values())))
    )
    crossed_features = F.transform(
        F.array_append("phrases", feature("any turn")),
        lambda feature_hash: F.hash(feature_hash, "goal_bit"),
    )
    return exploded.withColumn("features", crossed_features).drop("phrases")
