"""Extraction of full sign-up intents using small models distilled from stored language model replies.

The models handle phrasing that fixed rules miss, such as a negated goal or a spelled-out birth date, without calling the
language model. This makes them a fallback for turns where it failed or returned no reply.
"""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.domain import INTENT_FIELDS
from rosterflow.functions.checks import is_ok
from rosterflow.functions.profile import normalize_goals
from rosterflow.functions.text import first_match
from rosterflow.learning.birth_dates import BirthDateExtractor
from rosterflow.learning.classifier import Classifier
from rosterflow.learning.goal_extraction import extract_goals, train_goal_extractor
from rosterflow.learning.name_extraction import extract_names, train_name_extractor
from rosterflow.operators import sequences
from rosterflow.operators.conversations import with_conversation_aggregates
from rosterflow.operators.extraction import EMAIL_MENTION_PATTERN
from rosterflow.operators.ingest import missing_fields
from rosterflow.operators.skew import repartition_for_parallelism, skew_join
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.folders import materialize

# Values of ``read_by``, which records the source of a turn's intent.
LANGUAGE_MODEL = "language_model"
SMALL_MODELS = "small_models"


@dataclass(frozen=True)
class IntentExtractor:
    """One model each for ``names``, ``goals`` and birth ``dates``. Emails are simple enough to extract with a regex."""

    names: Classifier
    goals: Classifier
    dates: BirthDateExtractor

    @classmethod
    def train(cls, paired: DataFrame) -> Self:
        """Train on live turns paired with their replies. The input is scanned several times."""
        with_date_labels = paired.withColumn(
            "model_date", F.when(is_ok(), F.coalesce("date_of_birth", F.lit("")))
        )
        return cls(
            *_run_concurrently(
                lambda: train_name_extractor(paired),
                lambda: train_goal_extractor(paired),
                lambda: BirthDateExtractor.train(with_date_labels),
            )
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load an extractor written by ``save``."""
        name_model, goal_model = (
            Classifier.load(f"{path}/{component}") for component in ("names", "goals")
        )
        return cls(
            name_model, goal_model, BirthDateExtractor.load(spark, f"{path}/dates")
        )

    def save(self, path: str) -> None:
        """Save the extractor to ``path``, which must not already exist."""
        for component, model in vars(self).items():
            model.save(f"{path}/{component}")

    def extract(self, live_turns: DataFrame) -> DataFrame:
        """Extract the cumulative intent at each live turn, listing missing required fields in ``missing_info``."""
        turns = materialize(
            repartition_for_parallelism(
                live_turns.select(*TURN_KEY, "ts", "text"), *TURN_KEY
            )
        )
        texts = turns.drop("ts")
        predictions = _run_concurrently(
            lambda: materialize(extract_names(self.names, texts).drop("text")),
            lambda: materialize(extract_goals(self.goals, texts).drop("text")),
            lambda: materialize(self.dates.extract(texts).drop("text")),
        )
        turn_emails = turns.select(
            *TURN_KEY,
            "ts",
            first_match("text", EMAIL_MENTION_PATTERN, cues=["@"]).alias("email"),
        )
        latest_emails = with_conversation_aggregates(
            turn_emails, {"email": sequences.latest(F.col("email"))}
        )
        intents = reduce(
            lambda left, right: left.join(right, list(TURN_KEY)),
            predictions,
            latest_emails,
        ).withColumns(
            {
                "full_name": F.nullif("predicted_name", F.lit("")),
                "goals": F.array_remove(F.split("predicted_goals", ","), ""),
                "date_of_birth": F.nullif("predicted_date", F.lit("")),
            }
        )
        return intents.select(
            *TURN_KEY, "ts", *INTENT_FIELDS, missing_fields().alias("missing_info")
        )

    def fill_in(self, paired: DataFrame) -> DataFrame:
        """Return each live turn's intent from its usable reply, falling back to a prediction. ``read_by`` is the source.

        Each chat is processed only up to its last turn without a usable reply, so cost scales with the failures.
        """
        unanswered = paired.where(~F.equal_null(is_ok(), F.lit(True))).select(*TURN_KEY)
        cutoffs = materialize(
            unanswered.groupBy("conv_id").agg(F.max("turn").alias("reach"))
        )
        turns_to_score = skew_join(
            paired, cutoffs, ["conv_id"], spread_by=["turn"], how="inner"
        ).where("turn <= reach")
        fallback_intents = self.extract(turns_to_score).join(
            unanswered, list(TURN_KEY), "left_semi"
        )
        reply_intents = paired.where(is_ok()).select(
            *fallback_intents.columns, F.lit(LANGUAGE_MODEL).alias("read_by")
        )
        return reply_intents.unionByName(
            fallback_intents.withColumn("read_by", F.lit(SMALL_MODELS))
        )


def intent_accuracy(intents: DataFrame, paired: DataFrame) -> DataFrame:
    """Evaluate ``intents`` against the last usable reply of each chat in ``paired``. Return a single row with the number
    of ``chats`` compared and the accuracy for each field and for the ``whole`` intent.
    """
    fields = F.struct(
        *(
            normalize_goals(name).alias(name) if name == "goals" else name
            for name in INTENT_FIELDS
        )
    )
    last_reply_aggs = F.max("turn").alias("turn"), F.max_by(fields, "turn").alias(
        "reply"
    )
    last_replies = paired.where(is_ok()).groupBy("conv_id").agg(*last_reply_aggs)
    joined = last_replies.join(
        intents.select(*TURN_KEY, fields.alias("own")), list(TURN_KEY)
    )
    match_flags = {
        name: F.equal_null(f"reply.{name}", f"own.{name}") for name in INTENT_FIELDS
    }
    match_flags["whole"] = reduce(and_, match_flags.values())
    accuracies = (
        F.avg(is_correct.cast("int")).alias(name)
        for name, is_correct in match_flags.items()
    )
    return joined.agg(F.count("*").alias("chats"), *accuracies)


def _run_concurrently(*steps: Callable) -> list:
    """Run steps concurrently to use idle cores. Each inherits the caller's context, which tracks intermediate tables."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [pool.submit(copy_context().run, step) for step in steps]
    return [future.result() for future in futures]
