"""Model training and inference jobs. Rows marked ``is_test`` are held out from training."""

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.domain import INTENT_FIELDS
from rosterflow.functions.checks import is_ok
from rosterflow.functions.profile import normalize_goals, serialize_goals
from rosterflow.learning import goal_extraction, name_extraction, propensity, tastes
from rosterflow.learning.birth_dates import BirthDateExtractor, date_accuracy
from rosterflow.learning.classifier import Classifier
from rosterflow.learning.intents import IntentExtractor, intent_accuracy
from rosterflow.operators.extraction import extract_intents
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import repartition_for_parallelism
from rosterflow.plans.chats import load_routed_turns
from rosterflow.plans.defaults import (
    SNAPSHOT_AT,
    SNAPSHOT_DAY,
    TEST_CHATS_EVERY,
    TEST_MEMBERS_FROM,
)
from rosterflow.plans.members import member_views
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.folders import materialize
from rosterflow.sources.output import Output
from rosterflow.sources.tables import Tables


def learn_goal_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every: int = TEST_CHATS_EVERY,
) -> DataFrame:
    """Train a goal extractor on LLM labels and return the label and prediction per live turn. Writes ``model``."""
    turns = _labelled_turns(Tables(spark, data_dir), test_every)
    classifier = _train_and_reload(
        goal_extraction.train_goal_extractor, turns, Output(spark, output_dir)
    )
    label = serialize_goals(normalize_goals("goals")).alias("model_goals")
    return goal_extraction.extract_goals(classifier, turns).select(
        *TURN_KEY, "is_test", label, "predicted_goals"
    )


def learn_name_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every: int = TEST_CHATS_EVERY,
) -> DataFrame:
    """Train a name extractor on LLM labels and return the label and prediction per live turn. Writes ``model``."""
    turns = _labelled_turns(Tables(spark, data_dir), test_every)
    classifier = _train_and_reload(
        name_extraction.train_name_extractor, turns, Output(spark, output_dir)
    )
    label = F.when(is_ok(), F.coalesce("full_name", F.lit(""))).alias("model_name")
    return name_extraction.extract_names(classifier, turns).select(
        *TURN_KEY, "is_test", label, "predicted_name"
    )


def learn_birth_date_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every: int = TEST_CHATS_EVERY,
) -> DataFrame:
    """Train a free-text birth date extractor on LLM labels and return the label and prediction per live turn.

    Writes ``model`` and its ``accuracy`` on the test chats.
    """
    label = F.when(is_ok(), F.coalesce("date_of_birth", F.lit("")))
    output = Output(spark, output_dir)
    turns = _labelled_turns(Tables(spark, data_dir), test_every).withColumn(
        "model_date", label
    )
    BirthDateExtractor.train(turns.where(~F.col("is_test"))).save(output.path("model"))
    predictions = materialize(
        BirthDateExtractor.load(spark, output.path("model")).extract(turns)
    )
    output.write("accuracy", date_accuracy(predictions.where("is_test")))
    return predictions.select(*TURN_KEY, "is_test", "model_date", "predicted_date")


def learn_intent_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_every: int = TEST_CHATS_EVERY,
) -> DataFrame:
    """Train an intent extractor on LLM labels and return the predicted intent and missing fields per live turn.

    Writes ``model`` and its ``accuracy`` on the test chats, alongside that of the rule-based baseline.
    """
    tables = Tables(spark, data_dir)
    output = Output(spark, output_dir)
    turns = _labelled_turns(tables, test_every)
    extractor = IntentExtractor.train(turns.where(~F.col("is_test")))
    extractor.save(output.path("model"))
    intents = {
        "learned": materialize(extractor.extract(turns)),
        "rules": extract_intents(tables.user_turns()),
    }
    test_turns = turns.where("is_test")
    scores = (
        intent_accuracy(df, test_turns).withColumn("method", F.lit(method))
        for method, df in intents.items()
    )
    output.write("accuracy", union_by_name(*scores))
    serialized_columns = {
        "goals": serialize_goals("goals"),
        "missing_info": F.array_join("missing_info", ", "),
    }
    return (
        turns.select(*TURN_KEY, "is_test")
        .join(intents["learned"].drop("ts"), list(TURN_KEY))
        .withColumns(serialized_columns)
    )


def predict_onboarding(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = SNAPSHOT_AT,
    test_from: datetime = TEST_MEMBERS_FROM,
) -> DataFrame:
    """Predict each member's probability, at registration time, of onboarding within a week."""
    return propensity.predict_onboarding(
        Tables(spark, data_dir).members(), as_of, F.col("registered_at") >= test_from
    )


def predict_chat_completion(
    spark: SparkSession, data_dir: str, test_every: int = TEST_CHATS_EVERY
) -> DataFrame:
    """Predict each chat's probability of reaching a hand-off after an incomplete first message."""
    return propensity.predict_chat_completion(
        load_routed_turns(Tables(spark, data_dir)), F.col("conv_id") % test_every == 0
    )


def segment_members(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY, segments: int = 4
) -> DataFrame:
    """Cluster members into segments by goals and age, excluding members without goals."""
    return tastes.segment_members(member_views(spark, data_dir, as_of), as_of, segments)


def suggest_goals(
    spark: SparkSession,
    data_dir: str,
    as_of: date = SNAPSHOT_DAY,
    test_from: datetime = TEST_MEMBERS_FROM,
) -> DataFrame:
    """Score every goal for each member who has goals, and recommend from those not yet selected."""
    return tastes.suggest_goals(
        member_views(spark, data_dir, as_of), as_of, F.col("registered_at") >= test_from
    )


def _labelled_turns(tables: Tables, test_every: int) -> DataFrame:
    is_test = (F.col("conv_id") % test_every == 0).alias("is_test")
    turns = load_routed_turns(tables).select(
        *TURN_KEY, is_test, "ts", "text", "code", *INTENT_FIELDS
    )
    return materialize(repartition_for_parallelism(turns, *TURN_KEY))


def _train_and_reload(
    train_fn: Callable[[DataFrame], Classifier], turns: DataFrame, output: Output
) -> Classifier:
    train_fn(turns.where(~F.col("is_test"))).save(output.path("model"))
    return Classifier.load(output.path("model"))
