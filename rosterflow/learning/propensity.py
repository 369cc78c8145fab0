"""Propensity models that predict sign-up completion from early signals, used to target reminders and support."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.analytics.growth import onboarding_delay
from rosterflow.functions import identity
from rosterflow.functions.instants import (
    WEEK,
    to_micros,
    micros_between,
    utc_date,
    utc_hour_of_day,
)
from rosterflow.learning.classifier import Classifier, feature
from rosterflow.learning.tokens import with_ngram_features
from rosterflow.operators.routing import FOLLOW_UP, HAND_OFF
from rosterflow.sources.folders import materialize


def predict_onboarding(
    members: DataFrame, as_of: datetime, is_test: Column
) -> DataFrame:
    """Predict the probability that each member onboards within a week, using only registration-time features.

    The ``onboarded_in_week`` label is null until a full week has elapsed since registration.
    """
    has_week_elapsed = micros_between("registered_at", F.lit(as_of)) >= to_micros(WEEK)
    onboarded_in_week = F.coalesce(onboarding_delay() <= to_micros(WEEK), F.lit(False))
    cleaned = members.withColumns(
        {
            "email": identity.clean_email("email"),
            "name": identity.clean_name("full_name"),
        }
    )
    examples = cleaned.select(
        "id",
        is_test.alias("is_test"),
        F.when(has_week_elapsed, onboarded_in_week).alias("label"),
        _registration_features(),
    )
    classifier = Classifier.train(examples.where(~F.col("is_test")), shrinkage=4.0)
    return classifier.score(examples).withColumnRenamed("label", "onboarded_in_week")


def predict_chat_completion(routed_turns: DataFrame, is_test: Column) -> DataFrame:
    """Predict the hand-off probability for each chat whose first message triggered a follow-up question."""
    turn_fields = F.struct(
        "route", "ts", "text", "goals", "date_of_birth", "missing_info"
    )
    chats = (
        routed_turns.groupBy("conv_id")
        .agg(
            F.min_by(turn_fields, "turn").alias("opening"),
            F.bool_or(F.col("route") == HAND_OFF).alias("label"),
        )
        .select("conv_id", "label", "opening.*")
        .where(F.col("route") == FOLLOW_UP)
    )
    structured_features = F.array(
        feature("missing", F.sort_array(F.array_distinct("missing_info"))),
        feature("fields missing", F.array_size("missing_info")),
        feature("goals", F.array_size("goals")),
        feature("birth date", F.isnotnull("date_of_birth")),
        *_time_features("ts"),
    )
    features = F.concat("phrases", structured_features).alias("features")
    examples = materialize(
        with_ngram_features(chats, longest=1).select(
            "conv_id", is_test.alias("is_test"), "label", features
        )
    )
    classifier = Classifier.train(examples.where(~F.col("is_test")), shrinkage=8.0)
    return classifier.score(examples).withColumnRenamed("label", "handed_off")


def _registration_features() -> Column:
    domain = identity.mail_domain("email")
    name = F.col("name")
    return F.array(
        feature("domain", domain),
        feature("domain ending", F.regexp_extract(domain, r"(?:-[^.-]*)?\.[^.]*\z", 0)),
        feature("tagged", identity.local_part("email").contains("+")),
        feature(
            "words in name", F.least(F.regexp_count(name, F.lit(r"\S+")), F.lit(3))
        ),
        feature("name in lower case", name == F.lower(name)),
        *_time_features("registered_at"),
    ).alias("features")


def _time_features(timestamp_col: str) -> list[Column]:
    return [
        feature("quarter of day", F.floor(utc_hour_of_day(timestamp_col) / 6)),
        feature("weekend", F.weekday(utc_date(timestamp_col)) >= 5),
    ]
