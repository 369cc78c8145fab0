"""Merge web requests, agent tasks and chat hand-offs into a single member table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import (
    AGENT,
    API,
    CHANNELS,
    CHAT,
    ID_PREFIX,
    ONBOARDED,
    REGISTER,
    REGISTERED,
)
from rosterflow.operators import decisions, validation
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.lifecycle import BatchResult
from rosterflow.sources.folders import materialize


def merge_signup_channels(
    members: DataFrame,
    requests: DataFrame,
    tasks: DataFrame,
    hand_offs: DataFrame,
    id_prefix: str = ID_PREFIX,
) -> BatchResult:
    """Apply ingested commands from all channels using each channel's rules, and tag outcomes with their ``channel``.

    There is no global sequence number, so commands are ordered by timestamp, then channel, then per-channel sequence.
    """
    intents = union_by_name(
        tasks.withColumn("channel", F.lit(AGENT)),
        hand_offs.withColumn("channel", F.lit(CHAT)),
    )
    validated = union_by_name(
        validation.validate_requests(requests, id_prefix).withColumn(
            "channel", F.lit(API)
        ),
        validation.validate_intents(intents, id_prefix).withColumn(
            "kind", F.lit(REGISTER)
        ),
    )
    sort_key = F.struct(
        "ts",
        F.array_position(F.lit(list(CHANNELS)), F.col("channel")).alias("channel"),
        F.coalesce("seq", "conv_id").alias("number"),
        F.zeroifnull("turn").alias("turn"),
    )
    commands = materialize(validated.withColumn("position", sort_key))

    is_registration = F.col("kind") == REGISTER
    id_generator = decisions.MemberIdGenerator(id_prefix)
    registrations = decisions.decide_registrations(
        members, commands.where(is_registration), id_generator, "position"
    )
    signup_outcomes = materialize(decisions.onboard_at_registration(registrations))
    new_members = signup_outcomes.where(F.isnotnull("registered_at"))
    call_outcomes = decisions.decide_member_calls(
        members, commands.where(~is_registration), "position", new_members
    )
    return BatchResult(
        members, union_by_name(signup_outcomes, call_outcomes).drop("position")
    )


def attribute_signups_to_channels(outcomes: DataFrame) -> DataFrame:
    """Return new members with their registration and onboarding channels and their ``EMAIL_TAKEN`` rejection count."""
    outcomes = outcomes.withColumnRenamed("member_id", "id")
    channel = F.col("channel")
    registered = outcomes.where(F.isnotnull("registered_at")).select(
        "id", "email", "registered_at", channel.alias("registered_via")
    )
    onboarded = outcomes.where(F.isnotnull("onboarded_at")).select(
        "id", "goals", "onboarded_at", channel.alias("onboarded_via")
    )
    rejection_counts = (
        outcomes.where(F.col("code") == codes.EMAIL_TAKEN).groupBy("email").count()
    )
    return (
        registered.join(onboarded, "id", "left")
        .join(rejection_counts, "email", "left")
        .select(
            "id",
            "email",
            F.when(F.isnull("onboarded_at"), REGISTERED)
            .otherwise(ONBOARDED)
            .alias("status"),
            "goals",
            "registered_at",
            "onboarded_at",
            "registered_via",
            "onboarded_via",
            F.zeroifnull("count").alias("taken_refusals"),
        )
    )
