"""Reports on sign-up chats and LLM intent extraction. ``routed`` is the output of ``route_intents``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.domain import INTENT_FIELDS, REQUIRED_FIELDS
from rosterflow.functions.checks import first_matching_label, is_ok
from rosterflow.functions.instants import micros_between, utc_date
from rosterflow.functions.profile import normalize_goals, serialize_goals
from rosterflow.matching.substrings import find_first_occurrences
from rosterflow.operators import sequences
from rosterflow.operators.conversations import with_conversation_aggregates, with_text
from rosterflow.operators.frames import filter_accepted, union_by_name
from rosterflow.operators.routing import FAILED, FOLLOW_UP, HAND_OFF
from rosterflow.operators.skew import skew_join
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.folders import materialize


def conversation_outcomes(
    turns: DataFrame, routed: DataFrame, signups: DataFrame
) -> DataFrame:
    """Summarize each conversation's outcome, turn counts and remaining missing fields."""
    numbered_turns = with_conversation_aggregates(
        routed, {"live_number": sequences.total(F.lit(1))}
    )
    events = union_by_name(
        with_text(turns).select("conv_id", "ends"),
        numbered_turns.select(
            *TURN_KEY,
            "live_number",
            "route",
            F.array_join("missing_info", ", ").alias("missing"),
        ),
        signups.select("conv_id", "code", "registered_at"),
    )
    route = F.col("route")
    outcome_conditions = {
        "onboarded": F.bool_or(is_ok()),
        "registered_only": F.count("registered_at") > 0,
        "refused": F.count("code") > 0,
        "quit": F.bool_or("ends"),
    }
    return events.groupBy("conv_id").agg(
        F.count(route).alias("live_turns"),
        F.count_if(route == FOLLOW_UP).alias("follow_ups"),
        F.min(F.when(route == HAND_OFF, F.col("live_number"))).alias(
            "turns_to_hand_off"
        ),
        F.max_by("missing", F.when(F.isnotnull("missing"), F.col("turn"))).alias(
            "last_missing"
        ),
        first_matching_label(outcome_conditions, otherwise="abandoned").alias(
            "outcome"
        ),
    )


def follow_up_effect(routed: DataFrame, max_ask_number: int = 5) -> DataFrame:
    """Count next-turn outcomes by field and follow-up number. The ``max_ask_number`` bucket includes higher numbers."""
    ask_counts = {
        f"asks_for_{name}": sequences.total(F.array_contains("missing_info", name))
        for name in REQUIRED_FIELDS
    }
    turns = with_conversation_aggregates(
        routed,
        {**ask_counts, "next": sequences.next_non_null(F.struct("missing_info"))},
    )
    follow_ups = turns.withColumn(
        "field_name", F.explode(F.array_distinct("missing_info"))
    )

    field = F.col("field_name")
    ask_number = F.map_from_arrays(F.lit(list(REQUIRED_FIELDS)), F.array(*ask_counts))[
        field
    ]
    still_missing = F.array_contains("next.missing_info", field)
    outcome_counts = follow_ups.groupBy(
        field,
        F.least(ask_number, F.lit(max_ask_number)).cast("int").alias("ask_number"),
    ).agg(
        F.count("*").alias("asks"),
        F.count_if(~still_missing).alias("supplied"),
        F.count_if(still_missing).alias("still_missing"),
        F.count_if(F.isnotnull("next") & F.isnull("next.missing_info")).alias(
            "undecided"
        ),
        F.count_if(F.isnull("next")).alias("walked_away"),
    )
    return outcome_counts.withColumn("supplied_rate", F.col("supplied") / F.col("asks"))


def extractor_agreement(
    rule_intents: DataFrame, validated_replies: DataFrame
) -> DataFrame:
    """Measure agreement between rule-based and model extraction per day and field."""
    rule_values = rule_intents.select(
        *TURN_KEY, "ts", _normalized_intent_fields().alias("rules")
    )
    model_values = filter_accepted(validated_replies).select(
        *TURN_KEY, _normalized_intent_fields().alias("model")
    )
    fields = F.arrays_zip(
        F.lit(list(INTENT_FIELDS)).alias("field_name"), "rules", "model"
    )
    pairs = rule_values.join(model_values, list(TURN_KEY)).select(
        utc_date("ts").alias("utc_day"), F.inline(fields)
    )

    rules, model = F.col("rules"), F.col("model")
    return pairs.groupBy("utc_day", "field_name").agg(
        F.count_if(rules.isNull() & model.isNull()).alias("both_absent"),
        F.count_if(rules.isNotNull() & model.isNull()).alias("rules_only"),
        F.count_if(rules.isNull() & model.isNotNull()).alias("model_only"),
        F.count_if(rules == model).alias("agreed"),
        F.count_if(rules != model).alias("differed"),
        (F.count_if(rules.eqNullSafe(model)) / F.count("*")).alias("agreement"),
    )


def ungrounded_model_values(routed: DataFrame) -> DataFrame:
    """Find model-extracted names and emails that the applicant had not typed as of that turn (case-insensitive)."""
    handed_off = (F.col("route") == HAND_OFF).alias("handed_off")
    turns = materialize(
        routed.select(
            *TURN_KEY, F.lower("text").alias("text"), handed_off, "full_name", "email"
        )
    )
    extractions = (
        turns.unpivot(
            [*TURN_KEY, "text", "handed_off"],
            ["full_name", "email"],
            "field_name",
            "model_value",
        )
        .where(F.col("model_value") != "")
        .withColumn("needle", F.lower("model_value"))
    )
    # Most values appear in the turn where they are first extracted, so only search the conversation for the rest.
    typed_at_first_extraction = F.min_by(F.contains("text", "needle"), "turn").alias(
        "typed_there"
    )
    candidates = (
        extractions.groupBy("conv_id", "needle")
        .agg(typed_at_first_extraction)
        .where(~F.col("typed_there"))
    )
    first_occurrences = find_first_occurrences(
        candidates.drop("typed_there"), turns, key="conv_id", order="turn"
    )
    return (
        skew_join(
            extractions,
            first_occurrences,
            ["conv_id", "needle"],
            spread_by=["turn"],
            how="inner",
        )
        .where(F.isnull("found_at") | (F.col("found_at") > F.col("turn")))
        .select(*TURN_KEY, "field_name", "model_value", "handed_off")
    )


def model_reply_health(routed: DataFrame) -> DataFrame:
    """Compute daily counts of unanswered and failed turns, with exact median and p95 reply latency."""
    latency_counts = materialize(
        routed.groupBy(
            utc_date("ts").alias("utc_day"),
            micros_between("ts", "replied_at").alias("wait"),
        ).agg(
            F.count("*").alias("turns"),
            F.count_if(F.col("route") == FAILED).alias("failed"),
        )
    )
    daily_totals = latency_counts.groupBy("utc_day").agg(
        F.sum("turns").alias("live_turns"),
        F.sum(F.when(F.isnull("wait"), F.col("turns")).otherwise(0)).alias(
            "unanswered"
        ),
        F.sum("failed").alias("failed"),
    )
    running_aggs = {"position": sequences.total(F.col("turns"))}
    ranked = sequences.with_running_aggregates(
        latency_counts.where(F.isnotnull("wait")).drop("failed"),
        "utc_day",
        "wait",
        running_aggs,
    )

    def percentile(percent: int) -> Column:
        answered = F.col("live_turns") - F.col("unanswered")
        return F.min(
            F.when(F.col("position") * 100 >= answered * percent, F.col("wait"))
        )

    # The totals have one row per day, so they are safe to broadcast regardless of traffic volume.
    percentiles = (
        ranked.join(F.broadcast(daily_totals), "utc_day")
        .groupBy("utc_day")
        .agg(
            percentile(50).alias("median_wait_us"), percentile(95).alias("p95_wait_us")
        )
    )
    return daily_totals.join(percentiles, "utc_day", "left")


def _normalized_intent_fields() -> Column:
    """Return the intent fields as an array of strings normalized for comparison, with null for missing values."""
    values = (
        F.col("full_name"),
        F.lower("email"),
        serialize_goals(normalize_goals("goals")),
        F.col("date_of_birth"),
    )
    return F.array(*(F.nullif(value, F.lit("")) for value in values))
