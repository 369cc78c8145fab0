"""Reports on the outcomes of web API calls."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.analytics.calendar import fill_missing_periods
from rosterflow.domain import FETCH, ONBOARD, REGISTER, REGISTERED
from rosterflow.functions import instants
from rosterflow.functions.checks import is_ok
from rosterflow.functions.identity import is_valid_email
from rosterflow.operators.skew import skew_join


def signup_funnel(outcomes: DataFrame) -> DataFrame:
    """Compute the daily applicant funnel through registration, onboarding and first return visit.

    Applicants are identified by valid email and attributed to the day of their first request, even for later steps.
    """
    kind, seq = F.col("kind"), F.col("seq")
    applicants = (
        outcomes.where((kind == REGISTER) & is_valid_email("email"))
        .groupBy("email")
        .agg(
            instants.utc_date(F.min_by("ts", "seq")).alias("utc_day"),
            F.max("member_id").alias("member_id"),
            F.min(F.when(is_ok(), seq)).alias("admission"),
        )
    )
    member_activity = (
        outcomes.where(kind != REGISTER)
        .groupBy("member_id")
        .agg(
            F.max(F.when(kind == ONBOARD, seq)).alias("last_attempt"),
            F.max(F.when((kind == ONBOARD) & is_ok(), seq)).alias("onboarding"),
            F.max(F.when((kind == FETCH) & is_ok(), seq)).alias("last_fetch"),
        )
    )
    applicant_activity = skew_join(
        applicants, member_activity, ["member_id"], spread_by=["email"]
    )
    return applicant_activity.groupBy("utc_day").agg(
        F.count("*").alias("applicants"),
        F.count("admission").alias("admitted"),
        F.count_if(F.col("last_attempt") > F.col("admission")).alias(
            "tried_onboarding"
        ),
        F.count("onboarding").alias("onboarded"),
        F.count_if(F.col("last_fetch") > F.col("onboarding")).alias("came_back"),
    )


def request_outcomes_daily(outcomes: DataFrame) -> DataFrame:
    """Count requests by day, kind and code, with each code's share of its kind on that day and the previous day."""
    counts = outcomes.groupBy(
        instants.utc_date("ts").alias("utc_day"), "kind", "code"
    ).agg(F.count("*").alias("requests"))
    day_window = Window.orderBy(F.unix_date("utc_day"))
    kind_total = F.sum("requests").over(
        day_window.partitionBy("kind").rangeBetween(0, 0)
    )
    prev_kind_total = F.sum("requests").over(
        day_window.partitionBy("kind").rangeBetween(-1, -1)
    )
    prev_code_total = F.sum("requests").over(
        day_window.partitionBy("kind", "code").rangeBetween(-1, -1)
    )
    return counts.withColumns(
        {
            "share": F.col("requests") / kind_total,
            "previous_share": F.zeroifnull(prev_code_total) / prev_kind_total,
        }
    )


def rejection_spikes(
    registrations: DataFrame,
    baseline_hours: int = 24,
    min_rejections: int = 10,
    factor: int = 5,
) -> DataFrame:
    """Count rejected registrations per hour and flag hours that exceed ``factor`` times the trailing mean."""
    count = F.col("count")
    by_code = registrations.groupBy(
        instants.period_number("ts", instants.HOUR).alias("hour"), "code"
    ).count()
    by_hour = by_code.groupBy("hour").agg(
        F.sum(count).alias("requests"),
        F.sum(F.when(~is_ok(), count)).alias("refused"),
        F.min_by("code", F.when(~is_ok(), F.struct(-count, "code"))).alias("top_code"),
    )
    hourly_counts = fill_missing_periods(by_hour, "hour").fillna(
        0, ["requests", "refused"]
    )

    baseline_window = Window.orderBy("hour").rowsBetween(-baseline_hours, -1)
    rejections = F.col("refused")
    baseline_total = F.when(
        F.count("*").over(baseline_window) == baseline_hours,
        F.sum(rejections).over(baseline_window),
    )
    # Use integer arithmetic to avoid floating-point error when a count is exactly at the threshold.
    is_spike = (rejections >= min_rejections) & (
        rejections * baseline_hours > baseline_total * factor
    )
    return hourly_counts.select(
        instants.period_start(F.col("hour"), instants.HOUR).alias("hour_start"),
        "requests",
        "refused",
        "top_code",
        (baseline_total / baseline_hours).alias("baseline"),
        F.coalesce(is_spike, F.lit(False)).alias("is_spike"),
    )


def registration_retries(registrations: DataFrame) -> DataFrame:
    """Summarize each email submitted more than once, counting rejections before and after successful registration."""
    attempts = registrations.where(F.isnotnull("email"))
    accepted = attempts.where(is_ok()).select("email", F.col("seq").alias("admission"))
    seq = F.col("seq")
    accepted_seq = F.col("admission")
    summary = (
        skew_join(attempts, accepted, ["email"], spread_by=["seq"])
        .groupBy("email")
        .agg(
            F.count("*").alias("attempts"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            F.count_distinct("full_name").alias("distinct_names"),
            F.max("member_id").alias("member_id"),
            F.count_if(accepted_seq.isNull() | (seq < accepted_seq)).alias(
                "refused_before"
            ),
            F.count_if(seq > accepted_seq).alias("refused_after"),
            F.max_by("code", "seq").alias("last_code"),
        )
    )
    return summary.where("attempts > 1")


def stalled_members(
    members: DataFrame,
    outcomes: DataFrame,
    as_of: datetime,
    grace_period: timedelta = instants.WEEK,
) -> DataFrame:
    """List members to remind: those not onboarded after ``grace_period``, with the outcome of their last attempt."""
    attempts = (
        outcomes.where(F.col("kind") == ONBOARD)
        .groupBy(F.col("member_id").alias("id"))
        .agg(
            F.count("*").alias("attempts"),
            F.max_by("code", "seq").alias("last_code"),
            F.max_by("ts", "seq").alias("last_attempt_at"),
        )
    )
    elapsed_micros = instants.micros_between("registered_at", F.lit(as_of))
    stalled = members.where(
        (F.col("status") == REGISTERED)
        & (elapsed_micros >= instants.to_micros(grace_period))
    )
    return stalled.join(attempts, "id", "left").select(
        "id",
        "email",
        instants.count_whole_intervals(elapsed_micros, instants.DAY).alias(
            "days_waiting"
        ),
        F.zeroifnull("attempts").alias("failed_attempts"),
        "last_code",
        "last_attempt_at",
    )
