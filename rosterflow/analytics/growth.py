"""Reports on member growth and time to onboard. All take the member table in its stored format."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.analytics.calendar import fill_missing_periods
from rosterflow.domain import ONBOARDED
from rosterflow.functions.identity import mail_domain
from rosterflow.functions.instants import (
    DAY,
    to_micros,
    micros_between,
    period_number,
    utc_date,
    count_whole_intervals,
)
from rosterflow.operators.cleaning import filter_valid_emails


def onboarding_delay() -> Column:
    """Return microseconds from registration to onboarding, or null if negative or the member is not ONBOARDED."""
    delay = micros_between("registered_at", "onboarded_at")
    return F.when((F.col("status") == ONBOARDED) & (delay >= 0), delay)


def member_growth_daily(members: DataFrame) -> DataFrame:
    """Compute daily registrations, onboardings and the onboarding backlog, including days with no activity."""
    events = members.select(
        F.posexplode(F.array("registered_at", "onboarded_at")).alias("step", "at")
    )
    counts = (
        events.where(F.isnotnull("at"))
        .groupBy(period_number("at", DAY).alias("day"))
        .agg(
            F.count_if(F.col("step") == 0).alias("registered"),
            F.count_if(F.col("step") == 1).alias("onboarded"),
        )
    )
    running_window = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    total_registered = F.sum("registered").over(running_window)
    total_onboarded = F.sum("onboarded").over(running_window)
    daily_counts = fill_missing_periods(counts, "day").fillna(
        0, ["registered", "onboarded"]
    )
    return daily_counts.select(
        F.date_from_unix_date(F.col("day").cast("int")).alias("utc_day"),
        "registered",
        "onboarded",
        total_registered.alias("total_registered"),
        total_onboarded.alias("total_onboarded"),
        (total_registered - total_onboarded).alias("waiting"),
        F.sum("registered")
        .over(running_window.rowsBetween(-6, 0))
        .alias("registered_7d"),
    )


def onboarding_cohorts(
    members: DataFrame, as_of: datetime, horizons: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute the onboarding conversion rate per registration week and horizon in days.

    Only members who registered at least a full horizon before ``as_of`` count towards the rate.
    """
    horizon_micros = F.col("horizon_days").cast("bigint") * to_micros(DAY)
    is_eligible = micros_between("registered_at", F.lit(as_of)) >= horizon_micros
    cohorts = (
        members.withColumn("horizon_days", F.explode(F.lit(list(horizons))))
        .groupBy(
            F.trunc(utc_date("registered_at"), "week").alias("cohort_week"),
            "horizon_days",
        )
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(is_eligible).alias("eligible"),
            F.count_if(is_eligible & (onboarding_delay() <= horizon_micros)).alias(
                "converted"
            ),
        )
    )
    return cohorts.withColumn("conversion_rate", F.try_divide("converted", "eligible"))


def onboarding_survival(members: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share not yet onboarded, by registration quarter and days elapsed."""
    observed_micros = micros_between("registered_at", F.lit(as_of))
    duration_counts = (
        members.where(observed_micros > 0)
        .groupBy(
            F.trunc(utc_date("registered_at"), "quarter").alias("quarter_start"),
            count_whole_intervals(
                F.least(onboarding_delay(), observed_micros), DAY
            ).alias("wait_days"),
        )
        .agg(
            F.count("*").alias("members"),
            F.count_if(onboarding_delay() <= observed_micros).alias("converted"),
        )
    )
    quarter_window = Window.partitionBy("quarter_start")
    risk_table = duration_counts.withColumn(
        "at_risk", F.sum("members").over(quarter_window.orderBy(F.desc("wait_days")))
    )
    survival = F.product(1 - F.col("converted") / F.col("at_risk")).over(
        quarter_window.orderBy("wait_days")
    )
    return risk_table.where("converted > 0").select(
        "quarter_start",
        "wait_days",
        "at_risk",
        "converted",
        survival.alias("still_waiting"),
    )


def top_email_domains(members: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each month's top email domains with their onboarding rates, which help detect disposable addresses."""
    month = F.trunc(utc_date("registered_at"), "month")
    domain_counts = (
        filter_valid_emails(members)
        .groupBy(month.alias("month_start"), mail_domain("email").alias("mail_domain"))
        .agg(
            F.count("*").alias("member_count"),
            F.count_if(F.col("status") == ONBOARDED).alias("onboarded"),
        )
    )
    monthly_totals = domain_counts.groupBy("month_start").agg(
        F.sum("member_count").alias("of_month")
    )
    # Filtering on the rank lets Spark keep only the top N rows per month before the shuffle.
    rank = F.row_number().over(
        Window.partitionBy("month_start").orderBy(F.desc("member_count"), "mail_domain")
    )
    top_domains = domain_counts.withColumn("place", rank).where(F.col("place") <= top_n)
    return top_domains.join(monthly_totals, "month_start").select(
        "month_start",
        "place",
        "mail_domain",
        "member_count",
        (F.col("member_count") / F.col("of_month")).alias("share"),
        (F.col("onboarded") / F.col("member_count")).alias("onboarded_rate"),
    )
