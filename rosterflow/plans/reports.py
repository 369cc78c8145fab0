"""Jobs that report on request traffic, growth and goals."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from rosterflow.analytics import email_filter, goals, growth, sketches, traffic
from rosterflow.domain import AGENT, API, CHAT, ID_PREFIX, ONBOARD, REGISTER
from rosterflow.operators import ingest, lifecycle, routing
from rosterflow.operators.cleaning import filter_valid_emails
from rosterflow.plans.defaults import SNAPSHOT_AT, SNAPSHOT_DAY, TRAFFIC_ENDS_AT
from rosterflow.plans.members import member_views
from rosterflow.sources.folders import materialize
from rosterflow.sources.output import Output
from rosterflow.sources.tables import REPLIES, REQUESTS, TASKS, Tables


def signup_funnel(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Count each day's web applicants by funnel stage: admitted, attempted onboarding, onboarded and returned."""
    tables = Tables(spark, data_dir)
    return traffic.signup_funnel(
        lifecycle.replay_requests(tables.members(), tables.calls(), id_prefix).outcomes
    )


def request_outcomes_daily(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Count requests by day, kind and outcome code, with each code's share for that day and the previous day."""
    tables = Tables(spark, data_dir)
    outcomes = lifecycle.replay_requests(
        tables.members(), tables.calls(), id_prefix
    ).outcomes
    return traffic.request_outcomes_daily(outcomes)


def rejection_spikes(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Count rejected registrations per hour and flag spikes, such as those caused by email enumeration."""
    return traffic.rejection_spikes(
        _registration_outcomes(Tables(spark, data_dir), id_prefix)
    )


def registration_retries(
    spark: SparkSession, data_dir: str, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return emails submitted more than once, with attempt counts before and after successful registration."""
    return traffic.registration_retries(
        materialize(_registration_outcomes(Tables(spark, data_dir), id_prefix))
    )


def stalled_members(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = TRAFFIC_ENDS_AT,
    id_prefix: str = ID_PREFIX,
) -> DataFrame:
    """Return members due a reminder (not onboarded after a week), with the error code of their last attempt."""
    tables = Tables(spark, data_dir)
    replayed = lifecycle.replay_requests(
        tables.members(), tables.calls(REGISTER, ONBOARD), id_prefix
    )
    result = lifecycle.BatchResult(replayed.before, materialize(replayed.outcomes))
    return traffic.stalled_members(result.members(), result.outcomes, as_of)


def member_growth_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily registration and onboarding counts, along with the onboarding backlog."""
    return growth.member_growth_daily(Tables(spark, data_dir).members())


def onboarding_cohorts(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compute 1-, 7- and 30-day onboarding conversion rates for each weekly registration cohort."""
    return growth.onboarding_cohorts(Tables(spark, data_dir).members(), as_of)


def onboarding_survival(
    spark: SparkSession, data_dir: str, as_of: datetime = SNAPSHOT_AT
) -> DataFrame:
    """Compute a Kaplan-Meier curve of days to onboarding per quarterly cohort, right-censored at ``as_of``."""
    return growth.onboarding_survival(Tables(spark, data_dir).members(), as_of)


def top_email_domains(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return each month's top email domains by registration count, with their onboarding rates."""
    return growth.top_email_domains(Tables(spark, data_dir).members(), places)


def goal_age_cube(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Build a cube of member counts by goal, age band and registration quarter, including all subtotals."""
    return goals.goal_age_cube(member_views(spark, data_dir, as_of), as_of)


def goal_association_rules(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DAY
) -> DataFrame:
    """Mine association rules between goals, with support, confidence and lift."""
    return goals.goal_association_rules(member_views(spark, data_dir, as_of))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct applicant counts per day and channel, and in total."""
    tables = Tables(spark, data_dir)
    requests = tables.delivered(REQUESTS)
    return sketches.approx_distinct_applicants(
        {
            API: ingest.ingest_registrations(requests.where(requests.kind == REGISTER)),
            AGENT: ingest.ingest_intents(tables.delivered(TASKS)),
            CHAT: routing.validate_model_replies(tables.delivered(REPLIES)),
        }
    )


def approx_onboarding_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles of the registration-to-onboarding delay per registration month."""
    return sketches.approx_onboarding_delays(Tables(spark, data_dir).members())


def approx_hot_keys(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find hot member ids and emails in request traffic, e.g. from stuck clients or placeholder addresses."""
    return sketches.approx_hot_keys(
        Tables(spark, data_dir).requests(parse=ingest.ingest_requests), min_share
    )


def approx_email_taken(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify valid emails as possibly taken or definitely available using a Bloom filter. Writes ``email_filter``."""
    tables = Tables(spark, data_dir)
    bloom_filter = Output(spark, output_dir).write(
        "email_filter", email_filter.build_email_bloom_filter(tables.members())
    )
    return email_filter.probe_email_bloom_filter(
        filter_valid_emails(tables.email_checks()).drop("ts"), bloom_filter
    )


def _registration_outcomes(tables: Tables, id_prefix: str) -> DataFrame:
    registrations = tables.requests(REGISTER, parse=ingest.ingest_registrations)
    return lifecycle.register_members(
        tables.members(), registrations, id_prefix
    ).outcomes
