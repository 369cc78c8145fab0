"""Jobs that parse raw request bodies and clean individual fields."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import FETCH, INTENT_FIELDS, ONBOARD, REGISTER
from rosterflow.functions.text import utf16_length
from rosterflow.operators import cleaning, ingest
from rosterflow.sources.tables import TASKS, Tables


def ingest_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse registration requests into raw fields, flagging malformed JSON and blank fields."""
    commands = Tables(spark, data_dir).requests(
        REGISTER, parse=ingest.ingest_registrations
    )
    return commands.select("seq", "ts", "email", "full_name", "code")


def ingest_onboardings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse onboarding requests into raw fields, flagging malformed JSON, invalid goals and unparseable dates."""
    commands = Tables(spark, data_dir).requests(
        ONBOARD, parse=ingest.ingest_onboardings
    )
    return commands.select("seq", "ts", "member_id", "goals", "date_of_birth", "code")


def ingest_intents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse agent tasks into raw fields and list any missing required fields."""
    intents = Tables(spark, data_dir).read(TASKS, parse=ingest.ingest_intents)
    return intents.select("seq", "ts", *INTENT_FIELDS, "missing_fields", "code")


def clean_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize the address in each email check, flagging blank, malformed or overlong values."""
    return cleaning.clean_emails(Tables(spark, data_dir).email_checks()).select(
        "check_id", "email", "code"
    )


def clean_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trimmed name and its length for each parseable registration, flagging blank or overlong names."""
    names = cleaning.clean_names(_load_parseable_commands(spark, data_dir, REGISTER))
    return names.select(
        "seq", "full_name", utf16_length("full_name").alias("name_units"), "code"
    )


def clean_member_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize the member id of each onboard and fetch request, flagging malformed ids."""
    return cleaning.clean_member_ids(
        Tables(spark, data_dir).requests(ONBOARD, FETCH).select("seq", "member_id")
    )


def clean_goals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each parseable onboarding's goals into catalogue order, flagging unknown or empty goals."""
    return cleaning.clean_goals(
        _load_parseable_commands(spark, data_dir, ONBOARD)
    ).select("seq", "goals", "code")


def check_birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each parseable onboarding's birth date, flagged if it is invalid or not before the request date."""
    return cleaning.check_birth_dates(
        _load_parseable_commands(spark, data_dir, ONBOARD)
    ).select("seq", "date_of_birth", "code")


def _load_parseable_commands(
    spark: SparkSession, data_dir: str, kind: str
) -> DataFrame:
    commands = Tables(spark, data_dir).requests(kind, parse=ingest.ingest_requests)
    return commands.where(F.col("code") != codes.MALFORMED_JSON).drop("code")
