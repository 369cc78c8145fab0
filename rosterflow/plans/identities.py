"""Entity resolution jobs that match accounts and applications belonging to the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.domain import AGENT, API, CHAT, REGISTER
from rosterflow.functions.profile import parse_birth_date
from rosterflow.matching import duplicates, linkage
from rosterflow.operators import ingest, routing
from rosterflow.sources.output import Output
from rosterflow.sources.tables import REPLIES, TASKS, Tables

_PERSONAL_FIELDS = ("email", "full_name", "date_of_birth")


def duplicate_member_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each member to a cluster of accounts that share a mailbox, or a name and birth date."""
    return duplicates.cluster_duplicate_members(Tables(spark, data_dir).members())


def similar_email_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of members whose emails have an edit distance of at most one."""
    return duplicates.find_similar_email_pairs(Tables(spark, data_dir).members())


def mistyped_domains(spark: SparkSession, data_dir: str, factor: int = 20) -> DataFrame:
    """Find members whose email domain is a likely typo of a far more common one, and suggest a corrected address."""
    return duplicates.find_mistyped_domains(Tables(spark, data_dir).members(), factor)


def link_people_across_channels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Assign a ``person_id`` to each member, web registration, agent task and chat. Writes the learned ``patterns``."""
    tables = Tables(spark, data_dir)
    # Treat each chat as one applicant, using the latest non-null value of each field across its valid replies.
    latest = (
        F.max_by(name, F.when(F.isnotnull(name), F.col("turn"))).alias(name)
        for name in _PERSONAL_FIELDS
    )
    chats = (
        routing.validate_model_replies(tables.delivered(REPLIES))
        .groupBy("conv_id")
        .agg(*latest)
    )
    registrations = tables.requests(REGISTER, parse=ingest.ingest_registrations)
    sources = {
        "member": tables.members().withColumnRenamed("id", "record_id"),
        API: _to_linkage_records(
            registrations.withColumn("date_of_birth", F.lit("")), "seq"
        ),
        AGENT: _to_linkage_records(
            tables.read(TASKS, parse=ingest.ingest_intents), "seq"
        ),
        CHAT: _to_linkage_records(chats, "conv_id"),
    }
    linkage_result = linkage.link_people(sources, threshold)
    Output(spark, output_dir).write("patterns", linkage_result.patterns)
    return linkage_result.people


def _to_linkage_records(applications: DataFrame, record_id: str) -> DataFrame:
    return applications.withColumns(
        {
            "record_id": F.col(record_id),
            "date_of_birth": parse_birth_date("date_of_birth"),
        }
    )
