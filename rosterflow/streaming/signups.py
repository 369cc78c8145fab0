"""Streaming jobs that keep a member table up to date."""

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.domain import ID_PREFIX, ONBOARD, REGISTER
from rosterflow.operators.codec import encode_members
from rosterflow.operators.saves import get_latest_saves
from rosterflow.operators.skew import skew_join
from rosterflow.sources.batches import MergedTable
from rosterflow.sources.members import require_member_schema
from rosterflow.sources.tables import REQUESTS, SAVES, TASKS, filter_requests_by_kind
from rosterflow.streaming.job import StreamJob
from rosterflow.streaming.store import (
    AGENT_TASKS,
    WEB_REQUESTS,
    CommandSpec,
    MemberStore,
)


class SignupStream(StreamJob):
    """Base class for jobs that apply one type of command to a member store seeded from ``members``."""

    commands: ClassVar[CommandSpec]

    def __init__(
        self,
        spark: SparkSession,
        members: DataFrame,
        folder: str | None = None,
        id_prefix: str = ID_PREFIX,
    ):
        super().__init__(spark, folder)
        self.store = MemberStore(self.output, self.commands, id_prefix)
        self.store.start_from(members)


class CommandStream(SignupStream):
    """Applies registrations and onboardings. Late requests are applied on arrival and never revise earlier outcomes."""

    feeds = (REQUESTS,)
    commands = WEB_REQUESTS

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_id, filter_requests_by_kind(batch_df, REGISTER, ONBOARD))

    def result(self) -> DataFrame:
        """Return each request's outcome with the member's current status."""
        statuses = (
            self.store.members.read()
            .select("id", "status")
            .toDF("member_id", "final_status")
        )
        outcomes = skew_join(
            self.store.outcomes.read(), statuses, ["member_id"], spread_by=["seq"]
        )
        return outcomes.select("seq", "kind", "member_id", "code", "final_status")


class AgentTaskStream(SignupStream):
    """Registers and onboards members from agents' sign-up tasks."""

    feeds = (TASKS,)
    commands = AGENT_TASKS

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store.apply(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the members created by tasks, each with its ``task_seq``."""
        return self.store.created_members().withColumnRenamed("seq", "task_seq")


class MemberUpsertStream(StreamJob):
    """Upserts saves into a copy of the member table, tolerating out-of-order and duplicate delivery.

    Spark's state store holds the latest save for each id, so a batch never has to read the table.
    """

    feeds = (SAVES,)
    stateful = True

    def __init__(
        self, spark: SparkSession, members: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.members = MergedTable(
            spark,
            self.output.path("members"),
            f"{schemas.MEMBERS}, last_seq bigint",
            ["id"],
        )
        self.members.seed(
            require_member_schema(members).withColumn(
                "last_seq", F.lit(None).cast("bigint")
            )
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_latest_saves(encode_members(stream))

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.members.merge(batch_id, batch_df)

    def result(self) -> DataFrame:
        """Return the member table, with ``last_seq`` identifying the save that last wrote each row."""
        return self.members.read()
