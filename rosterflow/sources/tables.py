"""Readers for the input tables of a data folder, each a Parquet file or folder named ``<name>.parquet``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.domain import FETCH, ONBOARD, REGISTER, USER
from rosterflow.sources.members import MemberFiles, scan_members

Parse = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Feed:
    """A table with at-least-once delivery, in which rows with the same key are duplicates."""

    name: str
    schema: str
    key: tuple[str, ...]

    def once(self, df: DataFrame) -> DataFrame:
        """Deduplicate by key. Partial aggregation runs before the shuffle, so even heavy duplication is cheap."""
        return df.dropDuplicates(list(self.key))


REQUESTS = Feed("api_requests", schemas.API_REQUESTS, ("seq",))
TASKS = Feed("agent_tasks", schemas.AGENT_TASKS, ("seq",))
SAVES = Feed("member_saves", schemas.MEMBER_SAVES, ("seq",))
TURNS = Feed("chat_turns", schemas.CHAT_TURNS, schemas.TURN_KEY)
REPLIES = Feed("model_replies", schemas.MODEL_REPLIES, schemas.TURN_KEY)
LOG_LINES = Feed("service_logs", schemas.SERVICE_LOGS, ("line_id",))


def filter_requests_by_kind(requests: DataFrame, *kinds: str) -> DataFrame:
    """Filter requests to the given kinds, keeping duplicates. Defaults to the three member-related kinds."""
    return requests.where(F.col("kind").isin(*kinds or (REGISTER, ONBOARD, FETCH)))


@dataclass(frozen=True)
class Tables:
    """Reads the tables of a data folder with their declared schemas."""

    spark: SparkSession
    folder: str

    def members(self) -> DataFrame:
        """Read the member table, raising if it does not match the storage schema."""
        return scan_members(self.spark, MemberFiles(self.path("members")))

    def member_dump(self) -> DataFrame:
        """Read a file dump of the member table, in which no constraints are enforced."""
        return scan_members(self.spark, MemberFiles(self.path("member_dump")))

    def email_checks(self) -> DataFrame:
        """Read the raw, user-entered email addresses to look up."""
        return self.spark.read.schema(schemas.EMAIL_CHECKS).parquet(
            self.path("email_checks")
        )

    def delivered(self, feed: Feed) -> DataFrame:
        """Read a feed without deduplicating, which saves a shuffle when duplicates cannot affect the result."""
        return self.spark.read.schema(feed.schema).parquet(self.path(feed.name))

    def read(self, feed: Feed, parse: Parse = lambda df: df) -> DataFrame:
        """Read and deduplicate a feed. ``parse`` runs first, so the data it drops, such as a body, is not shuffled."""
        return feed.once(parse(self.delivered(feed)))

    def calls(self, *kinds: str) -> DataFrame:
        """Read the web API requests of the given kinds, including duplicates."""
        return filter_requests_by_kind(self.delivered(REQUESTS), *kinds)

    def requests(self, *kinds: str, parse: Parse = lambda df: df) -> DataFrame:
        """Read and deduplicate the web API requests of the given kinds, applying ``parse`` as in ``read``."""
        return REQUESTS.once(parse(self.calls(*kinds)))

    def user_turns(self) -> DataFrame:
        """Read and deduplicate the applicants' chat turns, excluding other speakers."""
        return TURNS.once(self.delivered(TURNS).where(F.col("speaker") == USER))

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"
