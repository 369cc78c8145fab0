"""Streaming job that upserts saves into a member table while enforcing the database's constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.functions.identity import canonical_id
from rosterflow.operators.codec import encode_members
from rosterflow.operators.commits import check_save_constraints
from rosterflow.operators.frames import filter_accepted, filter_rejected, union_by_name
from rosterflow.operators.saves import get_latest_saves
from rosterflow.sources.batches import BatchLog, MergedTable
from rosterflow.sources.folders import materialize
from rosterflow.sources.members import require_member_schema
from rosterflow.sources.tables import SAVES
from rosterflow.streaming.job import StreamJob

_VERDICTS_SCHEMA = f"seq bigint, ts timestamp, sent_id string, {schemas.MEMBERS}, code string, merge_action string, held_by string"
_EMAIL_HOLDERS_SCHEMA = "email string, id string, holds boolean"


class MemberCommitStream(StreamJob):
    """Upserts saves into ``members`` and writes those that would violate a constraint to ``quarantine``.

    Each batch's saves are validated in ``seq`` order against the table as of the previous batch. Duplicate saves are
    ignored, and an out-of-order save is validated on arrival, as it would be in the database.

    Validation needs only the existing members that share an id or an email with the batch. Both are looked up by key,
    the latter through the ``holders`` index, so email uniqueness is enforced without a full table scan. ``verdicts``
    is written first and serves as a write-ahead log for recovering a partially applied batch.
    """

    feeds = (SAVES,)

    def __init__(
        self, spark: SparkSession, members: DataFrame, folder: str | None = None
    ):
        super().__init__(spark, folder)
        self.members = MergedTable(
            spark, self.output.path("members"), schemas.MEMBERS, ["id"]
        )
        self.holders = MergedTable(
            spark,
            self.output.path("holders"),
            _EMAIL_HOLDERS_SCHEMA,
            ["email", "id"],
            alive="holds",
        )
        self.verdicts = BatchLog(spark, self.output.path("verdicts"), _VERDICTS_SCHEMA)
        self.quarantine = BatchLog(
            spark, self.output.path("quarantine"), _VERDICTS_SCHEMA
        )
        self.members.seed(require_member_schema(members))
        self.holders.seed(self.members.read().withColumn("holds", F.lit(True)))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return encode_members(stream)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        saves = self.verdicts.unseen(
            materialize(SAVES.once(batch_df), self.spark), SAVES.key, before=batch_id
        )
        owner_ids = self.holders.get(saves.select("email"), before=batch_id).select(
            "id"
        )
        existing = materialize(
            self.members.get(
                saves.select(canonical_id("id")).union(owner_ids), before=batch_id
            )
        )
        validated = self.verdicts.append(
            batch_id, check_save_constraints(existing, saves)
        )
        self.quarantine.append(batch_id, filter_rejected(validated))
        upserted = self.members.merge(
            batch_id, get_latest_saves(filter_accepted(validated))
        )
        self.holders.merge(
            batch_id,
            _email_ownership_changes(
                existing.join(upserted, "id", "left_semi"), upserted
            ),
        )

    def result(self) -> DataFrame:
        """Return the validation result for each save."""
        return self.verdicts.read().select(
            "seq", "id", "code", "merge_action", "held_by"
        )


def _email_ownership_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return the emails that members claimed or released. A save with an unchanged email writes nothing to the index."""
    combined = union_by_name(
        old_df.withColumn("holds", F.lit(False)),
        new_df.withColumn("holds", F.lit(True)),
    )
    ownership = combined.groupBy("email", "id").agg(
        F.max("holds").alias("holds"), F.count("*").alias("sides")
    )
    return ownership.where("sides = 1")
