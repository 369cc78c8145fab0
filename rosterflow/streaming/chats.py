"""Streaming jobs that process live sign-up chats.

A turn must not first arrive in an earlier batch than a lower-numbered turn of its conversation. Order within a batch
does not matter, and duplicates may arrive at any time.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.domain import ID_PREFIX
from rosterflow.functions.profile import serialize_goals
from rosterflow.operators import extraction, routing
from rosterflow.operators.conversations import is_user_turn, with_text
from rosterflow.operators.frames import filter_rejected, union_by_name
from rosterflow.operators.skew import skew_join
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.batches import BatchLog, MergedTable
from rosterflow.sources.folders import materialize
from rosterflow.sources.tables import REPLIES, TURNS
from rosterflow.streaming.chat_memory import SAID, caught_up, with_chat_state
from rosterflow.streaming.job import StreamJob, aggregate_with_state
from rosterflow.streaming.signups import SignupStream
from rosterflow.streaming.store import CHAT_HAND_OFFS

_ANSWERS_SCHEMA = (
    "conv_id bigint, turn bigint, full_name string, email string, goals string, date_of_birth string, "
    "is_complete boolean, follow_up string, payload string"
)
_FOLLOW_UPS_SCHEMA = "conv_id bigint, turn bigint, follow_up string"


class IntakeStream(StreamJob):
    """Produces a rule-based answer to each live turn: a follow-up question or a sign-up task payload.

    Extracted fields are kept in Spark's state store, so a batch touches only its own chats. By default the state never
    expires. A chat that is idle for ``idle_timeout`` has its fields cleared and is asked for them again, but its
    earlier turns are still deduplicated, and an ended chat stays ended.
    """

    feeds = (TURNS,)
    stateful = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        idle_timeout: timedelta | None = None,
    ):
        super().__init__(spark, folder)
        self.idle_timeout = idle_timeout
        self.answers = BatchLog(spark, self.output.path("answers"), _ANSWERS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return with_chat_state(stream, self.idle_timeout, forget=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        routed = routing.route_intents(
            extraction.mentions_to_intents(
                caught_up(batch_df).where(F.col("kind") == SAID)
            )
        )
        output_columns = {
            "goals": serialize_goals("goals"),
            "is_complete": F.col("route") == routing.HAND_OFF,
        }
        self.answers.append(batch_id, routed.withColumns(output_columns))

    def result(self) -> DataFrame:
        """Return the intent at each live turn, with the follow-up question if it is incomplete."""
        return self.answers.read().drop("payload")


class ChatSignupStream(SignupStream):
    """Joins the streams of turns and language model replies, and signs up each complete intent.

    Both sides of the join are buffered in Spark's state store, in one row per turn key, with no timeout.
    """

    feeds = (TURNS, REPLIES)
    stateful = True
    commands = CHAT_HAND_OFFS

    def __init__(
        self,
        spark: SparkSession,
        members: DataFrame,
        folder: str | None = None,
        id_prefix: str = ID_PREFIX,
    ):
        super().__init__(spark, members, folder, id_prefix)
        self.endings = MergedTable(
            spark, self.output.path("endings"), "conv_id bigint, turn bigint", TURN_KEY
        )
        self.quarantine = BatchLog(
            spark, self.output.path("quarantined_replies"), schemas.MODEL_REPLIES
        )
        self.follow_ups = BatchLog(
            spark, self.output.path("follow_ups"), _FOLLOW_UPS_SCHEMA
        )

    def prepare(self, turns: DataFrame, replies: DataFrame) -> DataFrame:
        turns_and_replies = union_by_name(
            with_text(turns.where(is_user_turn())).select(
                *TURN_KEY, F.struct("ts", "ends").alias("asked")
            ),
            replies.select(*TURN_KEY, F.struct("ts", "reply").alias("answered")),
        )
        return aggregate_with_state(
            turns_and_replies,
            TURN_KEY,
            F.min("asked").alias("asked"),
            F.min("answered").alias("answered"),
            firsts={
                "turn_is_new": F.isnotnull("asked"),
                "reply_is_new": F.isnotnull("answered"),
            },
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updates = batch_df.where("turn_is_new OR reply_is_new").select(
            "*", "answered.reply"
        )
        pairs = materialize(routing.validate_model_replies(updates))
        self.endings.merge(batch_id, pairs.where("turn_is_new AND asked.ends"))
        self.quarantine.append(
            batch_id,
            filter_rejected(pairs.where("reply_is_new")).select("*", "answered.ts"),
        )

        matched = pairs.dropna(subset=["asked", "answered"]).select("*", "asked.ts")
        routed = routing.route_intents(
            materialize(self._before_their_end(matched, batch_id))
        )
        self.follow_ups.append(batch_id, routing.get_follow_up_questions(routed))
        self.store.apply(batch_id, routing.build_hand_off_tasks(routed))

    def result(self) -> DataFrame:
        """Return the members created from chats, each with the turn that triggered the sign-up."""
        return self.store.created_members().select(
            "id", "email", *TURN_KEY, "status", "goals"
        )

    def _before_their_end(self, turns: DataFrame, batch_id: int) -> DataFrame:
        endings = self.endings.get(turns.select("conv_id"), before=batch_id + 1)
        first_endings = endings.groupBy("conv_id").agg(F.min("turn").alias("ending"))
        return skew_join(turns, first_endings, ["conv_id"], spread_by=["turn"]).where(
            "ending IS NULL OR turn < ending"
        )
