"""Streaming job that detects chats that go idle before the applicant completes sign-up."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.functions.instants import add_duration
from rosterflow.functions.profile import serialize_goals
from rosterflow.operators import extraction, sequences
from rosterflow.operators.conversations import with_conversation_aggregates
from rosterflow.operators.frames import union_by_name
from rosterflow.schemas import TURN_KEY
from rosterflow.sources.batches import BatchLog, MergedTable
from rosterflow.sources.folders import materialize
from rosterflow.sources.tables import TURNS
from rosterflow.streaming.chat_memory import (
    EXPIRED,
    WAS_IDLE,
    caught_up,
    with_chat_state,
)
from rosterflow.streaming.job import StreamJob

# Outcomes of an idle turn: no response yet, a response that continues the chat, or one that ends it.
SILENT = "silent"
RESUMED = "resumed"
QUIT = "quit"

_IDLE_TURNS_SCHEMA = (
    "conv_id bigint, turn bigint, deadline timestamp, outcome string, "
    "full_name string, email string, goals string, date_of_birth string, missing_info string"
)


class IdleChatStream(StreamJob):
    """Maintains ``idle_turns``, the table of incomplete intents with no further user turn within ``allowance``.

    The clock uses event time (the maximum ``ts`` of any turn), never processing time. A state timeout marks a chat as
    silent without new input from it. A response is applied however late it arrives: it updates the row's outcome, or
    deletes the row if its event time met the deadline. Timeouts have only millisecond precision, so a turn whose
    deadline falls in the clock's current millisecond is buffered in ``due``.
    """

    feeds = (TURNS,)
    stateful = True

    def __init__(self, spark: SparkSession, folder: str | None, allowance: timedelta):
        super().__init__(spark, folder)
        self.allowance = allowance
        self.clock = BatchLog(spark, self.output.path("clock"), "ts timestamp")
        self.due = BatchLog(spark, self.output.path("due"), _IDLE_TURNS_SCHEMA)
        self.idle_turns = MergedTable(
            spark,
            self.output.path("idle_turns"),
            _IDLE_TURNS_SCHEMA,
            TURN_KEY,
            alive="outcome IS NOT NULL",
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return union_by_name(
            with_chat_state(stream, self.allowance), stream.select("ts")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        max_ts_df = union_by_name(
            batch_df.select("ts"), self.clock.latest(before=batch_id)
        ).agg(F.max("ts").alias("ts"))
        (clock_micros,) = (
            self.clock.append(batch_id, max_ts_df).select(F.unix_micros("ts")).first()
        )
        is_overdue = F.unix_micros("deadline") < F.lit(clock_micros)

        answered = materialize(self._answered(caught_up(batch_df)))
        expired = self._unfinished(batch_df.where(F.col("kind") == EXPIRED)).withColumn(
            "outcome", F.lit(SILENT)
        )
        due = union_by_name(
            expired,
            self.due.latest(before=batch_id).join(
                answered, list(TURN_KEY), "left_anti"
            ),
        )
        self.due.append(batch_id, due.where(~is_overdue))
        self.idle_turns.merge(batch_id, union_by_name(answered, due.where(is_overdue)))

    def result(self) -> DataFrame:
        """Return each idle turn with its outcome, the fields provided up to that turn and those still missing."""
        return self.idle_turns.read()

    def _answered(self, accumulated: DataFrame) -> DataFrame:
        """Return turns answered late, plus expired turns that were answered on time, which get a null outcome."""
        with_answers = with_conversation_aggregates(
            accumulated, {"answer": sequences.next_non_null(F.struct("ts", "ends"))}
        )
        turns = self._unfinished(
            with_answers.where(F.isnotnull("answer")), "answer", "kind"
        )
        is_late = F.col("answer.ts") > F.col("deadline")
        outcome = F.when(is_late, F.when(F.col("answer.ends"), QUIT).otherwise(RESUMED))
        return turns.where(is_late | (F.col("kind") == WAS_IDLE)).withColumn(
            "outcome", outcome
        )

    def _unfinished(self, accumulated: DataFrame, *extra_columns: str) -> DataFrame:
        intents = extraction.mentions_to_intents(accumulated, *extra_columns).where(
            F.array_size("missing_info") > 0
        )
        return intents.withColumns(
            {
                "deadline": add_duration("ts", self.allowance),
                "goals": serialize_goals("goals"),
                "missing_info": F.array_join("missing_info", ", "),
            }
        )
