"""Track each chat's extracted fields in Spark's state store, with a timeout for idle chats.

A chat's *memory* maps each field, such as its email or one of its goals, to the latest turn that set it and its value.
Merging memories is order-independent and idempotent, so each task pre-aggregates its turns before the shuffle and even
the longest chat needs only a few entries. The turns themselves bypass the state and are combined with it in ``caught_up``.

Invoking Python for a state key costs far more than merging a memory, so chats are grouped into *buckets* by id.
Each bucket is one state key with one timeout, set to the earliest expiry among its chats.
"""

import json
import math
import sys
from collections.abc import Iterable, Iterator
from datetime import timedelta

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from rosterflow.functions.instants import to_micros
from rosterflow.functions.profile import GOAL_BITS, goal_mask
from rosterflow.operators import extraction
from rosterflow.operators.conversations import is_user_turn
from rosterflow.operators.frames import with_column_no_pushdown, union_by_name
from rosterflow.operators.skew import skew_join
from rosterflow.sources.tables import TURNS

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Row kinds: a turn in this batch, a chat's state before the batch, the state of a chat that had already expired, and
# a chat that expires in this batch.
SAID = "said"
KNOWN = "known"
WAS_IDLE = "was_idle"
EXPIRED = "expired"

_TEXT_FIELDS = ("full_name", "email", "date_of_birth")

# Prime, so ids are evenly distributed whether they are random or strided. Checkpoints store chats by bucket, so
# changing this value requires a new output folder.
NUM_STATE_BUCKETS = 8191

ChatMemory = dict[str, list]
# A chat's entry in its bucket: its memory as JSON, whether it has expired, and its expiry time in milliseconds, if any.
ChatState = tuple[str, bool, int | None]
_INITIAL_CHAT_STATE: ChatState = ("{}", False, None)


def with_chat_state(
    turns: DataFrame, idle_timeout: timedelta | None = None, forget: bool = False
) -> DataFrame:
    """Union ``extraction.extract_mentions`` of a stream of turns with their chats' stored state, in the same schema.

    A batch reads and writes only the buckets of its own chats. If ``idle_timeout`` is set, Spark also scans for
    timeouts. An open chat then expires once the watermark (the latest ``ts`` of earlier batches) is that far past its
    last user turn, at millisecond precision. With ``forget``, an expired chat retains only its last turn number and
    timestamp. The watermark never drops late turns.
    """
    mentions = extraction.extract_mentions(turns)
    has_timeout = idle_timeout is not None
    event_time = F.unix_micros("ts").alias("clock")
    entries = mentions.select("conv_id", "turn", event_time, *_memory_json_entries())
    if has_timeout:
        entries = union_by_name(
            entries, turns.where(~is_user_turn()).select("conv_id", "turn", event_time)
        )
    summaries = entries.mapInArrow(
        _summarize_chats, "conv_id bigint, memory string, clock bigint"
    )
    timeout_us = to_micros(idle_timeout) if has_timeout else None
    chats = _with_watermark(summaries) if has_timeout else summaries.drop("clock")
    # Pass ids as strings, since pandas converts integer columns with nulls to floats and loses precision.
    conv_id_str = F.coalesce(F.col("conv_id").cast("string"), F.lit(""))
    buckets = chats.withColumns(
        {"shelf": F.pmod("conv_id", NUM_STATE_BUCKETS), "conv_id": conv_id_str}
    ).groupBy("shelf")
    state_df = buckets.applyInPandasWithState(
        lambda _, pdf_iter, state: _update_bucket_state(
            pdf_iter, state, timeout_us, forget
        ),
        outputStructType="conv_id string, kind string, memory string",
        stateStructType="chats string",
        outputMode="update",
        timeoutConf=(
            GroupStateTimeout.EventTimeTimeout
            if has_timeout
            else GroupStateTimeout.NoTimeout
        ),
    )
    return mentions.withColumn("kind", F.lit(SAID)).unionByName(
        _state_to_mentions(state_df)
    )


def caught_up(batch_df: DataFrame) -> DataFrame:
    """Return the cumulative mentions at each new turn and each chat's last prior turn in a ``with_chat_state`` batch.

    A chat's stored state is treated as that prior turn, so the stream runs the same aggregation as the batch job.
    """
    prior_state = batch_df.where(F.col("kind").isin(KNOWN, WAS_IDLE))
    last_turns = prior_state.select("conv_id", F.col("turn").alias("reached"))
    turns = skew_join(
        TURNS.once(batch_df.where(F.col("kind") == SAID)),
        last_turns,
        ["conv_id"],
        spread_by=["turn"],
    )
    return extraction.accumulate_mentions(
        union_by_name(
            turns.where("reached IS NULL OR turn > reached").drop("reached"),
            prior_state,
        )
    )


def _with_watermark(summaries: DataFrame) -> DataFrame:
    """Add a watermark that only drives timeouts. Event time is then set to null so Spark does not drop late rows."""
    watermarked = summaries.withColumn(
        "clock", F.timestamp_micros("clock")
    ).withWatermark("clock", "0 seconds")
    null_event_time = (
        F.lit(None)
        .cast("timestamp")
        .alias("clock", metadata=watermarked.schema["clock"].metadata)
    )
    return watermarked.select("conv_id", "memory", null_event_time)


def _memory_json_entries() -> Iterator[Column]:
    """Yield one column per field with the turn's comma-prefixed JSON memory entry, or null if the field is unset."""
    fields = {
        "ts": F.unix_micros("ts"),
        "ends": F.when(F.col("ends"), True),
        **{name: F.col(name) for name in _TEXT_FIELDS},
        **{
            goal: F.when(F.col("goal_mask").bitwiseAND(bit) > 0, True)
            for goal, bit in GOAL_BITS.items()
        },
    }
    for field, value in fields.items():
        json_suffix = F.substr(F.to_json(F.array(value.cast("string"))), F.lit(2))
        entry = F.concat(
            F.lit(f',"{field}":['),
            F.col("turn").cast("string"),
            F.lit(","),
            json_suffix,
        )
        yield F.when(value.isNotNull(), entry).alias(field)


def _state_to_mentions(state_df: DataFrame) -> DataFrame:
    memory = F.col("memory")
    return with_column_no_pushdown(
        state_df, "memory", F.from_json("memory", "map<string, array<string>>")
    ).select(
        F.col("conv_id").try_cast("bigint").alias("conv_id"),
        "kind",
        memory["ts"][0].cast("bigint").alias("turn"),
        F.timestamp_micros(memory["ts"][1].cast("bigint")).alias("ts"),
        memory["ends"].isNotNull().alias("ends"),
        *(memory[name][1].alias(name) for name in _TEXT_FIELDS),
        goal_mask({goal: memory[goal].isNotNull() for goal in GOAL_BITS}).alias(
            "goal_mask"
        ),
    )


def _merged(
    memories: Iterable[ChatMemory], after_turn: float = -math.inf
) -> ChatMemory:
    merged = {}
    for memory in memories:
        merged |= {
            field: entry
            for field, entry in memory.items()
            if entry[0] > merged.get(field, [after_turn])[0]
        }
    return merged


def _summarize_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate each chat's latest entry per field into JSON, using Arrow to avoid converting turns to Python objects."""
    for batch in filter(len, batches):
        fields = batch.drop_columns(["conv_id", "turn", "clock"]).column_names
        grouped = pa.table(batch).sort_by("turn").group_by("conv_id", use_threads=False)
        chats = grouped.aggregate([(field, "last") for field in fields])
        entries = pc.binary_join_element_wise(
            *chats.drop_columns("conv_id").columns, "", null_handling="replace"
        )
        memories = pc.binary_join_element_wise(
            "{", pc.utf8_ltrim(entries, ","), "}", ""
        )
        max_event_time = pa.repeat(pc.max(batch["clock"]), len(chats))
        yield from pa.table(
            {"conv_id": chats["conv_id"], "memory": memories, "clock": max_event_time}
        ).to_batches()


def _update_bucket_state(
    pdf_iter: Iterator[pd.DataFrame],
    state: GroupState,
    timeout_us: int | None,
    forget: bool,
) -> Iterator[pd.DataFrame]:
    """Update the bucket's chats that have new data or have timed out. Other memories are left unchanged and unparsed."""
    chats: dict[str, ChatState] = json.loads(state.get[0]) if state.exists else {}
    watermark_ms = -math.inf if timeout_us is None else state.getCurrentWatermarkMs()
    pending = dict.fromkeys(
        conv_id
        for conv_id, (_, _, expiry) in chats.items()
        if expiry is not None and expiry <= watermark_ms
    )
    for pdf in () if state.hasTimedOut else pdf_iter:
        for conv_id, summary in zip(
            pdf["conv_id"].tolist(), pdf["memory"].tolist(), strict=True
        ):
            pending[conv_id] = _merged(
                [pending.get(conv_id) or {}, json.loads(summary)]
            )
    rows = []
    for conv_id, summary in pending.items():
        chats[conv_id], outputs = _update_chat_state(
            chats.get(conv_id, _INITIAL_CHAT_STATE),
            summary,
            watermark_ms,
            timeout_us,
            forget,
        )
        rows += [(conv_id, kind, memory) for kind, memory in outputs.items()]
        if chats[conv_id] == _INITIAL_CHAT_STATE:
            del chats[conv_id]
    if chats:
        state.update((json.dumps(chats),))
    if expiries := [expiry for _, _, expiry in chats.values() if expiry is not None]:
        state.setTimeoutTimestamp(max(min(expiries) - 1, 1))
    if rows:
        yield pd.DataFrame(rows, columns=["conv_id", "kind", "memory"], dtype=object)


def _update_chat_state(
    chat: ChatState,
    summary: ChatMemory | None,
    watermark_ms: float,
    timeout_us: int | None,
    forget: bool,
) -> tuple[ChatState, dict[str, str]]:
    """Return the chat's new state and the memories to emit, by row kind. ``summary`` is None if it only timed out."""
    stored_json, is_idle, _ = chat
    previous = json.loads(stored_json)
    outputs = {}
    expiry = None
    if previous and summary is not None:
        outputs[WAS_IDLE if is_idle else KNOWN] = stored_json
    updates = _merged(
        [summary or {}], after_turn=previous["ts"][0] if previous else -math.inf
    )
    memory = previous | updates
    is_idle = is_idle and not updates
    if timeout_us is not None and memory and not is_idle and "ends" not in memory:
        expiry = (int(memory["ts"][1]) + timeout_us) // 1000
        if is_idle := expiry <= watermark_ms:
            outputs[EXPIRED] = json.dumps(memory)
            memory = {"ts": memory["ts"]} if forget else memory
            expiry = None
    return (json.dumps(memory), is_idle, expiry), outputs
