"""Repair conversation structure with minimum-cost edits so that a chat template can be applied.

Each turn is assigned the first fault that applies: *blank* (no words), *duplicate* (same role and text as an earlier
turn) or *truncated* (does not end in a period, exclamation mark or question mark). Blank and duplicate turns are always
deleted. Other turns may be kept, assigned the other role or deleted, and empty turns may be inserted.

Spark groups each conversation into *segments* bounded by turn count and byte size (most conversations fit in one) and
encodes their roles and faults as symbols. Only the symbols are sent to Python, where ``role_edits`` solves all segments
in a batch using a shared grammar. Segments of a long conversation are also solved independently, once their boundary
states have been resolved from their transfer matrices.
"""

from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm import role_edits
from rosterflow.llm.columns import text_or_empty
from rosterflow.llm.role_edits import END, INITIALS, OTHER, START, UNUSABLE, EditCosts
from rosterflow.llm.tasks import flat_map_rows
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.operators.skew import skew_join
from rosterflow.sources.folders import materialize

FAULTS = ("blank", "duplicate", "truncated")

_WHITE_SPACE = " \t\n\x0b\x0c\r"
_INVALID_ROLE_TRANSITIONS = "(?!su|ua|au).(?=.)"
_STEP = pa.struct({"source": pa.int32(), "role": pa.string()})
_SOLUTION = pa.struct(
    {"cost": pa.int64(), "audit": pa.string(), "script": pa.list_(_STEP)}
)


def repair_conversations(
    turns: DataFrame,
    costs: EditCosts = EditCosts(),
    segment_turns: int = 1_000,
    segment_bytes: int = 8 << 20,
) -> DataFrame:
    """Return repaired segments from rows of ``conv_id``, ``turn``, ``role`` and ``text``. Text is shuffled once.

    Each segment has a ``conv_id``, an increasing ``segment`` number, an ``is_whole`` flag and its ``repaired`` turns as
    an array of ``role`` and ``text``. Pass the result to ``repaired_turns`` or ``repair_report``. A segment ends after
    ``segment_turns`` turns, or with the turn that reaches ``segment_bytes``. Both limits bound task memory, and neither
    affects the output of those two functions.

    Turns are ordered by ``turn`` (nulls first), then role, then text. Equal-cost repairs are tie-broken by the ASCII
    order of their audit strings. A null role or text is treated as empty, and long texts are read in full. Repeated
    rows count as duplicates. Rows with a null ``conv_id`` form one conversation. Empty input returns no rows. Other
    columns are ignored.
    """
    df = turns.select(
        F.struct(F.col("conv_id").cast("bigint"))
        .cast("struct<id: bigint>")
        .alias("chat"),
        F.col("turn").cast("bigint").alias("turn"),
        *(text_or_empty(name).alias(name) for name in ("role", "text")),
    )
    sizes = df.groupBy("chat").agg(
        F.count("*").alias("count"), F.sum(F.octet_length("text")).alias("bytes")
    )
    is_long = (F.col("count") > segment_turns) | (F.col("bytes") > segment_bytes)
    long_chats = materialize(sizes.where(is_long).drop("bytes"))
    if long_chats.isEmpty():
        return _repair_segments(_build_unsplit_segments(df), costs)
    joined = skew_join(df, long_chats, ["chat"], spread_by=["turn", "text"])
    unsplit_segments = _build_unsplit_segments(joined.where("count IS NULL"))
    segmented_turns = _assign_segments(
        joined.where("count > 0").drop("count"), segment_turns, segment_bytes
    )
    return _repair_segments(
        unsplit_segments.unionByName(_build_split_segments(segmented_turns, costs)),
        costs,
    )


def repaired_turns(segments: DataFrame) -> DataFrame:
    """Explode repaired segments into rows of ``conv_id``, ``turn`` (consecutive from 0), ``role`` and ``text``."""
    key = F.struct("conv_id", "segment").alias("key")
    sizes = segments.where("NOT is_whole").select(key, F.size("repaired").alias("size"))
    offset = F.sum("size").over(
        Window.partitionBy("key.conv_id").orderBy("key.segment")
    ) - F.col("size")
    joined = segments.select(key, "repaired").join(
        sizes.select("key", offset.alias("earlier")), "key", "left"
    )
    turn = (F.zeroifnull("earlier") + F.col("pos")).alias("turn")
    return joined.select("*", F.posexplode("repaired")).select(
        "key.conv_id", turn, "col.*"
    )


def repair_report(segments: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Summarize faults and edits in one row per conversation, followed by any ``extra_aggs`` over its segments.

    The columns are ``gaps`` (missing turn numbers between the minimum and maximum), a turn count for each fault,
    ``illegal`` (invalid role transitions), and the repair's ``cost`` and ``audit``. The audit string has one letter per
    turn, in order: K (kept), R (role changed), D (deleted) or I (inserted).
    """
    parts = F.sort_array(
        F.collect_list(F.struct("segment", "low", "high", "initials", "audit"))
    )
    boundary_overlaps = F.size(
        F.filter(parts, lambda part, i: part.low == F.get(parts, i - 1).high)
    )
    span = F.max("high").cast("decimal(20)") - F.min("low") + 1
    return segments.groupBy("conv_id").agg(
        F.zeroifnull(span - F.sum("numbers") + boundary_overlaps)
        .try_cast("bigint")
        .alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
        F.regexp_count(
            F.array_join(parts.initials, ""), F.lit(_INVALID_ROLE_TRANSITIONS)
        )
        .cast("bigint")
        .alias("illegal"),
        F.sum("cost").alias("cost"),
        F.array_join(parts.audit, "").alias("audit"),
        *extra_aggs,
    )


def _build_unsplit_segments(df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(
        F.collect_list(F.struct("turn", F.struct("role", "text").alias("said")))
    )
    chats = df.groupBy(F.col("chat.id").alias("conv_id")).agg(
        sorted_turns.alias("turns")
    )
    duplicate_flags = F.transform(
        "turns", lambda turn, i: F.array_position(F.col("turns.said"), turn.said) <= i
    )
    defaults = {
        "segment": F.lit(0).cast("bigint"),
        "is_whole": F.lit(True),
        "start": F.lit(START),
        "end": F.lit(START),
    }
    return _with_symbols(
        chats.withColumns(defaults), duplicate_flags, is_last=F.lit(True)
    )


def _assign_segments(
    df: DataFrame, segment_turns: int, segment_bytes: int
) -> DataFrame:
    """Add an increasing position (``place``), a ``segment`` number and a text ``digest`` to each turn.

    Long conversations are range-partitioned and sorted across all tasks. Adding a row ID first prevents skew even with
    many identical rows. Turns are then split into chunks of ``segment_turns``, and bytes accumulate only per chunk.
    """
    numbered = materialize(df.withColumn("place", F.monotonically_increasing_id()))
    capped_size = F.least(F.octet_length("text"), F.lit(segment_bytes))
    metadata_cols = {
        "place": F.monotonically_increasing_id(),
        "digest": F.sha2("text", 256),
        "size": capped_size,
    }
    sorted_df = materialize(
        numbered.orderBy(numbered.columns).withColumns(metadata_cols)
    )
    chunked = sorted_df.withColumn(
        "run", F.col("place") - F.col("place") % segment_turns
    )
    byte_offset = F.sum("size").over(
        Window.partitionBy("chat", "run").orderBy("place")
    ) - F.col("size")
    return chunked.withColumn(
        "segment",
        F.col("run") + F.call_function("div", byte_offset, F.lit(segment_bytes)),
    )


def _build_split_segments(segmented_turns: DataFrame, costs: EditCosts) -> DataFrame:
    join_keys = ["chat", "segment"]
    min_aggs = (F.min(name).alias(name) for name in ("place", "segment"))
    first_occurrences = segmented_turns.groupBy("chat", "role", "digest").agg(*min_aggs)
    last_segments = segmented_turns.groupBy("chat").agg(
        F.max("segment").alias("segment"), F.lit(True).alias("is_last")
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.struct("place", "turn", F.struct("role", "text").alias("said"))
        )
    )
    grouped = (
        segmented_turns.groupBy(*join_keys, "run")
        .agg(sorted_turns.alias("placed"))
        .drop("run")
        .join(
            first_occurrences.groupBy(*join_keys).agg(
                F.collect_list("place").alias("originals")
            ),
            join_keys,
            "left",
        )
        .join(last_segments, join_keys, "left")
        .withColumn(
            "turns", F.transform("placed", lambda turn: turn.dropFields("place"))
        )
    )
    duplicate_flags = F.transform(
        "placed",
        lambda turn: ~F.coalesce(
            F.array_contains("originals", turn.place), F.lit(False)
        ),
    )
    encoded = _with_symbols(grouped, duplicate_flags, F.isnotnull("is_last"))
    segments = materialize(encoded.drop("placed", "originals", "is_last"))
    joined = segments.join(_resolve_boundary_states(segments, costs), join_keys)
    return joined.withColumns(
        {"conv_id": F.col("chat.id"), "is_whole": F.lit(False)}
    ).drop("chat")


def _resolve_boundary_states(segments: DataFrame, costs: EditCosts) -> DataFrame:
    """Find each segment's ``start`` and ``end`` state. A conversation's task holds only a few numbers per segment."""

    def compute_transfer_matrices(symbols: pa.Array) -> pa.Array:
        transfers = role_edits.compute_transfers(
            sequences := symbols.to_pylist(), costs
        )
        matrices = [
            [[path[:2] for path in paths] for paths in transfers[sequence]]
            for sequence in sequences
        ]
        return pa.array(matrices, pa.list_(pa.list_(pa.list_(pa.int64()))))

    def resolve_states(chat: dict, parts: list[dict]) -> list[tuple]:
        states = role_edits.find_boundary_states(part["transfer"] for part in parts)
        return [
            (chat, part["segment"], *bounds)
            for part, bounds in zip(parts, pairwise(states), strict=True)
        ]

    transfer = F.arrow_udf(compute_transfer_matrices, "array<array<array<bigint>>>")(
        "symbols"
    ).alias("transfer")
    parts = segments.select("chat", F.struct("segment", transfer).alias("part"))
    sorted_parts = parts.groupBy("chat").agg(F.sort_array(F.collect_list("part")))
    return flat_map_rows(
        sorted_parts,
        resolve_states,
        "chat struct<id: bigint>, segment bigint, start int, end int",
    )


def _with_symbols(
    segments: DataFrame, duplicate_flags: Column, is_last: Column
) -> DataFrame:
    """Add ``faults``, role ``initials`` and ``symbols`` for the ``turns`` array, given a duplicate flag per turn."""

    def classify_fault(turn: Column, is_duplicate: Column) -> Column:
        last_char = F.right(F.rtrim(turn.said.text, F.lit(_WHITE_SPACE)), F.lit(1))
        return (
            F.when(last_char == "", "blank")
            .when(is_duplicate, "duplicate")
            .when(~last_char.isin(*".!?"), "truncated")
        )

    def get_role_initial(turn: Column) -> Column:
        first_char = F.left(turn.said.role, F.lit(1))
        return F.when(first_char.isin(*INITIALS), first_char).otherwise(OTHER)

    def encode_turn(turn: Column, fault: Column) -> Column:
        initial = get_role_initial(turn)
        return (
            F.when(fault.isNull(), initial)
            .when(fault == "truncated", F.upper(initial))
            .otherwise(UNUSABLE)
        )

    symbols = F.concat_ws(
        "", F.zip_with("turns", "faults", encode_turn), F.when(is_last, END)
    )
    classified = with_column_no_pushdown(
        segments, "faults", F.zip_with("turns", duplicate_flags, classify_fault)
    )
    return classified.withColumns(
        {
            "initials": F.array_join(F.transform("turns", get_role_initial), ""),
            "symbols": symbols,
        }
    )


def _repair_segments(segments: DataFrame, costs: EditCosts) -> DataFrame:
    def solve_batch(symbols: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        problems = list(
            zip(symbols.to_pylist(), starts.to_pylist(), ends.to_pylist(), strict=True)
        )
        transfers = role_edits.compute_transfers(
            (problem[0] for problem in problems), costs
        )
        indices = {}
        solutions = []
        for i, (sequence, start, end) in enumerate(dict.fromkeys(problems)):
            cost, audit = role_edits.get_min_cost_path(transfers[sequence], start, end)
            indices[sequence, start, end] = i
            solutions.append(
                (cost, audit, list(role_edits.script(sequence, start, audit)))
            )
        return pa.array(solutions, _SOLUTION).take(
            pa.array(map(indices.get, problems), pa.int32())
        )

    def apply_edit(step: Column) -> Column:
        turn = F.get("turns", step.source).said
        return F.struct(
            F.coalesce(step.role, turn.role).alias("role"),
            F.coalesce(turn.text, F.lit("")).alias("text"),
        )

    schema = "struct<cost: bigint, audit: string, script: array<struct<source: int, role: string>>>"
    return segments.withColumn(
        "solution", F.arrow_udf(solve_batch, schema)("symbols", "start", "end")
    ).select(
        "conv_id",
        "segment",
        "is_whole",
        F.transform("solution.script", apply_edit).alias("repaired"),
        "solution.cost",
        "solution.audit",
        "initials",
        F.array_min("turns.turn").alias("low"),
        F.array_max("turns.turn").alias("high"),
        F.size(F.array_distinct(F.array_compact("turns.turn"))).alias("numbers"),
        *(
            F.expr(f"size(filter(faults, found -> found = '{fault}'))").alias(fault)
            for fault in FAULTS
        ),
    )
