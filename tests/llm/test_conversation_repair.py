"""Test conversation repair against an exhaustive search. All turns are synthetic."""

import random
from collections import defaultdict
from itertools import pairwise, product

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rosterflow.llm import role_edits
from rosterflow.llm.conversation_repair import (
    repair_conversations,
    repair_report,
    repaired_turns,
)
from rosterflow.llm.re_pair import re_pair
from rosterflow.llm.role_edits import END, START, EditCosts
from rosterflow.sources.folders import materialize
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import plain_repair
from tests.llm.corpus import sample_rows, table, with_clashing_columns

TURNS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
ROLES = {"s": "system", "u": "user", "a": "assistant", "o": "tool", "x": "user"}


def make_turns_df(spark, rows):
    return spark.createDataFrame(table(rows, TURNS_SCHEMA))


def assert_matches_reference_repair(rows, segments_df):
    conversations = defaultdict(list)
    for conv_id, *turn in rows:
        conversations[conv_id].append(turn)
    expected = {
        conv_id: plain_repair.build_repair_report(turns)
        for conv_id, turns in conversations.items()
    }
    assert_same_rows(
        collect_tuples(repair_report(segments_df)),
        [(key, *report[:-1]) for key, report in expected.items()],
    )
    expected_turns = [
        (key, n, *turn)
        for key, report in expected.items()
        for n, turn in enumerate(report[-1])
    ]
    assert_same_rows(collect_tuples(repaired_turns(segments_df)), expected_turns)


def edge_case_turns():
    """Return turns with nulls in every column, tied and missing numbers, unknown roles, a very long text and duplicates."""
    rng = random.Random(0)
    roles = (
        ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "agent", "User", "", None]
    )
    texts = [None, "", " \t\n", "\xa0", "Hello.", "cut off", "Really? \n", "😀!", "é"]
    rows = [
        (7, 0, "user", "word " * 200_000 + "."),
        *[(8, 1, "user", "Again.")] * 30,
        (9, None, None, None),
    ]
    for conv_id in [None, *range(10, 90)]:
        for n in range(length := rng.choice([1, 2, 3, 5, 8, 40])):
            turn = rng.choice([n, n, n, rng.randint(-2, length + 3), None])
            rows.append(
                (
                    conv_id,
                    turn,
                    rng.choice(roles),
                    rng.choice([*texts, *[f"Turn {n}."] * 9]),
                )
            )
    rng.shuffle(rows)
    return rows


@given(st.lists(st.text("uax", max_size=40), max_size=8))
def test_re_pair_round_trips_and_leaves_no_repeated_pairs(sequences):
    rules, compressed = re_pair(sequences)

    def decompress(symbols):
        return "".join(
            decompress(rules[symbol]) if symbol in rules else symbol
            for symbol in symbols
        )

    assert [decompress(sequence) for sequence in compressed] == sequences
    assert all(
        " ".join(compressed).count(a + b) == 1
        for sequence in compressed
        for a, b in pairwise(sequence)
    )


def test_repair_is_optimal_for_all_short_conversations():
    sequences = [
        "".join(symbols)
        for length in range(5)
        for symbols in product("suaUSox", repeat=length)
    ]
    transfers = role_edits.compute_transfers(
        (sequence + END for sequence in sequences), EditCosts()
    )
    for sequence in sequences:
        faults = [
            "blank" if symbol == "x" else "truncated" if symbol.isupper() else None
            for symbol in sequence
        ]
        turns = [
            (ROLES[symbol.lower()], "", fault)
            for symbol, fault in zip(sequence, faults)
        ]
        expected = plain_repair.find_best_repair(turns, merge=len(sequence) > 3)[:2]
        assert (
            role_edits.get_min_cost_path(transfers[sequence + END], START, START)
            == expected
        )


def test_reuses_transfers_for_shared_subsequences(monkeypatch):
    calls, original_product = [], role_edits._product
    monkeypatch.setattr(
        role_edits,
        "_product",
        lambda *factors: calls.append(1) or original_product(*factors),
    )
    sequences = [
        "ua" * num_pairs + "u" + "ua" * (500 - num_pairs) + END
        for num_pairs in range(0, 500, 25)
    ]
    transfers = role_edits.compute_transfers(sequences, EditCosts())
    assert role_edits.get_min_cost_path(transfers[sequences[1]], START, START) == (
        3,
        "K" * 51 + "I" + "K" * 950,
    )
    assert len(calls) < sum(map(len, sequences)) / 50


@pytest.mark.parametrize("segment_turns", [1_000, 3])
def test_edge_case_repairs_are_independent_of_segment_size(
    large_scale_spark, segment_turns
):
    rows = edge_case_turns()
    turns_df = with_clashing_columns(make_turns_df(large_scale_spark, rows)).selectExpr(
        "*", "1 AS count", "2 AS segment"
    )
    segments_df = repair_conversations(turns_df, segment_turns=segment_turns)
    assert_matches_reference_repair(rows, segments_df)
    assert (
        max(len(initials) for (initials,) in collect_tuples(segments_df, "initials"))
        <= segment_turns
    )


def test_long_texts_split_segments_at_byte_limit(spark):
    rng = random.Random(1)
    texts = [
        "é" * rng.choice([0, 10, 150, 400, 3_000]) + rng.choice([".", "", f" {n}."])
        for n in range(90)
    ]
    rows = [
        (n % 2 or None, n // 3, rng.choice(["user", "assistant"]), text)
        for n, text in enumerate(texts)
    ]
    segments_df = materialize(
        repair_conversations(make_turns_df(spark, rows), segment_bytes=1_000)
    )
    assert_matches_reference_repair(rows, segments_df)
    for (repaired_texts,) in collect_tuples(segments_df, "repaired.text"):
        assert sum([len(text.encode()) for text in repaired_texts if text][:-1]) < 1_000


def test_sample_conversations_match_reference(spark, data_root):
    rows = sample_rows(data_root, "conversations", *TURNS_SCHEMA.names)
    assert_matches_reference_repair(
        rows, repair_conversations(make_turns_df(spark, rows))
    )


def test_selects_lowest_cost_and_breaks_ties_by_audit_order(spark):
    turns_df = make_turns_df(spark, [(1, 0, "user", "One."), (1, 3, "user", "Two.")])
    assert collect_tuples(repair_report(repair_conversations(turns_df))) == [
        (1, 2, 0, 0, 0, 1, 3, "KR")
    ]
    assert collect_tuples(
        repair_report(repair_conversations(turns_df, EditCosts(rerole=6))),
        "cost",
        "audit",
    ) == [(6, "KIKI")]


def test_empty_input_returns_no_rows(spark):
    assert_matches_reference_repair([], repair_conversations(make_turns_df(spark, [])))
