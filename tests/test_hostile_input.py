"""Tests that adversarial input runs about as fast as normal input of the same size. All data is synthetic."""

import re
import time
from itertools import product

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.cleaning import clean_emails
from rosterflow.operators.conversations import build_conversation_contexts
from tests.helpers import collect_tuples


def collect_with_timing(build_df):
    start_time = time.perf_counter()
    return collect_tuples(build_df()), time.perf_counter() - start_time


def test_email_pattern_is_equivalent_to_naive_regex(spark):
    texts = [
        "a b@c.d",
        "a@b. c",
        *(
            "".join(chars)
            for size in range(1, 8)
            for chars in product("a.@", repeat=size)
        ),
    ]
    valid_df = clean_emails(spark.createDataFrame(zip(texts), "email string")).where(
        "code = 'OK'"
    )
    naive_regex = re.compile(r"[^@ ]+@[^@ ]+\.[^@ ]+")
    assert {email for (email,) in collect_tuples(valid_df, "email")} == set(
        filter(naive_regex.fullmatch, texts)
    )


def test_email_with_45_000_dots_is_rejected_quickly(spark):
    def clean_long_email(char):
        return clean_emails(
            spark.range(1).select(
                F.concat("id", F.lit(f"@{char * 45_000} x")).alias("email")
            )
        )

    (_, baseline_secs), (rows, adversarial_secs) = collect_with_timing(
        lambda: clean_long_email("a")
    ), collect_with_timing(lambda: clean_long_email("."))
    assert rows[0][1] == "EMAIL_INVALID" and adversarial_secs < 3 * baseline_secs + 2


@pytest.mark.parametrize(
    ("second", "later_speaker"), [("exit", "user"), ("more", "assistant")]
)
def test_chat_with_50_000_turns_needing_no_context_is_processed_quickly(
    spark, second, later_speaker
):
    def build_contexts(chat_length):
        turns = spark.range(50_000).selectExpr(
            f"id DIV {chat_length} AS conv_id", f"id % {chat_length} AS turn"
        )
        exprs = (
            f"if(turn < 2, 'user', '{later_speaker}') AS speaker",
            f"if(turn = 1, '{second}', 'hi') AS utterance",
        )
        return build_conversation_contexts(turns.selectExpr("*", *exprs))

    (_, baseline_secs), (rows, adversarial_secs) = collect_with_timing(
        lambda: build_contexts(10)
    ), collect_with_timing(lambda: build_contexts(50_000))
    assert (
        len(rows) == 1 + (second != "exit")
        and adversarial_secs < 5 * baseline_secs + 10
    )
