"""Tests for extracting birth dates from free text. All chat turns and labels built here are synthetic."""

import random
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rosterflow.learning.birth_dates import BirthDateExtractor
from rosterflow.learning.date_mentions import extract_date_mentions
from rosterflow.plans.models import learn_birth_date_extraction
from tests import tolerances
from tests.awkward import write_tables
from tests.builders import intent
from tests.helpers import assert_same_rows, collect_tuples
from tests.plain.data import InputTables

GERMAN_MONTHS = "Januar Februar März April Mai Juni Juli August September Oktober November Dezember".split()


def turns(spark, chats):
    rows = [
        (conv_id, turn, *example)
        for conv_id, chat in enumerate(chats)
        for turn, example in enumerate(chat)
    ]
    return spark.createDataFrame(
        pa.table(list(zip(*rows)), names=["conv_id", "turn", "text", "model_date"])
    )


def train_date_extractor(spark, slash_format):
    """Train an extractor on birth dates from 1940 to 2005, some written in the given slash-separated format."""
    rng, chats = random.Random(0), []
    for _ in range(120):
        day = date(1940, 1, 1) + timedelta(rng.randrange(24_000))
        german = f"{day.day}. {GERMAN_MONTHS[day.month - 1]} {day.year}"
        positives = [
            f"I was born on {day:%d %B %Y}.",
            f"dob {day:{slash_format}}",
            f"geboren am {german}",
            f"Birth date {day}",
        ]
        negatives = [f"Could I start on {day:%d %B %Y}?", f"I moved house on {day}."]
        chats += [[(text, str(day))] for text in positives] + [
            [(text, "")] for text in negatives
        ]
    return BirthDateExtractor.train(turns(spark, chats))


def read(spark, extractor, *chats):
    predictions = extractor.extract(
        turns(spark, [[(text, "") for text in chat] for chat in chats]).drop(
            "model_date"
        )
    )
    return [
        row[-1]
        for row in sorted(
            collect_tuples(predictions, "conv_id", "turn", "predicted_date")
        )
    ]


@pytest.fixture(scope="module")
def reader(spark, tmp_path_factory):
    train_date_extractor(spark, "%d/%m/%Y").save(
        path := str(tmp_path_factory.mktemp("dates") / "model")
    )
    return BirthDateExtractor.load(spark, path)


def test_extracts_unseen_dates_from_seen_and_unseen_phrasings(spark, reader):
    expected = {
        "I was born on 22 April 1853": "1853-04-22",
        "i was BORN on April 3rd, 2031, and I want to eat well": "2031-04-03",
        "I was born on the twenty-second of Sept. 1961": "1961-09-22",
        "I was born on the 1st of May 1999!": "1999-05-01",
        "dob 03/04/1990": "1990-04-03",
        "dob 04/25/1990": "1990-04-25",
        "dob 3/4/62": "1962-04-03",
        "dob 3-Jan-04": "2004-01-03",
        "dob 1990年4月2日": "1990-04-02",
        "Birth date 1990-02-30": "1990-02-30",
        "Birth date 1990-13-45": "1990-13-45",
        "Ich bin geboren am 7. März 1921.": "1921-03-07",
        "I was born on 7 Brumaire 1799": "",
        "Could I start on 5 July 2026?": "",
        "ada.12.04.1990@example.com": "",
        "1 2 3 " * 3_000 + "-" * 20_000: "",
        "Birth date 1980-01-01. Sorry, I was born on 2 June 1981. Could I start on 5 July 2026?": "1981-06-02",
    }
    assert (
        dict(zip(expected, read(spark, reader, *([text] for text in expected))))
        == expected
    )


def test_date_is_forward_filled_until_corrected(spark, reader):
    chat = [
        "hello",
        "dob 03/04/1990",
        "I moved house on 2020-01-01.",
        "No, I was born on 4 March 1990",
    ]
    assert read(spark, reader, chat) == ["", "1990-04-03", "1990-04-03", "1990-03-04"]


def test_day_month_order_is_learned_from_labels(spark):
    assert read(
        spark,
        train_date_extractor(spark, "%m/%d/%Y"),
        ["dob 03/04/1990", "dob 25/04/1990"],
    ) == ["1990-03-04", "1990-04-25"]


def test_written_accuracy_is_computed_on_held_out_chats(spark, data_root, tmp_path):
    data = InputTables(data_root / "sf0.1")
    rows = collect_tuples(
        learn_birth_date_extraction(spark, str(data_root / "sf0.1"), str(tmp_path))
    )
    tolerances.learn_birth_date_extraction(data, rows)
    matches, free_text_matches = tolerances.compute_birth_date_matches(data, rows)
    assert len(matches) >= 1_000 and len(free_text_matches) >= 30
    metrics = collect_tuples(spark.read.parquet(str(tmp_path / "accuracy")))
    assert_same_rows(
        metrics,
        [
            (
                len(matches),
                np.mean(matches),
                len(free_text_matches),
                np.mean(free_text_matches),
            )
        ],
    )


def test_held_out_replies_do_not_affect_predictions(spark, data_root, tmp_path):
    data_dir = data_root / "sf0.001"
    wrong_label = {"reply": intent(date_of_birth="1066-10-14")}
    chat_turns, replies = (
        pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        for name in ("chat_turns", "model_replies")
    )
    mislabeled = [
        reply | wrong_label if reply["conv_id"] % 5 == 0 else reply for reply in replies
    ]
    paths = str(data_dir), write_tables(
        tmp_path, chat_turns=chat_turns, model_replies=mislabeled
    )
    assert_same_rows(
        *(
            collect_tuples(learn_birth_date_extraction(spark, path).drop("model_date"))
            for path in paths
        )
    )


def test_date_fields_are_parsed_without_per_field_regex(spark, capsys, tmp_path):
    texts = [
        "twenty first of May 1990",
        "thirty-first May 90",
        "1/09/2001",
        "٣ May 1990",
        "room 9 is free",
    ]
    pq.write_table(pa.table({"text": texts}), tmp_path / "turns.parquet")
    mentions = extract_date_mentions(spark.read.parquet(str(tmp_path))).select(
        "field0", "field1", "field2", "word"
    )
    mentions.explain()
    assert r"\A[0-9]" not in capsys.readouterr().out
    expected = [
        ("21", "may", "1990", "may"),
        ("31", "may", "90", "may"),
        ("1", "09", "2001", None),
    ]
    assert_same_rows(collect_tuples(mentions), expected)
