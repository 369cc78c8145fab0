"""Tests that models train and predict without data leakage. The modified rows are synthetic."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from rosterflow.learning.classifier import Classifier
from rosterflow.learning.tastes import segment_members
from rosterflow.operators.codec import build_member_views
from rosterflow.plans import models
from tests import tolerances
from tests.awkward import write_tables
from tests.builders import NOW, make_df, intent, member
from tests.helpers import collect_tuples
from tests.plain.data import InputTables


@pytest.fixture
def before_and_after(spark, data_root, tmp_path):
    """Return a function that runs a job on the sample tables before and after applying per-table row transforms."""

    def run_job(job, **transforms):
        data_dir, tables = data_root / "sf0.001", {}
        for name in ("members", "chat_turns", "model_replies"):
            rows = pq.read_table(data_dir / f"{name}.parquet").to_pylist()
            tables[name] = list(map(transforms.get(name, dict), rows))
        return job(spark, str(data_dir)), job(spark, write_tables(tmp_path, **tables))

    return run_job


@pytest.fixture(scope="module")
def largest_sample(data_root):
    return InputTables(data_root / "sf0.1")


def assert_same_predictions(left_df, right_df, *key_and_prediction):
    predictions = [
        {row[:-1]: row[-1] for row in collect_tuples(df, *key_and_prediction)}
        for df in (left_df, right_df)
    ]
    assert predictions[0] and predictions[0] == pytest.approx(predictions[1], abs=1e-6)


def is_test_member(row):
    return row["registered_at"] >= datetime(2026, 2, 1, tzinfo=UTC)


@pytest.mark.parametrize(
    ("job", "prediction"),
    [
        (models.learn_goal_extraction, "predicted_goals"),
        (models.learn_name_extraction, "predicted_name"),
    ],
)
def test_extractors_ignore_held_out_replies(before_and_after, job, prediction):
    def mislabel(row):
        return (
            row | {"reply": intent(full_name="to")} if row["conv_id"] % 5 == 0 else row
        )

    assert_same_predictions(
        *before_and_after(job, model_replies=mislabel), "conv_id", "turn", prediction
    )


def test_chat_completion_ignores_later_turns_of_held_out_chats(before_and_after):
    def complete_later_turns(row):
        return (
            row | {"reply": intent()}
            if row["conv_id"] % 5 == 0 and row["turn"] > 3
            else row
        )

    before_df, after_df = before_and_after(
        models.predict_chat_completion, model_replies=complete_later_turns
    )
    assert_same_predictions(before_df, after_df, "conv_id", "probability")


def test_onboarding_scores_ignore_held_out_outcomes(before_and_after):
    def mark_onboarded(row):
        onboarded = {
            "status": "ONBOARDED",
            "goals": "EAT_WELL",
            "onboarded_at": row["registered_at"],
        }
        return row | onboarded if is_test_member(row) else row

    assert_same_predictions(
        *before_and_after(models.predict_onboarding, members=mark_onboarded),
        "id",
        "probability",
    )


def test_goal_score_ignores_whether_member_has_target_goal(before_and_after):
    def add_goal(row):
        has_other_goal = "MOVE_MORE" in (row["goals"] or "")
        return (
            row | {"goals": row["goals"] + ",EAT_WELL"}
            if is_test_member(row) and has_other_goal
            else row
        )

    results = before_and_after(models.suggest_goals, members=add_goal)
    assert_same_predictions(
        *(df.where("goal = 'EAT_WELL'") for df in results), "id", "score"
    )


@pytest.mark.parametrize("points", [1, 3, 4, 5])
def test_segment_count_equals_distinct_points_up_to_limit(spark, points):
    profiles = [
        ("EAT_WELL", 1990),
        ("EAT_WELL", 1991),
        ("EAT_WELL", 1960),
        ("MOVE_MORE", 1990),
        ("MOVE_MORE", 1991),
    ]
    members = [
        member(goals=goals, date_of_birth=date(year, 1, 1))
        for goals, year in profiles[:points]
    ] * 3
    segments = segment_members(
        build_member_views(make_df(spark, "members", members), NOW.date()), NOW.date()
    )
    assert len(set(collect_tuples(segments, "segment"))) == min(points, 4)


def test_single_class_classifier_returns_probabilities_and_round_trips(spark, tmp_path):
    df = spark.range(20).select(
        "id", F.array(F.lit("x")).alias("features"), F.lit(False).alias("label")
    )
    classifier = Classifier.train(df, shrinkage=1.0)
    classifier.save(str(tmp_path / "model"))
    assert_same_predictions(
        classifier.score(df),
        Classifier.load(str(tmp_path / "model")).score(df),
        "probability",
    )
    assert 0 < classifier.score(df).first().probability < 0.2


@pytest.mark.parametrize(
    "job", ["predict_onboarding", "predict_chat_completion", "suggest_goals"]
)
def test_models_meet_ranking_threshold_on_largest_sample(
    spark, data_root, largest_sample, job
):
    rows = collect_tuples(getattr(models, job)(spark, str(data_root / "sf0.1")))
    assert getattr(tolerances, job)(largest_sample, rows) >= 0.66


def test_vectorized_scores_match_saved_model(spark, capsys, tmp_path):
    features = "slice(array(hash(id % 2), hash(id % 7), hash(id), hash(id)), 1, int(id % 5)) AS features"
    examples = spark.range(100, numPartitions=2).selectExpr(
        "id", features, "id % 2 = 0 AS label"
    )
    classifier = Classifier.train(examples, shrinkage=1.0, hash_bits=5)
    vectors = HashingTF(
        inputCol="features", outputCol="_vector", numFeatures=32, binary=True
    ).transform(examples)
    classifier.save(str(tmp_path / "model"))
    loaded_model = Classifier.load(str(tmp_path / "model")).model
    expected = dict(
        collect_tuples(
            loaded_model.transform(vectors), "id", vector_to_array("_probabilities")[1]
        )
    )
    scored_df = classifier.score(examples)
    assert dict(collect_tuples(scored_df, "id", "probability")) == pytest.approx(
        expected, abs=1e-12
    )
    scored_df.where("probability > 0.5").explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == 1 and "UDF(" not in plan
