"""Tests for the datasets that jobs write to their output directory."""

import json

import pytest
from pyspark.errors import AnalysisException

from rosterflow.operators import audits, ingest, lifecycle
from rosterflow.plans import members, reports, signups
from tests.helpers import assert_same_rows, collect_tuples
from tests.plain import chats as plain_chats
from tests.plain.data import MEMBER_COLUMNS, InputTables
from tests.plain.service import replay
from tests.plain.signups import run_tasks


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def written(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name))


@pytest.mark.parametrize(
    ("job", "one_at_a_time"),
    [
        (signups.register_members, lambda data: replay(data, "register")),
        (signups.complete_onboarding, lambda data: replay(data, "onboard")),
        (signups.register_and_onboard, run_tasks),
        (
            signups.chat_signup,
            lambda data: plain_chats.sign_up(data, plain_chats.route_turns(data)),
        ),
        (
            signups.chat_signup_by_rules,
            lambda data: plain_chats.sign_up(data, plain_chats.rule_intents(data)),
        ),
    ],
)
def test_signup_jobs_write_members_rejections_and_events(
    spark, folder, tmp_path, written, job, one_at_a_time
):
    job(spark, folder, str(tmp_path))
    outcomes, service = one_at_a_time(InputTables(folder))
    events = [
        ("MemberRegistered", outcome.member_id, outcome.registered_at)
        for outcome in outcomes
        if outcome.registered_at
    ]
    events += [
        ("MemberOnboarded", outcome.member_id, outcome.onboarded_at)
        for outcome in outcomes
        if outcome.onboarded_at
    ]

    assert_same_rows(
        collect_tuples(written("members")),
        [row.pick(*MEMBER_COLUMNS) for row in service.members.values()],
    )
    assert_same_rows(
        collect_tuples(written("refused"), "code"),
        [[outcome.code] for outcome in outcomes if outcome.code != "OK"],
    )
    assert_same_rows(
        collect_tuples(written("events"), "event_type", "member_id", "occurred_at"),
        events,
    )


def test_rerun_after_crash_writes_events_exactly_once(
    spark, folder, tmp_path, written, monkeypatch
):
    failing_df = spark.range(1).selectExpr("string(raise_error('killed')) AS event")
    with monkeypatch.context() as patch, pytest.raises(Exception, match="killed"):
        patch.setattr(lifecycle.BatchResult, "events", lambda *_: failing_df)
        signups.register_members(spark, folder, str(tmp_path))
    assert (tmp_path / "members").exists() and not (tmp_path / "events").exists()
    for _ in range(2):
        accepted_df = signups.register_members(spark, folder, str(tmp_path)).where(
            "code = 'OK'"
        )
        assert_same_rows(
            collect_tuples(written("events"), "seq", "member_id"),
            collect_tuples(accepted_df, "seq", "member_id"),
        )


def test_chat_signup_writes_follow_ups_and_quarantines_invalid_replies(
    spark, folder, tmp_path, written
):
    signups.chat_signup(spark, folder, str(tmp_path))
    data = InputTables(folder)
    questions = [
        (*row[:2], row[3]) for row in plain_chats.route_intents(data) if row[3]
    ]
    invalid_replies = [
        row.pick("conv_id", "turn", "reply")
        for row in data.replies
        if plain_chats.validate(row.reply).code != "OK"
    ]
    assert_same_rows(collect_tuples(written("follow_ups")), questions)
    assert_same_rows(
        collect_tuples(written("quarantined_replies"), "conv_id", "turn", "reply"),
        invalid_replies,
    )


def test_completed_tasks_write_documents_and_repairs_onboard_partial_signups(
    spark, folder, tmp_path, written
):
    tasks = signups.register_and_onboard(spark, folder, str(tmp_path))
    lines = spark.read.text(str(tmp_path / "documents"))
    documents = [json.loads(line) for (line,) in collect_tuples(lines)]
    completed = collect_tuples(
        tasks.where("task_state = 'completed'"), "member_id", "goals"
    )
    assert_same_rows(
        [(document["id"], ",".join(document["goals"])) for document in documents],
        completed,
    )

    repairable_df = signups.repair_stranded_signups(spark, folder, str(tmp_path)).where(
        "repair_seq IS NOT NULL"
    )
    repair_requests = ingest.ingest_onboardings(written("onboarding_requests"))
    repair_result = lifecycle.complete_onboarding(written("members"), repair_requests)
    assert not repairable_df.isEmpty()
    assert_same_rows(
        collect_tuples(repair_result.changed_members(), "id", "goals", "date_of_birth"),
        collect_tuples(repairable_df, "member_id", "goals", "date_of_birth"),
    )


def test_restored_table_passes_audit_and_loses_no_rows(
    spark, folder, tmp_path, written
):
    result_df = members.restore_member_dump(spark, folder, str(tmp_path))
    assert audits.audit_members(written("members")).isEmpty()
    assert (
        written("members").count() + written("quarantine").count() == result_df.count()
    )


def test_recovered_table_passes_audit_and_loses_no_members(
    spark, folder, tmp_path, written
):
    result_df = members.recover_member_table(spark, folder, str(tmp_path))
    assert audits.audit_members(written("members")).isEmpty()
    assert (
        written("members").count() + written("incomplete").count() == result_df.count()
    )
    assert not written("quarantined_rows").isEmpty()
    malformed_df = members.parse_event_log(spark, folder).where("code != 'OK'")
    assert_same_rows(
        collect_tuples(written("quarantined_lines"), "line_id"),
        collect_tuples(malformed_df, "line_id"),
    )


def test_rerun_does_not_overwrite_existing_output(spark, folder, tmp_path, written):
    first_run_rows = collect_tuples(
        members.upsert_members(spark, folder, str(tmp_path))
    )
    with pytest.raises(AnalysisException, match="already exists"):
        members.upsert_members(spark, folder, str(tmp_path))
    assert_same_rows(collect_tuples(written("members")), first_run_rows)


def test_email_bloom_filter_uses_under_three_bytes_per_member(
    spark, data_root, tmp_path
):
    data_dir = str(data_root / "sf0.1")
    reports.approx_email_taken(spark, data_dir, str(tmp_path))
    size_bytes = sum(
        file.stat().st_size for file in (tmp_path / "email_filter").iterdir()
    )
    assert size_bytes < 3 * members.scan_members(spark, data_dir).count()
