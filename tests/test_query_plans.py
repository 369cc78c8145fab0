"""Tests for physical plan properties that are not visible in query results."""

import re

import pytest

from rosterflow.operators import lifecycle
from rosterflow.operators.skew import HOT_KEY_ROWS
from rosterflow.plans import chats, fields, members, reports
from rosterflow.sources.tables import Tables


@pytest.fixture
def plan(spark, data_root, capsys):
    def explain(job):
        job(spark, str(data_root / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    plan_text = plan(fields.clean_member_ids)
    assert "PushedFilters: [In(kind, [fetch,onboard])]" in plan_text
    assert "ReadSchema: struct<seq:bigint,kind:string,member_id:string>" in plan_text


@pytest.mark.parametrize(
    "job", [fields.clean_goals, fields.ingest_intents, chats.validate_model_replies]
)
def test_json_is_parsed_once_without_python_udfs(plan, job):
    plan_text = plan(job)
    assert plan_text.count("parseJson") == 1
    assert "Python" not in plan_text and "Pandas" not in plan_text


@pytest.mark.parametrize(
    "job", [members.decode_members, members.member_events, fields.clean_emails]
)
def test_map_only_jobs_do_not_shuffle(plan, job):
    assert "Exchange" not in plan(job)


def test_rule_extraction_aggregates_all_fields_in_one_window(plan):
    assert len(re.findall(r"\) Window\b", plan(chats.extract_intents))) == 1


@pytest.mark.parametrize("job", [reports.top_email_domains, members.audit_member_saves])
def test_window_group_limit_is_applied_before_shuffle(plan, job):
    assert re.search(r"row_number\(\), \d+, Partial", plan(job))


@pytest.mark.parametrize(
    "job",
    [fields.ingest_registrations, fields.ingest_onboardings, fields.ingest_intents],
)
def test_request_bodies_are_parsed_before_shuffle(plan, job):
    (shuffled_columns,) = re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan(job))
    assert "body" not in shuffled_columns and "partial_first(body" not in plan(job)


@pytest.mark.parametrize(
    ("hot_key_rows", "fetching", "replaying"), [("20000", 3, 9), ("6", 3, 11)]
)
def test_lookup_exchange_count_is_bounded(
    large_scale_spark, data_root, capsys, hot_key_rows, fetching, replaying
):
    def count_exchanges(df):
        df.explain()
        return capsys.readouterr().out.count("Exchange ")

    large_scale_spark.conf.set(HOT_KEY_ROWS, hot_key_rows)
    tables = Tables(large_scale_spark, str(data_root / "sf0.001"))
    assert (
        count_exchanges(members.fetch_members(tables.spark, tables.folder)) <= fetching
    )
    assert (
        count_exchanges(
            lifecycle.replay_requests(tables.members(), tables.calls()).outcomes
        )
        <= replaying
    )
