"""Tests for member store lookups while writes are in progress. All member data is synthetic."""

import pytest

from rosterflow.plans import incremental
from rosterflow.sources.batches import ROWS_PER_PART
from rosterflow.sources.output import Output
from rosterflow.sources.skipping import ROWS_PER_PAGE
from rosterflow.streaming.store import WEB_REQUESTS, MemberStore
from rosterflow.streaming.store_reader import StoreReader
from tests.awkward import write_tables
from tests.builders import (
    ADA_EMAIL,
    ADA_ID,
    NOW,
    fetch,
    make_df,
    with_sequence_numbers,
    member,
    onboard,
    register,
)
from tests.helpers import collect_tuples


def lookup_ada_status(spark, reader):
    """Return Ada's status from both the ID lookup and the email lookup."""
    by_id_df = reader.lookup_by_id(
        make_df(spark, "api_requests", with_sequence_numbers(fetch(ADA_ID.upper()))),
        NOW.date(),
    )
    email_check = {"check_id": 1, "ts": NOW, "email": f" {ADA_EMAIL.upper()} "}
    by_email_df = reader.lookup_by_email(
        make_df(spark, "email_checks", [email_check]), NOW.date()
    )
    return [
        status
        for (status,) in collect_tuples(by_id_df, "status")
        + collect_tuples(by_email_df, "status")
    ]


def test_reader_is_pinned_to_snapshot_of_committed_batches(
    spark, tmp_path, monkeypatch
):
    output = Output(spark, str(tmp_path))
    store = MemberStore(output, WEB_REQUESTS)
    store.members.compact_every = store.emails.compact_every = 1
    store.start_from(make_df(spark, "members"))
    initial_reader = StoreReader(output)
    store.apply(0, make_df(spark, "api_requests", with_sequence_numbers(register())))

    onboarding_df = make_df(
        spark, "api_requests", with_sequence_numbers(onboard(), start=2)
    )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(store.events, "append", lambda *_: 1 / 0)
        store.apply(1, onboarding_df)
    assert collect_tuples(store.members.read(), "status") == [("ONBOARDED",)]
    assert lookup_ada_status(spark, StoreReader(output)) == ["REGISTERED"] * 2
    with pytest.raises(ValueError, match="not finished a batch 1"):
        StoreReader(output, after_batch=1)

    store.apply(1, onboarding_df)
    assert lookup_ada_status(spark, StoreReader(output)) == ["ONBOARDED"] * 2
    assert (
        lookup_ada_status(spark, StoreReader(output, after_batch=0))
        == ["REGISTERED"] * 2
    )
    assert lookup_ada_status(spark, initial_reader) == [None] * 2


def test_missing_store_raises_instead_of_reporting_emails_available(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no member store"):
        StoreReader(Output(spark, str(tmp_path)))


def test_fetch_job_does_not_modify_existing_store(spark, tmp_path, tmp_path_factory):
    MemberStore(Output(spark, str(tmp_path)), WEB_REQUESTS).start_from(
        make_df(spark, "members", [member()])
    )
    files_before = set(tmp_path.rglob("*"))
    data_dir = write_tables(
        tmp_path_factory.mktemp("calls"),
        api_requests=with_sequence_numbers(onboard(), fetch()),
    )
    result_df = incremental.fetch_members_from_store(
        spark, data_dir, store_dir=str(tmp_path)
    )
    assert collect_tuples(result_df, "seq", "code", "status") == [
        (2, "OK", "REGISTERED")
    ]
    assert set(tmp_path.rglob("*")) == files_before


def test_email_lookup_scans_few_pages_per_distinct_email(spark, tmp_path, rows_scanned):
    session = spark.newSession()
    num_members = 200_000
    num_taken = 30
    session.conf.set(ROWS_PER_PART, "20000")
    output = Output(session, str(tmp_path))
    members_df = session.range(num_members).selectExpr(
        "format_string('00000000-0000-0000-0000-%012d', id) AS id",
        "format_string('m%d@example.com', id) AS email",
    )
    MemberStore(output, WEB_REQUESTS).start_from(
        make_df(session, "members").unionByName(members_df, True)
    )

    checks_df = session.range(6_000).selectExpr(
        "id AS check_id",
        f"format_string(if(id < 3000, 'm%d@example.com', 'new%d@example.com'), id % {num_taken}) AS email",
    )
    result_df = StoreReader(output).lookup_by_email(checks_df, NOW.date())
    assert dict(collect_tuples(result_df.groupBy("is_taken").count())) == {
        True: 3_000,
        False: 3_000,
    }
    assert (
        2 * num_taken
        <= sum(rows_scanned)
        <= 3 * num_taken * ROWS_PER_PAGE
        < num_members / 15
    )
