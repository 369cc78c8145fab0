"""Tests for incremental jobs under crashes, redelivery and late data. All requests, chats and log lines are synthetic."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rosterflow.plans.incremental import (
    apply_request_batches,
    follow,
    update_member_table,
)
from rosterflow.plans.signups import register_members
from rosterflow.sources.batches import ROWS_PER_PART, BatchLog
from rosterflow.sources.members import SchemaMismatch
from rosterflow.sources.output import Output
from rosterflow.streaming.bursts import BurstStream
from rosterflow.streaming.chat_memory import NUM_STATE_BUCKETS
from rosterflow.streaming.chats import IntakeStream
from rosterflow.streaming.commits import MemberCommitStream
from rosterflow.streaming.idle_chats import IdleChatStream
from rosterflow.streaming.log_consumers import EventCountStream
from rosterflow.streaming.store import WEB_REQUESTS, MemberStore
from tests import builders as make
from tests.awkward import write_tables
from tests.builders import (
    ADA_EMAIL,
    ADA_ID,
    NOW,
    chat,
    with_sequence_numbers,
    log_line,
    onboard,
    register,
    reply,
)
from tests.helpers import collect_tuples
from tests.plain.rules import new_id

HOUR = timedelta(hours=1)
BO_EMAIL = "bo@example.com"


@pytest.fixture
def crash_before_writing(monkeypatch):
    """Return a function that makes the next write to a given table fail, simulating a crash just before it."""

    def inject_failure(table):
        original_append = BatchLog.append

        def failing_append(log, *args):
            if log.folder.endswith(table):
                monkeypatch.setattr(BatchLog, "append", original_append)
                raise RuntimeError("killed")
            return original_append(log, *args)

        monkeypatch.setattr(BatchLog, "append", failing_append)

    return inject_failure


class RestartingStream:
    """Test harness that restarts a streaming job for each delivery of input data."""

    def __init__(self, spark, folder, name, members=(), **options):
        self.spark = spark
        self.folder = folder
        self.name = name
        self.options = options
        pq.write_table(
            make.make_arrow_table("members", members), folder / "members.parquet"
        )

    def deliver(self, **tables):
        for table, rows in tables.items():
            input_dir = self.folder / "inbox" / table
            input_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                make.make_arrow_table(table, rows),
                input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
            )
        paths = (
            str(self.folder / name) for name in ("inbox", "output", "members.parquet")
        )
        return follow(self.spark, self.name, *paths, **self.options)

    def written(self, table, *columns):
        return sorted(
            collect_tuples(
                self.spark.read.parquet(str(self.folder / "output" / table)), *columns
            )
        )


def write_batch(folder, batch_id, requests):
    (folder / f"batch={batch_id}").mkdir(parents=True)
    pq.write_table(
        make.make_arrow_table("api_requests", requests),
        folder / f"batch={batch_id}" / "calls.parquet",
    )


@pytest.mark.parametrize(
    ("table", "members_then"), [("outcomes", 1), ("members/changes", 1), ("events", 2)]
)
def test_batch_is_applied_exactly_once_after_crash_at_any_step(
    spark, tmp_path, crash_before_writing, table, members_then
):
    pq.write_table(
        make.make_arrow_table("members", [make.member(BO_EMAIL)]),
        tmp_path / "members.parquet",
    )
    write_batch(tmp_path / "requests", 2, with_sequence_numbers(register()))
    write_batch(
        tmp_path / "requests",
        10,
        with_sequence_numbers(register(), register(), onboard()),
    )
    paths = [str(tmp_path / name) for name in ("requests", "members.parquet", "output")]
    store = MemberStore(Output(spark, paths[-1]), WEB_REQUESTS)

    crash_before_writing(table)
    with pytest.raises(RuntimeError, match="killed"):
        apply_request_batches(spark, *paths)
    assert store.members.read().count() == members_then
    assert store.events.read().isEmpty()

    members = apply_request_batches(spark, *paths)
    assert sorted(collect_tuples(members, "email", "status")) == [
        (ADA_EMAIL, "ONBOARDED"),
        (BO_EMAIL, "REGISTERED"),
    ]
    assert sorted(collect_tuples(store.outcomes.read(), "seq", "code")) == [
        (1, "OK"),
        (2, "EMAIL_TAKEN"),
        (3, "OK"),
    ]
    assert sorted(collect_tuples(store.events.read(), "seq", "email", "goals")) == [
        (1, ADA_EMAIL, None),
        (3, None, "SLEEP_BETTER"),
    ]

    files_before_rerun = set(tmp_path.rglob("*"))
    apply_request_batches(spark, *paths)
    assert set(tmp_path.rglob("*")) == files_before_rerun

    write_batch(tmp_path / "requests", 1, with_sequence_numbers(register(), start=0))
    with pytest.raises(ValueError, match="Batch 1 comes too late"):
        apply_request_batches(spark, *paths)


def test_registration_gets_next_free_id_on_collision(spark, tmp_path):
    second_id = new_id(ADA_ID)
    free_id = new_id(second_id)
    member_rows = [
        make.member("edited@example.com", id=ADA_ID),
        make.member(BO_EMAIL, id=second_id),
    ]
    requests = with_sequence_numbers(register(), register(), onboard(member_id=free_id))
    data_dir = write_tables(tmp_path, members=member_rows, api_requests=requests)
    assert sorted(
        collect_tuples(update_member_table(spark, data_dir), "email", "id", "status")
    ) == [
        (ADA_EMAIL, free_id, "ONBOARDED"),
        (BO_EMAIL, second_id, "REGISTERED"),
        ("edited@example.com", ADA_ID, "REGISTERED"),
    ]
    outcomes = sorted(
        collect_tuples(register_members(spark, data_dir), "code", "member_id")
    )
    assert outcomes == [("EMAIL_TAKEN", None), ("OK", free_id)]


def test_small_batch_reads_only_affected_store_partitions(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    scanned_folders = set()
    original_files = BatchLog.files
    session.conf.set(ROWS_PER_PART, "20")
    store = MemberStore(Output(session, str(tmp_path)), WEB_REQUESTS)
    store.start_from(
        make.make_df(
            session, "members", [make.member(f"{n}@example.com") for n in range(600)]
        )
    )
    monkeypatch.setattr(
        BatchLog,
        "files",
        lambda log, folders: scanned_folders.update(folders)
        or original_files(log, folders),
    )
    requests = with_sequence_numbers(
        register("7@example.com"), onboard(member_id=new_id("8@example.com"))
    )
    store.apply(0, make.make_df(session, "api_requests", requests))
    assert sorted(collect_tuples(store.outcomes.read(), "seq", "code")) == [
        (1, "EMAIL_TAKEN"),
        (2, "OK"),
    ]
    snapshot_folders = [folder for folder in scanned_folders if "/snapshots/" in folder]
    assert 0 < len(snapshot_folders) <= 3 and all(
        folder.endswith("of30") for folder in snapshot_folders
    )


def test_batches_are_not_applied_to_table_with_missing_column(spark, tmp_path):
    pq.write_table(
        make.make_arrow_table("members", []).drop_columns("status"),
        tmp_path / "members.parquet",
    )
    with pytest.raises(SchemaMismatch, match="status"):
        apply_request_batches(
            spark,
            *(
                str(tmp_path / name)
                for name in ("requests", "members.parquet", "output")
            ),
        )
    assert not (tmp_path / "output").exists()


def test_email_stays_unique_and_late_request_does_not_change_earlier_outcomes(
    spark, tmp_path, crash_before_writing
):
    stream = RestartingStream(spark, tmp_path, "commands")
    requests = with_sequence_numbers(
        onboard(),
        register(),
        register(name="Earlier Clock", ts=NOW - HOUR * 900),
        onboard(),
    )
    stream.deliver(api_requests=requests[:2])
    crash_before_writing("events")
    with pytest.raises(StreamingQueryException, match="killed"):
        stream.deliver(api_requests=requests)
    assert sorted(collect_tuples(stream.deliver(), "seq", "code", "final_status")) == [
        (1, "MEMBER_NOT_FOUND", "ONBOARDED"),
        (2, "OK", "ONBOARDED"),
        (3, "EMAIL_TAKEN", None),
        (4, "OK", "ONBOARDED"),
    ]
    assert stream.written("events", "seq") == [(2,), (4,)]


def test_chat_fields_and_ended_state_survive_restarts(
    spark, tmp_path, crash_before_writing
):
    stream = RestartingStream(spark, tmp_path, "intake")
    turns = chat("I am Ada", f"{ADA_EMAIL}, eat well", "exit", "I am Bo")
    stream.deliver(chat_turns=turns[:1])
    crash_before_writing("answers")
    with pytest.raises(StreamingQueryException, match="killed"):
        stream.deliver(chat_turns=turns[2::-1])
    answers = stream.deliver(chat_turns=turns[1::2])
    assert sorted(collect_tuples(answers, "turn", "full_name", "is_complete")) == [
        (0, "Ada", False),
        (1, "Ada", True),
    ]
    payload = f'{{"full_name":"Ada","email":"{ADA_EMAIL}","goals":["EAT_WELL"],"date_of_birth":null}}'
    assert stream.written("answers", "turn", "payload") == [(0, None), (1, payload)]


def at(turns, **offset):
    return [turn | {"ts": NOW + timedelta(**offset)} for turn in turns]


@pytest.mark.parametrize(("idle_minutes", "name_at_last"), [(None, "Ada"), (30, None)])
def test_idle_chat_fields_expire_across_restarts_only_if_timeout_is_set(
    spark, tmp_path, idle_minutes, name_at_last
):
    stream = RestartingStream(spark, tmp_path, "intake", idle_minutes=idle_minutes)
    idle = chat("I am Ada", ADA_EMAIL)
    active = chat("I am Bo", BO_EMAIL, conv_id=2)
    ended = chat("exit", "I am Cy", conv_id=3)
    stream.deliver(chat_turns=idle[:1] + ended[:1])
    stream.deliver(chat_turns=at(active[:1], minutes=31))
    answers = stream.deliver(
        chat_turns=idle[:1] + at(idle[1:] + active[1:] + ended[1:], minutes=32)
    )
    assert sorted(collect_tuples(answers, "conv_id", "turn", "full_name", "email")) == [
        (1, 0, "Ada", None),
        (1, 1, name_at_last, ADA_EMAIL),
        (2, 0, "Bo", None),
        (2, 1, "Bo", BO_EMAIL),
    ]


def test_batch_accesses_only_its_own_state_keys_and_preaggregates_long_chats(
    spark, tmp_path
):
    (tmp_path / "chat_turns").mkdir()

    def run_and_get_state_metrics(turns):
        pq.write_table(
            make.make_arrow_table("chat_turns", turns),
            tmp_path / "chat_turns" / f"{len(turns)}.parquet",
        )
        (query := job.start(str(tmp_path))).awaitTermination()
        return query.recentProgress[0].stateOperators[0]

    job = IntakeStream(spark, str(tmp_path / "output"))
    run_and_get_state_metrics(
        [turn for conv_id in range(300) for turn in chat("I am Ada", conv_id=conv_id)]
    )
    metrics = run_and_get_state_metrics(
        chat("I am Ada", *["hello"] * 2_000, "eat well", conv_id=7)
        + chat("I am Ada", ADA_EMAIL, conv_id=8)
    )
    assert (metrics.numRowsTotal, metrics.numRowsUpdated) == (
        300,
        2,
    ) and metrics.customMetrics["rocksdbGetCount"] < 10
    assert metrics.customMetrics["rocksdbTotalBytesReadThroughIterator"] == 0
    assert collect_tuples(job.result().where("turn = 2001"), "full_name", "goals") == [
        ("Ada", "EAT_WELL")
    ]


def test_idle_turns_update_with_event_time_and_late_answers(
    spark, tmp_path, crash_before_writing
):
    stream = RestartingStream(spark, tmp_path, "idle_chats")
    chats = [
        chat("I am Ada", answer, conv_id=n)
        for n, answer in enumerate(
            [ADA_EMAIL, "exit", f"{ADA_EMAIL}, eat well", "never"]
        )
    ]

    def run_and_get_outcomes(turns):
        return sorted(
            collect_tuples(
                stream.deliver(chat_turns=turns), "conv_id", "turn", "outcome"
            )
        )

    system_turns = chat(("system", "tick"), ("system", "tock"), conv_id=9)
    assert (
        run_and_get_outcomes(
            [turns[0] for turns in chats] + at(system_turns[:1], minutes=10)
        )
        == []
    )
    assert run_and_get_outcomes(at(system_turns[1:], minutes=10, microseconds=1)) == [
        (n, 0, "silent") for n in range(4)
    ]

    answers = (
        at(chats[0][1:], minutes=11)
        + at(chats[1][1:], days=365 * 900)
        + at(chats[2][1:], minutes=10)
    )
    crash_before_writing("idle_turns/changes")
    with pytest.raises(StreamingQueryException, match="killed"):
        run_and_get_outcomes(answers)
    assert run_and_get_outcomes(answers) == [
        (0, 0, "resumed"),
        (0, 1, "silent"),
        (1, 0, "quit"),
        (3, 0, "silent"),
    ]


def test_chats_in_same_bucket_share_state_row_but_time_out_independently(
    spark, tmp_path
):
    (tmp_path / "chat_turns").mkdir()
    job = IdleChatStream(spark, str(tmp_path / "output"), timedelta(minutes=10))

    def run_and_get_outcomes(turns):
        pq.write_table(
            make.make_arrow_table("chat_turns", turns),
            tmp_path / "chat_turns" / f"{len(turns)}.parquet",
        )
        (query := job.start(str(tmp_path))).awaitTermination()
        assert query.recentProgress[0].stateOperators[0].numRowsTotal == 1
        return sorted(collect_tuples(job.result(), "conv_id", "outcome", "full_name"))

    ada = 1 - NUM_STATE_BUCKETS
    bo = 1
    cy = 1 + (NUM_STATE_BUCKETS << 48)
    ada_turns = chat("I am Ada", "exit", conv_id=ada)
    cy_turns = at(chat("I am Cy", conv_id=cy), minutes=12)
    assert run_and_get_outcomes(
        ada_turns[:1] + at(chat("I am Bo", conv_id=bo), minutes=5) + cy_turns
    ) == [(ada, "silent", "Ada")]
    assert run_and_get_outcomes(at(ada_turns[1:], minutes=16)) == [
        (ada, "quit", "Ada"),
        (bo, "silent", "Bo"),
    ]


def test_turns_and_replies_are_buffered_until_matched(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, "chat_signup")
    turns = chat("hello", "what?", "all of it", "exit", "more")
    texts = [
        make.intent(missing_info=["goals"]),
        "Sorry?",
        make.intent(),
        "{}",
        make.intent(email=BO_EMAIL),
    ]
    replies = [reply(turn, text) for turn, text in enumerate(texts)]
    assert stream.deliver(
        chat_turns=turns[:4], model_replies=[replies[1], replies[4]]
    ).isEmpty()
    stream.deliver(chat_turns=turns, model_replies=replies)
    members = stream.deliver(chat_turns=turns, model_replies=replies)
    assert collect_tuples(members) == [
        (ADA_ID, ADA_EMAIL, 1, 2, "ONBOARDED", "EAT_WELL")
    ]
    assert stream.written("follow_ups", "turn") == [(0,)]
    assert stream.written("quarantined_replies", "turn", "reply") == [(1, "Sorry?")]
    assert stream.written("outcomes", "turn", "code") == [(2, "OK")]
    assert stream.written("events", "event_type") == [
        ("MemberOnboarded",),
        ("MemberRegistered",),
    ]


def test_upsert_ignores_stale_out_of_order_save(spark, tmp_path):
    stream = RestartingStream(
        spark, tmp_path, "member_upserts", [make.member(BO_EMAIL)]
    )
    older, newer = with_sequence_numbers(
        make.member(full_name="Older"), make.member(full_name="Newer")
    )
    stream.deliver(member_saves=[newer])
    members = stream.deliver(member_saves=[older])
    assert sorted(collect_tuples(members, "full_name", "last_seq")) == [
        ("Existing Member", None),
        ("Newer", 2),
    ]


@pytest.mark.parametrize("table", ["verdicts", "members/changes", "holders/changes"])
def test_email_is_reassigned_exactly_once_across_batches_and_crashes(
    spark, tmp_path, crash_before_writing, table
):
    stream = RestartingStream(spark, tmp_path, "member_commits", [make.member()])
    conflicting_save = make.member(ADA_EMAIL, id=new_id(BO_EMAIL))
    saves = with_sequence_numbers(
        conflicting_save,
        make.member("new@example.com", id=ADA_ID.upper()),
        conflicting_save,
        make.member(),
    )
    crash_before_writing(table)
    with pytest.raises(StreamingQueryException, match="killed"):
        stream.deliver(member_saves=saves[:2])
    assert sorted(
        collect_tuples(
            stream.deliver(member_saves=saves), "seq", "code", "merge_action", "held_by"
        )
    ) == [
        (1, "EMAIL_TAKEN", None, ADA_ID),
        (2, "OK", "replaced", None),
        (3, "OK", "inserted", None),
        (4, "EMAIL_TAKEN", None, new_id(BO_EMAIL)),
    ]
    assert stream.written("quarantine", "seq") == [(1,), (4,)]
    job = MemberCommitStream(
        spark, make.make_df(spark, "members"), str(tmp_path / "output")
    )
    for state_table in (job.members, job.holders):
        assert sorted(collect_tuples(state_table.read(), "email", "id")) == [
            (ADA_EMAIL, new_id(BO_EMAIL)),
            ("new@example.com", ADA_ID),
        ]


def test_save_validation_prunes_partitions_even_with_duplicate_emails(
    spark, tmp_path, monkeypatch
):
    session = spark.newSession()
    scanned_folders = set()
    original_files = BatchLog.files
    session.conf.set(ROWS_PER_PART, "20")
    member_rows = [
        make.member(),
        make.member(id=new_id(BO_EMAIL)),
        *(make.member(f"{n}@example.com") for n in range(598)),
    ]
    job = MemberCommitStream(
        session, make.make_df(session, "members", member_rows), str(tmp_path)
    )
    monkeypatch.setattr(
        BatchLog,
        "files",
        lambda log, folders: scanned_folders.update(folders)
        or original_files(log, folders),
    )
    for batch_id, save in enumerate(
        with_sequence_numbers(make.member("new@example.com", id=ADA_ID), make.member())
    ):
        job.process(
            job.prepare(make.make_df(session, "member_saves", [save])), batch_id
        )
    assert sorted(collect_tuples(job.result(), "seq", "held_by")) == [
        (1, None),
        (2, new_id(BO_EMAIL)),
    ]
    snapshot_folders = [folder for folder in scanned_folders if "/snapshots/" in folder]
    assert 0 < len(snapshot_folders) <= 4 and all(
        folder.endswith("of30") for folder in snapshot_folders
    )


def test_projection_keeps_earliest_event_and_quarantines_malformed_line_once(
    spark, tmp_path
):
    stream = RestartingStream(spark, tmp_path, "event_projection")
    truncated_line = log_line(9, NOW) | {"log_text": "Domain event: MemberReg"}
    initial_df = stream.deliver(
        service_logs=[log_line(1, NOW, "EAT_WELL"), truncated_line]
    )
    assert collect_tuples(initial_df) == [
        (ADA_ID, None, "ONBOARDED", "EAT_WELL", None, NOW)
    ]
    updated_df = stream.deliver(
        service_logs=[
            log_line(2, NOW - HOUR, "MOVE_MORE"),
            log_line(3, NOW),
            truncated_line,
        ]
    )
    assert collect_tuples(updated_df) == [
        (ADA_ID, ADA_EMAIL, "ONBOARDED", "MOVE_MORE", NOW, NOW - HOUR)
    ]
    assert stream.written("quarantined_lines", "line_id") == [(9,)]


def test_event_counts_survive_crash_and_ignore_redelivered_lines(
    spark, tmp_path, crash_before_writing
):
    stream = RestartingStream(spark, tmp_path, "event_counts")
    stream.deliver(service_logs=[log_line(1, NOW)])
    crash_before_writing("counts/changes")
    with pytest.raises(StreamingQueryException, match="killed"):
        stream.deliver(
            service_logs=[
                log_line(2, NOW),
                log_line(3, NOW + HOUR / 2),
                log_line(4, NOW - HOUR * 999),
            ]
        )
    counts = stream.deliver(service_logs=[log_line(5, NOW + HOUR / 2)])
    assert dict(collect_tuples(counts, "hour_start", "event_count")) == {
        NOW: 2,
        NOW - HOUR * 999: 1,
    }


def test_running_stream_picks_up_new_files(spark, tmp_path):
    (tmp_path / "service_logs").mkdir()
    job = EventCountStream(spark, str(tmp_path / "output"))
    query = job.start(str(tmp_path), interval="100 milliseconds")
    try:
        for count in (1, 2):
            line = log_line(count, NOW + timedelta(minutes=count))
            pq.write_table(
                make.make_arrow_table("service_logs", [line]), tmp_path / "new"
            )
            (tmp_path / "new").rename(tmp_path / "service_logs" / f"{count}.parquet")
            query.processAllAvailable()
            assert collect_tuples(job.result(), "event_count") == [(count,)]
        assert "rocksdbGetCount" in query.lastProgress.stateOperators[0].customMetrics
    finally:
        query.stop()


def test_welcome_message_is_written_once_and_unknown_members_are_quarantined(
    spark, tmp_path, crash_before_writing
):
    stream = RestartingStream(spark, tmp_path, "welcome_messages", [make.member()])
    lines = [
        log_line(1, NOW, "EAT_WELL, MOVE_MORE"),
        log_line(2, NOW, "EAT_WELL", member_id=new_id(BO_EMAIL)),
    ]
    crash_before_writing("outbox")
    with pytest.raises(StreamingQueryException, match="killed"):
        stream.deliver(service_logs=lines)
    outbox = stream.deliver(
        service_logs=[
            *lines,
            log_line(3, NOW, "STRESS_LESS"),
            lines[1] | {"line_id": 4},
        ]
    )
    welcome_message = f"Welcome, Existing Member! Member {ADA_ID} is now ONBOARDED. Goals: EAT_WELL, MOVE_MORE."
    assert collect_tuples(outbox) == [(ADA_ID, 1, ADA_EMAIL, welcome_message)]
    assert stream.written("set_aside", "line_id", "code") == [
        (2, "MEMBER_NOT_FOUND"),
        (4, "MEMBER_NOT_FOUND"),
    ]


def test_deadline_status_updates_with_event_time_and_late_events(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, "onboarding_deadlines")

    def run_and_get_status(line):
        return collect_tuples(stream.deliver(service_logs=[line]), "verdict")

    assert run_and_get_status(log_line(1, NOW)) == [("pending",)]
    assert run_and_get_status(
        log_line(2, NOW + HOUR * 25, "EAT_WELL", member_id=new_id(BO_EMAIL))
    ) == [("overdue",)]
    assert run_and_get_status(log_line(3, NOW + HOUR * 24, "EAT_WELL")) == [
        ("on_time",)
    ]
    assert run_and_get_status(log_line(4, NOW - HOUR)) == [("overdue",)]


def test_late_request_merges_two_sessions_into_burst(spark, tmp_path):
    stream = RestartingStream(spark, tmp_path, "request_bursts")
    requests = with_sequence_numbers(
        *(make.fetch(ts=NOW + timedelta(minutes=minute)) for minute in (0, 1, 3, 4, 2))
    )
    assert stream.deliver(api_requests=requests[:4] * 2).isEmpty()
    assert collect_tuples(stream.deliver(api_requests=requests)) == [
        (ADA_ID, NOW, NOW + timedelta(minutes=4), 5, 0)
    ]


def test_running_stream_writes_bursts_and_merges_them_on_late_request(spark, tmp_path):
    (tmp_path / "api_requests").mkdir()
    requests = with_sequence_numbers(
        *(
            make.fetch(ts=NOW + timedelta(minutes=minute))
            for minute in (*range(5), *range(6, 11), 5)
        )
    )
    query = BurstStream(spark, str(tmp_path / "output")).start(
        str(tmp_path), interval="100 milliseconds"
    )
    try:
        for batch, expected_sizes in (
            (requests[:10], [(5,), (5,)]),
            (requests[10:], [(11,)]),
        ):
            pq.write_table(
                make.make_arrow_table("api_requests", batch), tmp_path / "new"
            )
            (tmp_path / "new").rename(
                tmp_path / "api_requests" / f"{len(batch)}.parquet"
            )
            query.processAllAvailable()
            assert (
                collect_tuples(
                    BurstStream(spark, str(tmp_path / "output")).bursts.read(),
                    "requests",
                )
                == expected_sizes
            )
    finally:
        query.stop()
