"""Tests for enforcing database constraints on member table writes. All members and saves here are synthetic."""

import random

import pytest

from rosterflow import cli
from rosterflow.operators import email_claims
from rosterflow.operators.skew import HOT_KEY_ROWS
from rosterflow.plans.members import commit_member_saves, upsert_members
from rosterflow.sources import output
from rosterflow.sources.output import Output
from rosterflow.sources.publishing import ConstraintViolation, publish_members
from tests.awkward import write_tables
from tests.builders import ADA_EMAIL, ADA_ID, make_df, with_sequence_numbers, member
from tests.helpers import assert_same_rows, collect_tuples
from tests.plain.data import InputTables
from tests.plain.members import commit_sequentially
from tests.plain.rules import new_id

BO_EMAIL = "bo@example.com"


def make_member(id_seed, local_part):
    return member(f"{local_part}@example.com", id=new_id(str(id_seed)))


def assert_matches_sequential_commits(
    spark, base_dir, members, saves, hot_key_rows=20_000
):
    session = spark.newSession()
    data_dir = write_tables(
        base_dir, members=members, member_saves=with_sequence_numbers(*saves)
    )
    session.conf.set(HOT_KEY_ROWS, hot_key_rows)
    outcomes, expected_members = commit_sequentially(InputTables(data_dir))
    assert_same_rows(
        collect_tuples(
            commit_member_saves(session, data_dir, str(base_dir / "output"))
        ),
        outcomes,
    )
    assert_same_rows(
        collect_tuples(spark.read.parquet(str(base_dir / "output" / "members"))),
        expected_members,
    )
    quarantined = collect_tuples(
        spark.read.parquet(str(base_dir / "output" / "quarantine")), "seq", "code"
    )
    assert_same_rows(
        quarantined, [(seq, code) for seq, _, code, *_ in outcomes if code != "OK"]
    )
    return [outcome[2] for outcome in outcomes]


def test_email_is_released_only_after_owner_update_succeeds(spark, tmp_path):
    saves = [
        member(ADA_EMAIL, id=new_id(BO_EMAIL)),
        member("new@example.com", id=ADA_ID, full_name="😀" * 121),
        member(ADA_EMAIL, id=new_id(BO_EMAIL)),
        member("new@example.com", id=ADA_ID.upper(), full_name="😀" * 120),
        member(ADA_EMAIL, id=new_id(BO_EMAIL)),
        member(ADA_EMAIL.upper(), id="no id"),
        member(ADA_EMAIL.upper()),
    ]
    codes = assert_matches_sequential_commits(spark, tmp_path, [member()], saves)
    assert codes == [
        "EMAIL_TAKEN",
        "FULL_NAME_TOO_LONG",
        "EMAIL_TAKEN",
        "OK",
        "OK",
        "ID_INVALID",
        "OK",
    ]


def test_resolves_hot_key_conflicts_iteratively_and_small_conflicts_by_replay(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(0)
    replay_counts = []
    replay = email_claims._replayed
    monkeypatch.setattr(
        email_claims,
        "_replayed",
        lambda df: replay_counts.append(df.count()) or replay(df),
    )
    members = [make_member(n, "placeholder") for n in range(5)] + [
        make_member(f"{n}-0", f"{n}-0") for n in range(20)
    ]
    saves = [
        make_member(rng.choice([1, 2, 3, 100 + n, 100 + n]), "placeholder")
        for n in range(200)
    ]
    saves += [make_member(0, rng.choice(["placeholder", "kiosk"])) for _ in range(200)]
    saves += [
        make_member(f"{n % 20}-{rng.randrange(3)}", f"{n % 20}-{rng.randrange(4)}")
        for n in range(200)
    ]
    saves += [make_member(n, f"own-{n}") for n in range(1, 5)]
    rng.shuffle(saves)
    assert_matches_sequential_commits(spark, tmp_path, members, saves, hot_key_rows=50)
    assert sum(replay_counts) <= 220


@pytest.mark.parametrize("hot_key_rows", [20_000, 10])
def test_rejection_cascades_through_dependent_saves(
    spark, tmp_path, monkeypatch, hot_key_rows
):
    monkeypatch.setattr(email_claims, "MOST_ROUNDS", 2)
    members = [
        make_member(f"{chain}{n}", f"{chain}{n}")
        for chain in "ab"
        for n in range(chain == "b", 30)
    ]
    saves = [
        make_member(f"{chain}{n}", f"{chain}{n - 1}")
        for n in range(1, 30)
        for chain in "ab"
    ]
    assert (
        assert_matches_sequential_commits(spark, tmp_path, members, saves, hot_key_rows)
        == ["EMAIL_TAKEN", "OK"] * 29
    )


def test_strict_modes_publish_nothing_on_constraint_violation(spark, tmp_path):
    saves = with_sequence_numbers(member(BO_EMAIL), member(ADA_EMAIL, id=new_id("cy")))
    data_dir = write_tables(tmp_path, members=[member()], member_saves=saves)
    output_dir = tmp_path / "output"
    with pytest.raises(
        ConstraintViolation, match=f"seq=2 sent_id={new_id('cy')} code=EMAIL_TAKEN"
    ):
        cli.main(
            [
                "commit_member_saves",
                "--data-dir",
                data_dir,
                "--output-dir",
                str(output_dir),
                "--all-or-nothing",
            ]
        )
    with pytest.raises(
        ConstraintViolation,
        match=f"all 2 violations.*email={ADA_EMAIL} violation=EMAIL_REPEATED",
    ):
        upsert_members(spark, data_dir, str(output_dir), enforce_constraints=True)
    assert not (output_dir / "members").exists()


def test_failed_commit_publishes_nothing_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path,
        members=[member()],
        member_saves=with_sequence_numbers(member(BO_EMAIL)),
    )
    output_dir = tmp_path / "output"
    rename = output.rename
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(
            output,
            "rename",
            lambda *args: 1 / 0 if args[-1].endswith("/members") else rename(*args),
        )
        commit_member_saves(spark, data_dir, str(output_dir))
    assert not (output_dir / "members").exists()
    commit_member_saves(spark, data_dir, str(output_dir), all_or_nothing=True)
    assert sorted(
        collect_tuples(spark.read.parquet(str(output_dir / "members")), "email")
    ) == [(ADA_EMAIL,), (BO_EMAIL,)]


@pytest.mark.parametrize(
    ("fault", "violation"),
    [
        ({"status": None}, "STATUS_NULL"),
        ({"status": "x" * 21}, "STATUS_TOO_LONG"),
        ({"id": ADA_ID}, "ID_REPEATED"),
    ],
)
def test_table_with_constraint_violation_is_not_published(
    spark, tmp_path, fault, violation
):
    sink = Output(spark, str(tmp_path))
    with pytest.raises(
        ConstraintViolation, match=f"email={BO_EMAIL} violation={violation}"
    ) as exc_info:
        publish_members(
            sink,
            "members",
            make_df(spark, "members", [member(), member(BO_EMAIL, **fault)]),
        )
    assert (BO_EMAIL, violation) in collect_tuples(
        spark.read.parquet(exc_info.value.path), "email", "violation"
    )
    assert not (tmp_path / "members").exists()
    assert (
        publish_members(
            sink, "members", make_df(spark, "members", [member(), member(BO_EMAIL)])
        ).count()
        == 2
    )
    assert publish_members(sink, "nobody", make_df(spark, "members")).isEmpty()
