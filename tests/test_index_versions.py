"""Tests for upserting saves into the bucketed copies of the member table. All members here are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from rosterflow.operators.codec import encode_members
from rosterflow.plans import members
from rosterflow.sources import index_versions
from rosterflow.sources.catalog import MemberIndex
from rosterflow.sources.index_versions import IndexVersions, replaced, rivals
from rosterflow.sources.output import Output
from tests.awkward import write_tables
from tests.builders import (
    ADA_EMAIL,
    ADA_ID,
    NOW,
    make_df,
    with_sequence_numbers,
    member,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.test_member_index import find_scan_to_join_paths


def make_index_versions(spark, output_dir, initial_rows):
    return IndexVersions(
        MemberIndex(
            Output(spark, str(output_dir)),
            lambda: make_df(spark, "members", initial_rows),
        )
    )


def flat(spark, saves):
    return encode_members(make_df(spark, "member_saves", saves))


def assert_index_matches(index, emails_by_id):
    """Assert that all three index tables match the expected id-to-email mapping."""
    owners = {
        email: member_id
        for member_id, email in sorted(emails_by_id.items(), reverse=True)
    }
    assert_same_rows(collect_tuples(index.by_id(), "id", "email"), emails_by_id.items())
    assert_same_rows(collect_tuples(index.by_email(), "email", "id"), owners.items())
    assert_same_rows(
        collect_tuples(rivals(index), "id"),
        [(member_id,) for member_id in emails_by_id.keys() - owners.values()],
    )


def test_each_version_matches_sequential_upserts_when_emails_are_reassigned(
    large_scale_spark, tmp_path
):
    rng = random.Random(3)

    def make_random_member(number):
        return member(f"box{rng.randrange(12)}@example.com", id=f"id{number:02}")

    initial_rows = [make_random_member(number) for number in range(5, 20)]
    saves = with_sequence_numbers(
        *(make_random_member(rng.randrange(25)) for _ in range(36))
    )
    versions = make_index_versions(large_scale_spark, tmp_path, initial_rows)
    for max_seq in (12, 24, 36):
        latest = versions.apply(flat(large_scale_spark, saves[:max_seq] + saves[:3]))
        assert_index_matches(
            latest, {row["id"]: row["email"] for row in initial_rows + saves[:max_seq]}
        )

    assert_index_matches(
        versions.at(23), {row["id"]: row["email"] for row in initial_rows + saves[:12]}
    )
    assert versions.at(11) is versions.first
    assert (
        versions.apply(flat(large_scale_spark, saves[:5])).output.folder
        == latest.output.folder
    )
    for table_dir in tmp_path.glob("saved_to=36/members_by_*"):
        buckets = [file.name.rpartition("_")[2] for file in table_dir.glob("*.parquet")]
        assert 1 < len(buckets) == len(set(buckets))


@pytest.mark.parametrize("shuffle_partitions", [2, 200])
def test_lookup_and_replace_do_not_shuffle_members(
    large_scale_spark, tmp_path, shuffle_partitions
):
    large_scale_spark.conf.set("spark.sql.shuffle.partitions", shuffle_partitions)
    index = make_index_versions(large_scale_spark, tmp_path, [member()]).first
    updates_df = make_df(large_scale_spark, "members", [member(full_name="Ada Lind")])
    for key in ("id", "email"):
        for df in (
            index.get(updates_df.select(key)),
            replaced(index, updates_df.select(key), updates_df),
        ):
            ((scan, operators),) = find_scan_to_join_paths(
                df._jdf.queryExecution().executedPlan()
            )
            assert "Bucketed: true" in scan and "Exchange" not in operators


def test_failure_between_table_writes_leaves_both_unchanged(
    spark, tmp_path, monkeypatch
):
    versions = make_index_versions(spark, tmp_path, [member()])
    updates_df = flat(
        spark, with_sequence_numbers(member("moved@example.com", id=ADA_ID))
    )

    def fail_on_email_table(index, keys_df, rows_df):
        merged_df = replaced(index, keys_df, rows_df)
        failing_df = merged_df.withColumn(
            "status", F.raise_error("disk on fire").cast("string")
        )
        return failing_df if keys_df.columns == ["email"] else merged_df

    with monkeypatch.context() as patch, pytest.raises(Exception, match="disk on fire"):
        patch.setattr(index_versions, "replaced", fail_on_email_table)
        versions.apply(updates_df)
    assert_index_matches(versions.at(), {ADA_ID: ADA_EMAIL})
    assert_index_matches(versions.apply(updates_df), {ADA_ID: "moved@example.com"})


def test_lookups_default_to_latest_version(spark, tmp_path, tmp_path_factory):
    checks = [
        {"check_id": n, "ts": NOW, "email": email}
        for n, email in enumerate([ADA_EMAIL, "moved@example.com"])
    ]
    saves = with_sequence_numbers(member("moved@example.com", id=ADA_ID))
    data_dir = write_tables(
        tmp_path_factory.mktemp("moved"),
        members=[member()],
        member_saves=saves,
        email_checks=checks,
    )
    members.upsert_members_indexed(spark, data_dir, str(tmp_path))
    for at_seq, expected_owners in (
        (None, {0: None, 1: ADA_ID}),
        (0, {0: ADA_ID, 1: None}),
    ):
        result_df = members.lookup_by_email_indexed(
            spark, data_dir, str(tmp_path), at_seq=at_seq
        )
        assert (
            dict(collect_tuples(result_df, "check_id", "member_id")) == expected_owners
        )
