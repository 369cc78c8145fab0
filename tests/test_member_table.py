"""Tests for reading, decoding and writing the member table."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from rosterflow.operators import codec, saves
from rosterflow.operators.frames import filter_accepted
from rosterflow.plans import members as jobs
from rosterflow.plans.defaults import SNAPSHOT_DAY
from rosterflow.plans.incremental import update_member_table
from rosterflow.sources.footers import find_distinct_schemas
from rosterflow.sources.members import (
    MemberDatabase,
    MemberFiles,
    SchemaMismatch,
    scan_members,
)
from rosterflow.sources.tables import SAVES, Tables
from tests.builders import ADA_EMAIL, ADA_ID, NOW, make_df, member
from tests.helpers import assert_same_rows, collect_tuples
from tests.plain.data import MEMBER_COLUMNS

TODAY = NOW.date()


@pytest.fixture
def sample(spark, data_root):
    return Tables(spark, str(data_root / "sf0.001"))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_member_files_round_trip(spark, sample, tmp_path, file_format):
    files = MemberFiles(str(tmp_path / "members"), file_format)
    files.save(sample.members())
    assert_same_rows(
        collect_tuples(scan_members(spark, files)), collect_tuples(sample.members())
    )


@pytest.mark.parametrize("connections", [1, 5])
def test_member_database_round_trip(spark, sample, connections):
    # Use Spark's embedded Derby, which runs in memory in this JVM and opens no port.
    url = f"jdbc:derby:memory:members{connections};create=true"
    connection = spark._jvm.java.sql.DriverManager.getConnection(url)
    connection.createStatement().execute(
        "CREATE TABLE member (id VARCHAR(36) PRIMARY KEY, email VARCHAR(400), full_name VARCHAR(400), "
        "status VARCHAR(20), goals CLOB, date_of_birth DATE, registered_at TIMESTAMP, onboarded_at TIMESTAMP)"
    )
    connection.close()
    database = MemberDatabase(url, connections=connections)
    database.save(sample.members())
    scanned_df = scan_members(spark, database)
    assert scanned_df.select(F.spark_partition_id()).distinct().count() == connections
    assert_same_rows(collect_tuples(scanned_df), collect_tuples(sample.members()))
    assert_same_rows(
        collect_tuples(jobs.scan_members(spark, jdbc_url=url)),
        collect_tuples(scanned_df),
    )


def test_scan_ignores_extra_columns_and_column_order(spark, sample, tmp_path):
    sample.members().select(
        F.lit(1).alias("extra"), *reversed(MEMBER_COLUMNS)
    ).write.parquet(str(tmp_path / "members"))
    assert scan_members(spark, MemberFiles(str(tmp_path / "members"))).columns == list(
        MEMBER_COLUMNS
    )


def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, sample, tmp_path):
    invalid_df = (
        sample.members()
        .drop("goals")
        .withColumn("onboarded_at", F.col("onboarded_at").cast("timestamp_ntz"))
    )
    invalid_df.write.parquet(str(tmp_path / "members"))
    with pytest.raises(
        SchemaMismatch, match="goals is missing.*onboarded_at is timestamp_ntz"
    ):
        scan_members(spark, MemberFiles(str(tmp_path / "members")))


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
@pytest.mark.parametrize(
    ("column", "new_type"),
    [
        ("email", None),
        ("date_of_birth", None),
        ("onboarded_at", None),
        ("goals", "binary"),
        ("registered_at", "string"),
    ],
)
def test_detects_schema_mismatch_in_one_of_many_files(
    spark, sample, tmp_path, file_format, column, new_type
):
    members = sample.members()
    files = MemberFiles(str(tmp_path / "members.parquet"), file_format)
    members.withColumn("extra", F.lit(1)).write.save(
        f"{files.path}/load=1", file_format
    )
    members.withColumn(column, F.when(F.lit(False), F.col(column))).write.save(
        f"{files.path}/load=3", file_format
    )
    assert scan_members(spark, files).count() == 2 * members.count()

    mismatched_df = (
        members.withColumn(column, F.col(column).cast(new_type))
        if new_type
        else members.drop(column)
    )
    mismatched_df.write.save(f"{files.path}/load=2", file_format)
    with pytest.raises(
        SchemaMismatch, match=f"column {column} is {new_type or 'missing'}"
    ):
        scan_members(spark, files)
    if file_format == "parquet":
        with pytest.raises(SchemaMismatch, match=column):
            update_member_table(spark, str(tmp_path), str(tmp_path / "output"))
        assert not (tmp_path / "output").exists()


@pytest.mark.parametrize("file_format", ["parquet", "orc"])
def test_type_conflict_in_extra_column_does_not_mask_schema_mismatch(
    spark, tmp_path, file_format
):
    folder = tmp_path / "all members 100%"
    members = make_df(spark, "members", [member()]).coalesce(1)
    files = MemberFiles(str(folder), file_format)
    for extra in (1, "one", 1.5, True):
        members.withColumn("extra", F.lit(extra)).write.save(
            files.path, file_format, mode="append"
        )
    assert len(collect_tuples(scan_members(spark, files))) == 4
    input_files = spark.read.load(files.path, file_format).inputFiles()
    assert (
        len(
            list(find_distinct_schemas(spark, input_files, file_format, MEMBER_COLUMNS))
        )
        == 1
    )

    members.withColumn("email", F.col("email").cast("binary")).write.save(
        str(tmp_path / "odd"), file_format
    )
    (folder / "part-last[1]").write_bytes(
        next((tmp_path / "odd").glob("part-*")).read_bytes()
    )
    with pytest.raises(
        SchemaMismatch, match="column email is binary instead of string in .*part-last"
    ):
        scan_members(spark, files)


def test_scan_reads_partition_columns(spark, tmp_path):
    members = make_df(
        spark, "members", [member(), member("bo@example.com", goals="EAT_WELL")]
    )
    members.write.parquet(str(tmp_path / "members"), partitionBy="status")
    assert_same_rows(
        collect_tuples(scan_members(spark, MemberFiles(str(tmp_path / "members")))),
        collect_tuples(members),
    )


def test_validates_schema_on_hadoop_only_filesystem(spark, tmp_path):
    members = make_df(spark, "members", [member()]).coalesce(1)
    members.write.parquet(str(tmp_path / "members" / "load=1"))
    members.drop("goals").write.parquet(str(tmp_path / "members" / "load=2"))
    session = spark.newSession()
    session.conf.set("fs.viewfs.mounttable.roster.link./tables", tmp_path.as_uri())
    with pytest.raises(SchemaMismatch, match="goals is missing in viewfs:.*load=2"):
        scan_members(session, MemberFiles("viewfs://roster/tables/members"))


def test_stored_goals_are_parsed_leniently_but_must_not_be_empty(spark):
    birth_date = date(1990, 1, 1)
    rows = [
        member(goals=goals, date_of_birth=birth_date)
        for goals in (" EAT_WELL, ,SLEEP_BETTER,", " ", ",")
    ]
    assert collect_tuples(
        codec.decode_members(make_df(spark, "members", rows), TODAY),
        "goals",
        "date_of_birth",
        "code",
    ) == [
        (("SLEEP_BETTER", "EAT_WELL"), birth_date, "OK"),
        (None, None, "OK"),
        (None, None, "GOALS_EMPTY"),
    ]


def test_encode_decode_round_trip(sample):
    decoded_df = filter_accepted(codec.decode_members(sample.members(), TODAY))
    round_trip_df = filter_accepted(
        codec.decode_members(codec.encode_members(decoded_df), TODAY)
    )
    assert_same_rows(collect_tuples(round_trip_df), collect_tuples(decoded_df))


def test_response_json_keeps_nulls_and_formats_timestamps_in_utc(spark):
    views = codec.build_member_views(make_df(spark, "members", [member()]), TODAY)
    assert json.loads(views.select(codec.member_response_json()).first().document) == {
        "id": ADA_ID,
        "email": ADA_EMAIL,
        "fullName": "Existing Member",
        "status": "REGISTERED",
        "goals": [],
        "dateOfBirth": None,
        "registeredAt": "2026-01-05T08:30:00.000000Z",
        "onboardedAt": None,
    }


def test_builds_member_summaries(spark):
    views = codec.build_member_views(
        make_df(spark, "members", [member(full_name="Ada Lind", goals="SLEEP_BETTER")]),
        TODAY,
    )
    welcome_message = (
        f"Welcome, Ada Lind! Member {ADA_ID} is now ONBOARDED. Goals: SLEEP_BETTER."
    )
    assert collect_tuples(codec.build_member_summaries(views)) == [
        (ADA_ID, "Ada", "sleep better", welcome_message)
    ]


def test_exported_event_log_round_trips_except_for_flagged_events(
    spark, data_root, tmp_path
):
    source_dir = str(data_root / "sf0.01")
    export_dir = str(tmp_path)
    flagged = collect_tuples(
        jobs.export_event_log(spark, source_dir, export_dir).where("code != 'OK'"),
        "member_id",
        "logged_at",
    )
    parsed_events = collect_tuples(
        jobs.parse_event_log(spark, export_dir).drop("line_id", "code")
    )
    skipped_events = [
        ("MemberOnboarded", member_id, None, None, logged_at)
        for member_id, logged_at in flagged
    ]
    assert skipped_events
    assert_same_rows(
        parsed_events + skipped_events,
        collect_tuples(jobs.member_events(spark, source_dir)),
    )

    valid_df = codec.encode_members(
        filter_accepted(
            codec.decode_members(Tables(spark, source_dir).members(), SNAPSHOT_DAY)
        )
    )
    valid_df.where("(status = 'ONBOARDED') = (onboarded_at IS NOT NULL)").write.parquet(
        f"{export_dir}/members.parquet"
    )
    expected_issues = [(member_id, "ONBOARDING_NOT_LOGGED") for member_id, _ in flagged]
    assert_same_rows(
        collect_tuples(
            jobs.reconcile_event_log(spark, export_dir).where(
                "issue != 'UNKNOWN_MEMBER'"
            )
        ),
        expected_issues,
    )


def test_point_in_time_snapshot_matches_upserts_up_to_same_seq(sample):
    saves_df = codec.encode_members(sample.read(SAVES))
    seq = saves_df.agg(F.percentile_approx("seq", 0.5)).first()[0]
    snapshot_df = saves.members_as_of(
        saves.build_member_history(sample.members(), saves_df), seq
    )
    merged_df = saves.upsert_members(
        sample.members(), saves_df.where(F.col("seq") <= seq)
    )
    assert_same_rows(
        collect_tuples(snapshot_df), collect_tuples(merged_df, *MEMBER_COLUMNS)
    )
