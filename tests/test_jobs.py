"""Compare each job with its plain-Python and SQL reference implementations on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import duckdb
import pytest

from rosterflow.cli import discover_jobs
from rosterflow.operators.skew import HOT_KEY_ROWS
from rosterflow.plans import (
    chats_sql,
    fields_sql,
    identities_sql,
    incremental_sql,
    members_sql,
    reports_sql,
    signups_sql,
)
from rosterflow.sources.batches import ROWS_PER_PART
from tests import tolerances
from tests.awkward import SCHEMAS, EdgeCaseGenerator, write_tables
from tests.helpers import assert_same_rows, arrow_to_tuples
from tests.plain import (
    chats,
    fields,
    identities,
    incremental,
    members,
    reports,
    signups,
)
from tests.plain.data import InputTables

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {
    name: getattr(module, name)
    for module in (chats, fields, identities, incremental, members, reports, signups)
    for name in JOBS
    if hasattr(module, name)
}
SQL_QUERIES = {
    name: getattr(module, name.upper())
    for module in (
        chats_sql,
        fields_sql,
        identities_sql,
        incremental_sql,
        members_sql,
        reports_sql,
        signups_sql,
    )
    for name in JOBS
    if hasattr(module, name.upper())
}
TOLERANCE_CHECKS = {
    name: getattr(tolerances, name) for name in JOBS if hasattr(tolerances, name)
}
TESTED_ELSEWHERE = {
    "apply_request_batches",
    "follow",
    "extract_intents_with_model",
    "link_people_across_channels",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def tables(request, spark, data_root, tmp_path_factory):
    """Yield a dataset with the selected jobs running on it concurrently, since a single job leaves cores idle."""
    session = spark.newSession()
    session.conf.set("spark.sql.crossJoin.enabled", "false")
    if request.param == "sample":
        data_dir = str(data_root / "sf0.01")
    elif request.param == "empty":
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
    else:
        data_dir = write_tables(
            tmp_path_factory.mktemp("awkward"), **EdgeCaseGenerator(1).tables()
        )
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(HOT_KEY_ROWS, "6")
        session.conf.set(ROWS_PER_PART, "20")

    def run_job(job):
        override_batches = (
            request.param == "awkward"
            and "batches" in inspect.signature(job).parameters
        )
        return (
            job(session, data_dir, batches=4)
            if override_batches
            else job(session, data_dir)
        ).toArrow()

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if hasattr(item, "callspec")
    ]
    job_names = dict.fromkeys(
        params["job"]
        for params in selected_params
        if params.get("tables") == request.param
    )
    pool = ThreadPoolExecutor(max_workers=6)
    futures = {name: pool.submit(run_job, JOBS[name]) for name in job_names}
    yield SimpleNamespace(
        folder=data_dir,
        data=InputTables(data_dir),
        result=lambda name: futures[name].result(),
    )
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS)
def test_job_matches_python_reference(tables, job):
    assert_same_rows(
        arrow_to_tuples(tables.result(job)), REFERENCE_IMPLEMENTATIONS[job](tables.data)
    )


@pytest.mark.parametrize("job", SQL_QUERIES)
def test_job_matches_sql_reference(tables, job):
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{tables.folder}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_QUERIES[job])
        assert tables.result(job).column_names == expected.columns
        assert_same_rows(arrow_to_tuples(tables.result(job)), expected.fetchall())


@pytest.mark.parametrize("job", TOLERANCE_CHECKS)
def test_job_is_within_tolerances(tables, job):
    TOLERANCE_CHECKS[job](tables.data, arrow_to_tuples(tables.result(job)))


def test_all_jobs_are_covered():
    assert set(JOBS) == {
        *REFERENCE_IMPLEMENTATIONS,
        *TOLERANCE_CHECKS,
        *TESTED_ELSEWHERE,
    }
