"""Shared pytest fixtures for the Spark session and test data."""

import os
from pathlib import Path

import pytest

from rosterflow.session import build_session
from rosterflow.sources import folders, skipping

pytest.register_assert_rewrite("tests.helpers", "tests.tolerances")

# The suite runs thousands of tiny queries, so code compilation and memory page allocation dominate its runtime.
JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"
SMALL_TABLE_CONFIG = {"spark.buffer.pageSize": "2m"}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": f"{JVM_OPTIONS} -Dderby.stream.error.file={tmp_dir}/derby.log",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "warehouse"),
            "spark.sql.shuffle.partitions": "2",
            # Use a zone far from UTC, with a half-hour offset and daylight saving, to expose time zone dependencies.
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.ui.showConsoleProgress": "false",
            **SMALL_TABLE_CONFIG,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root():
    """Return the directory containing the sample tables for each scale factor."""
    if not (data_dir := os.environ.get("TEST_DATA_DIR")):
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(data_dir)


@pytest.fixture
def large_scale_spark(spark):
    """Return a session that forces large-table code paths: no automatic broadcast joins and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.rosterflow.hotKeyRows", "6")
    return session


@pytest.fixture
def rows_scanned(monkeypatch):
    """Record Spark's ``numOutputRows`` metric for each file scan with pushed-down key filters."""
    row_counts = []

    def materialize_with_metrics(df):
        df.collect()
        scans = df._jdf.queryExecution().executedPlan().collectLeaves()
        row_counts.extend(
            scans.apply(i).metrics().apply("numOutputRows").value()
            for i in range(scans.size())
        )
        return folders.materialize(df)

    monkeypatch.setattr(skipping, "materialize", materialize_with_metrics)
    return row_counts
