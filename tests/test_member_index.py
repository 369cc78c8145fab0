"""Tests for lookups in the bucketed copies of the member table."""

import pytest

from rosterflow.operators.skew import HOT_KEY_ROWS
from rosterflow.plans import members
from rosterflow.sources.catalog import MemberIndex
from rosterflow.sources.output import Output
from rosterflow.sources.tables import Tables
from tests.helpers import assert_same_rows, collect_tuples


def find_scan_to_join_paths(node, ancestors=()):
    """Yield each index scan's description and the names of the operators between it and the join it feeds."""
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from find_scan_to_join_paths(node.initialPlan())
    elif "members_by_" in node.nodeName():
        yield node.verboseStringWithOperatorId(), ancestors
    operators = () if "Join" in node.nodeName() else (*ancestors, node.nodeName())
    for n in range(node.children().size()):
        yield from find_scan_to_join_paths(node.children().apply(n), operators)


@pytest.mark.parametrize("hot_key_rows", [20_000, 3])
@pytest.mark.parametrize("job", ["fetch_members", "lookup_by_email"])
def test_indexed_lookup_does_not_shuffle_or_sort_members(
    large_scale_spark, data_root, job, hot_key_rows
):
    session = large_scale_spark
    data_dir = str(data_root / "sf0.001")
    session.conf.set(HOT_KEY_ROWS, hot_key_rows)
    session.conf.set("spark.sql.legacy.bucketedTableScan.outputOrdering", True)
    result_df = getattr(members, f"{job}_indexed")(session, data_dir)
    (scan, operators), *hot_key_scans = find_scan_to_join_paths(
        result_df._jdf.queryExecution().executedPlan()
    )
    assert "Bucketed: true" in scan and set(operators) <= {"Project", "Filter"}
    assert len(hot_key_scans) == (hot_key_rows == 3) and all(
        "Exchange" not in path for _, path in hot_key_scans
    )
    assert_same_rows(
        collect_tuples(result_df),
        collect_tuples(getattr(members, job)(session, data_dir)),
    )


def test_existing_index_is_reregistered_in_catalog_without_reading_source(
    spark, data_root, tmp_path
):
    tables = Tables(spark, str(data_root / "sf0.001"))
    output = Output(spark, str(tmp_path / "it's here"))
    existing_tables = {table.name for table in spark.catalog.listTables()}
    MemberIndex(output, tables.members, rows_per_bucket=10).by_id()
    (table_name,) = {
        table.name for table in spark.catalog.listTables()
    } - existing_tables
    spark.sql(f"DROP TABLE {table_name}")

    reopened = MemberIndex(output, lambda: pytest.fail("read again"))
    assert reopened.buckets >= 20
    assert_same_rows(collect_tuples(reopened.by_id()), collect_tuples(tables.members()))
