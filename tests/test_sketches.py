"""Tests that sketches stay within their error bounds on inputs exceeding their capacity. Email addresses are synthetic."""

from pyspark.sql import functions as F

from rosterflow.analytics import email_filter, sketches
from tests.helpers import collect_tuples

NUM_ROWS = 400_000


def email_column(id_col):
    return F.format_string("p%d@example.com", id_col).alias("email")


def test_approx_distinct_deduplicates_applicants_across_days_and_channels(spark):
    df = spark.range(NUM_ROWS).select(
        email_column(F.col("id") % 100_001), F.timestamp_seconds("id").alias("ts")
    )
    estimates = {
        row[:2]: row[2]
        for row in collect_tuples(
            sketches.approx_distinct_applicants({"api": df, "chat": df})
        )
    }
    assert abs(estimates["ALL", "ALL"] / 100_001 - 1) < 0.03
    assert abs(estimates["1970-01-02", "api"] / 86_400 - 1) < 0.03


def test_approx_percentiles_of_uniformly_distributed_delays(spark):
    permuted_delay = F.col("id") * 7919 % NUM_ROWS
    timestamps = {
        "registered_at": F.timestamp_seconds(F.lit(0)),
        "onboarded_at": F.timestamp_seconds(permuted_delay),
    }
    members = spark.range(NUM_ROWS, numPartitions=40).withColumns(
        {"status": F.lit("ONBOARDED"), **timestamps}
    )
    for _, percentile, count, delay in collect_tuples(
        sketches.approx_onboarding_delays(members)
    ):
        assert count == NUM_ROWS and abs(delay / NUM_ROWS - percentile / 100) < 0.005


def test_approx_hot_keys_reports_only_keys_above_threshold(spark):
    id_col = F.col("id")
    key = F.when(id_col % 200 == 0, -1).when(id_col % 402 == 1, -2).otherwise(id_col)
    requests = (
        spark.range(NUM_ROWS)
        .select(email_column(key))
        .withColumns({"kind": F.lit("register"), "member_id": F.lit("")})
    )
    ((kind, email, estimate, total),) = collect_tuples(
        sketches.approx_hot_keys(requests)
    )
    assert (kind, email, total) == ("email", "p-1@example.com", NUM_ROWS)
    assert abs(estimate - NUM_ROWS / 200) <= NUM_ROWS / 800


def test_email_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    checks = spark.range(NUM_ROWS).select(
        F.col("id").alias("check_id"), email_column("id")
    )
    is_member = F.col("check_id") < NUM_ROWS // 2
    probed_df = email_filter.probe_email_bloom_filter(
        checks, email_filter.build_email_bloom_filter(checks.where(is_member))
    )
    positive_rates = dict(
        collect_tuples(
            probed_df.groupBy(is_member).agg(F.avg(F.col("maybe_taken").cast("int")))
        )
    )
    assert positive_rates[True] == 1 and positive_rates[False] < 0.003
