"""Approximate aggregations that use fixed-size sketches to avoid shuffling every distinct value."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.analytics.growth import onboarding_delay
from rosterflow.analytics.totals import explode_with_total
from rosterflow.domain import REGISTER
from rosterflow.functions.identity import canonical_id, clean_email, is_valid_email
from rosterflow.functions.instants import utc_date
from rosterflow.operators.cleaning import filter_valid_emails
from rosterflow.operators.frames import with_column_no_pushdown, union_by_name

# 2 ** 14 registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 1_000


def approx_distinct_applicants(dfs_by_channel: Mapping[str, DataFrame]) -> DataFrame:
    """Estimate distinct valid emails per day and channel. Each input DataFrame needs ``ts`` and ``email`` columns.

    Totals merge the underlying HyperLogLog sketches, so returning applicants are not double-counted.
    """
    applications = (
        df.select("ts", "email", F.lit(name).alias("channel"))
        for name, df in dfs_by_channel.items()
    )
    sketches = (
        filter_valid_emails(union_by_name(*applications))
        .groupBy(utc_date("ts").alias("utc_day"), "channel")
        .agg(F.hll_sketch_agg("email", _REGISTER_BITS).alias("sketch"))
    )
    return (
        sketches.withColumn(
            "utc_day", explode_with_total(F.col("utc_day").cast("string"))
        )
        .withColumn("channel", explode_with_total(F.col("channel")))
        .groupBy("utc_day", "channel")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("applicants"))
    )


def approx_onboarding_delays(
    members: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the onboarding delay in seconds, per registration month and overall."""
    month = F.substring_index(utc_date("registered_at").cast("string"), "-", 2)
    delays = members.select(
        explode_with_total(month).alias("cohort"), onboarding_delay().alias("delay")
    ).dropna()
    fractions = [percent / 100 for percent in percentiles]
    cohorts = delays.groupBy("cohort").agg(
        F.count("*").alias("member_count"),
        F.percentile_approx("delay", fractions, _RANK_ACCURACY).alias("delays"),
    )
    by_percentile = F.explode(
        F.map_from_arrays(F.lit(list(percentiles)), "delays")
    ).alias("percentile", "delay")
    return cohorts.select("*", by_percentile).select(
        "cohort",
        "percentile",
        "member_count",
        (F.col("delay") / 1e6).alias("delay_seconds"),
    )


def approx_hot_keys(requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find member ids and emails that account for at least ``min_share`` of ingested requests with that key type.

    Counts come from a frequent-items sketch whose error is below ``error_bound``. Lowering the threshold by that
    bound prevents false negatives.
    """
    error_bound = min_share / 4
    is_registration = F.col("kind") == REGISTER
    key = F.when(~is_registration, canonical_id("member_id")).when(
        is_valid_email("email"), F.col("email")
    )
    keyed_requests = with_column_no_pushdown(
        requests.withColumn("email", clean_email("email")), "key", key
    ).where(F.isnotnull("key"))
    top_k = math.ceil(1 / (min_share - 2 * error_bound))
    max_items_tracked = math.ceil(3 / error_bound)
    top_by_kind = keyed_requests.groupBy(
        F.when(is_registration, "email").otherwise("member_id").alias("key_kind")
    ).agg(
        F.call_function(
            "approx_top_k", "key", F.lit(top_k), F.lit(max_items_tracked)
        ).alias("top"),
        F.count("*").alias("total_requests"),
    )
    candidates = top_by_kind.select(
        "key_kind", F.inline("top").alias("key_value", "requests"), "total_requests"
    )
    return candidates.where(
        F.col("requests") >= F.col("total_requests") * (min_share - error_bound)
    )
