"""Skew-aware joins and row expansion that keep partitions balanced when one key dominates a table.

Hot keys occur in real traffic: a stuck kiosk, a placeholder address, a large email provider. Adaptive query
execution (AQE) does not split them when the other side of the join is an aggregate, which it usually is here.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.sources.folders import materialize

# Spark config key for the row count above which a key is considered hot.
HOT_KEY_ROWS = "spark.rosterflow.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 20_000
_SAMPLED_ROWS_PER_HOT_KEY = 100
_SPLITS_PER_PARTITION = 4
_COPIES_PER_BLOCK = 10_000


def hot_key_rows(spark: SparkSession) -> int:
    """Return the row count above which a key is split."""
    return int(spark.conf.get(HOT_KEY_ROWS, str(_DEFAULT_HOT_KEY_ROWS)))


def get_hot_key_split_count(spark: SparkSession) -> int:
    """Return the number of splits per hot key, sized to give each shuffle partition a few."""
    return _SPLITS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_parallelism(df: DataFrame, *partition_columns: str) -> DataFrame:
    """Repartition across all shuffle partitions before a step that is expensive relative to its input size."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        *partition_columns,
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's size is within ``spark.sql.autoBroadcastJoinThreshold``, by the planner's own measure."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: Literal["left", "inner"] = "left",
    counted_in: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be hot or null, to a lookup table with one or a few rows per key.

    Broadcast the lookup table if it is small enough, or prefilter it before the shuffle if ``df`` is small enough.
    Otherwise, count the keys eagerly and salt the hot ones, including null, using ``spread_by``: columns
    that vary within a key. Only the lookup rows for hot keys are replicated.

    When chaining lookups, pass the initial DataFrame as ``counted_in`` so counting does not recompute earlier joins.
    """
    join_keys = list(on)
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), join_keys, how)
    if fits_broadcast(df):
        return df.join(
            lookup_df.join(F.broadcast(df.select(*join_keys)), join_keys, "left_semi"),
            join_keys,
            how,
        )
    num_salts = get_hot_key_split_count(df.sparkSession)
    key_hash = F.xxhash64(
        *(F.col(key).cast(df.schema[key].dataType) for key in join_keys)
    )
    if not (
        hot_hashes := find_hot_key_hashes(
            df if counted_in is None else counted_in, key_hash
        )
    ):
        return df.join(lookup_df, join_keys, how)
    is_hot = key_hash.isin(hot_hashes)
    salted_df = df.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.hash(*spread_by), num_salts)).otherwise(0)
    )
    replicated_df = lookup_df.withColumn(
        "_salt",
        F.explode(F.sequence(F.lit(0), F.when(is_hot, num_salts - 1).otherwise(0))),
    )
    return salted_df.join(replicated_df, [*join_keys, "_salt"], how).drop("_salt")


def bucketed_skew_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left-join ``df`` to a lookup table that is unique on and bucketed by ``key``. Only ``df`` is shuffled.

    A bucketed join cannot be salted, so hot and null keys use a broadcast join and are not shuffled. The few lookup
    rows for those keys are read with bucket pruning.
    """
    if not (hot_keys := find_hot_key_hashes(df, F.col(key))):
        return df.join(lookup_df, key, "left")
    is_non_null_hot = F.col(key).isin(
        [value for value in hot_keys if value is not None]
    )
    is_hot = F.isnull(key) | is_non_null_hot
    hot_joined_df = df.where(is_hot).join(
        F.broadcast(lookup_df.where(is_non_null_hot)), key, "left"
    )
    return df.where(~is_hot).join(lookup_df, key, "left").unionByName(hot_joined_df)


def find_hot_key_hashes(df: DataFrame, key_hash: Column) -> list[int]:
    """Return hot key hashes estimated from a sample, limited to the ``get_hot_key_split_count`` most frequent."""
    threshold = hot_key_rows(df.sparkSession)
    max_keys = get_hot_key_split_count(df.sparkSession)
    sample_fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = (
        df.select(key_hash.alias("key"))
        .sample(sample_fraction, seed=0)
        .groupBy("key")
        .count()
    )
    hot_keys = (
        counts.where(F.col("count") > threshold * sample_fraction)
        .orderBy(F.desc("count"))
        .limit(max_keys)
    )
    return [row.key for row in hot_keys.collect()]


def with_salted_hash(df: DataFrame, key: str, output_column: str) -> DataFrame:
    """Add a hash of a key that is expected to be unique, salted per row for any key that turns out to be hot.

    Such rows may be exact duplicates, so the salt is a generated row id, materialized to keep the hashes stable.
    """
    key_hash = F.xxhash64(key)
    if not (hot_hashes := find_hot_key_hashes(df, key_hash)):
        return df.withColumn(output_column, key_hash)
    salted_hash = F.when(
        key_hash.isin(hot_hashes), F.xxhash64(key, F.monotonically_increasing_id())
    ).otherwise(key_hash)
    return materialize(df.withColumn(output_column, salted_hash))


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Repeat each row by the count in column ``times``. Large counts are first split into blocks and repartitioned."""
    blocks = df.withColumn(
        "_left", F.explode(F.sequence(times, F.lit(1), F.lit(-_COPIES_PER_BLOCK)))
    )
    copy_indices = F.sequence(F.lit(1), F.least("_left", F.lit(_COPIES_PER_BLOCK)))
    return (
        repartition_for_parallelism(blocks, *blocks.columns)
        .withColumn("_copy", F.explode(copy_indices))
        .drop(times, "_left", "_copy")
    )
