"""Range-partition records into shards of nearly equal byte size using sampled splitters, entirely in Spark SQL.

By default records are ordered by text hash, which gives each shard a pseudo-random sample and co-locates duplicates.
Keys are sampled with probability proportional to size, and the sample's quantiles split the key space into many more
ranges than there are shards. Exact range sizes are then computed, and oversized ranges are resampled and split again,
by id if a single text dominates them. Each shard consists of consecutive ranges. Only the sample and one row per range
are collected to the driver, and no task sorts more than a few ranges, even when the shard count is low.
"""

from collections.abc import Sequence
from itertools import accumulate, groupby, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from rosterflow.llm.columns import (
    count_at_most,
    large_array_literal,
    pack_row,
    unpack_row,
    utf8,
)
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.operators.skew import get_hot_key_split_count, with_salted_hash
from rosterflow.sources.folders import materialize

RECORD_OVERHEAD_BYTES = 16
_SAMPLES_PER_RANGE = 12
_MAX_RANGE_SIZE_FACTOR = 3
_MIN_LONG = -(2**63)

Splitter = tuple[int, int]


def assign_shards(
    docs: DataFrame,
    num_shards: int,
    carry: Sequence[str] | None = None,
    order: tuple[Column, Column] | None = None,
    ranges_per_shard: int = 64,
) -> DataFrame:
    """Return each row's ``carry`` columns, ``size`` in bytes, ``shard`` and ``slot`` (gapless 0-based index in the shard).

    ``order`` overrides the default ordering with two integer columns: a sort key and a tiebreaker. A shard deviates
    from the mean size by less than three of its ``ranges_per_shard`` ranges or the largest record, whichever is larger.

    Null text counts as zero bytes, and long texts are never split. Duplicate rows and rows with a null id are treated
    as ordinary records. With fewer records than shards, some shards stay empty. Empty input returns no rows. An added
    column overwrites any ``carry`` column of the same name.
    """
    size = F.length(utf8()).cast("bigint") + RECORD_OVERHEAD_BYTES
    sort_key, tiebreaker = order or (F.xxhash64("text"), F.col("doc_id"))
    records = docs.select(
        pack_row(docs, carry),
        size.alias("size"),
        sort_key.alias("major"),
        tiebreaker.alias("minor"),
    )
    if order is None:
        records = with_salted_hash(records, "minor", "minor")
    keyed_records = records.select(
        "row", "size", F.array("major", "minor").cast("array<bigint>").alias("key")
    )
    target_range_count = max(
        num_shards * ranges_per_shard, get_hot_key_split_count(docs.sparkSession)
    )
    # Aggregate duplicate rows first so that the sample cannot miss a hot key.
    key_stats = materialize(
        keyed_records.groupBy("key").agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
    )
    splitters, range_stats = _compute_ranges(key_stats, target_range_count)

    row_counts = {stats.range: stats.rows for stats in range_stats}
    range_starts = large_array_literal(
        [0, *accumulate(row_counts.get(n, 0) for n in range(len(splitters)))], "bigint"
    )
    rank_in_range = F.row_number().over(Window.partitionBy("range").orderBy("key")) - 1
    ranked_records = _with_range(keyed_records, splitters).withColumn(
        "rank", range_starts[F.col("range")] + rank_in_range
    )

    shard_starts = _compute_shard_starts(range_stats, num_shards)
    sharded_records = ranked_records.withColumn(
        "shard", count_at_most(shard_starts, "bigint", F.col("rank")) - 1
    )
    slot = F.col("rank") - large_array_literal(shard_starts, "bigint")[F.col("shard")]
    return unpack_row(sharded_records.withColumn("slot", slot), "size", "shard", "slot")


def get_parquet_row_order(docs: DataFrame) -> tuple[Column, Column] | None:
    """Return (file number, row index) columns giving Spark's Parquet write order, or None for other sources."""
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata.row_index)
    except AnalysisException:
        return None
    file_number = F.regexp_extract(metadata.file_name, r"^part-(\d+)", 1).try_cast(
        "bigint"
    )
    return F.coalesce(file_number, F.xxhash64(metadata.file_name)), metadata.row_index


def write_shards(sharded_docs: DataFrame, output_path: str) -> None:
    """Write the output of ``assign_shards`` as Parquet, partitioned by ``shard`` with each file sorted by ``slot``."""
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.write.partitionBy("shard").parquet(output_path)


def _with_range(df: DataFrame, splitters: list[Splitter]) -> DataFrame:
    return with_column_no_pushdown(
        df, "range", count_at_most(splitters, "array<bigint>", F.col("key"))
    )


def _collect_range_stats(key_stats: DataFrame, splitters: list[Splitter]) -> list[Row]:
    aggregates = (
        "sum(rows) AS rows",
        "sum(size) AS bytes",
        "min(key) AS low",
        "max(key) AS high",
    )
    return sorted(
        _with_range(key_stats, splitters)
        .groupBy("range")
        .agg(*map(F.expr, aggregates))
        .collect()
    )


def _compute_ranges(
    key_stats: DataFrame, target_range_count: int
) -> tuple[list[Splitter], list[Row]]:
    """Split until no multi-key range is oversized. Return the splitters and statistics for the non-empty ranges."""
    splitters: list[Splitter] = []
    range_stats = _collect_range_stats(key_stats, splitters)
    target_bytes = sum(stats.bytes for stats in range_stats) / target_range_count
    while oversized_ranges := [
        r
        for r in range_stats
        if r.bytes > _MAX_RANGE_SIZE_FACTOR * target_bytes and r.low != r.high
    ]:
        # Also split at the maximum key, so every pass splits each oversized range regardless of the sample.
        new_splitters = {
            *_sample_splitters(key_stats, splitters, oversized_ranges, target_bytes),
            *(tuple(r.high) for r in oversized_ranges),
        }
        splitters = sorted(new_splitters.union(splitters))
        range_stats = _collect_range_stats(key_stats, splitters)
    return splitters, range_stats


def _sample_splitters(
    key_stats: DataFrame,
    splitters: list[Splitter],
    oversized_ranges: list[Row],
    target_bytes: float,
) -> list[Splitter]:
    """Return quantiles of a size-weighted sample of the oversized ranges, splitting between distinct texts if possible."""
    bytes_per_sample = target_bytes / _SAMPLES_PER_RANGE
    uniform_draw = F.pmod(F.xxhash64("key", F.lit(len(splitters))), 2**52) / 2**52
    range_ids = large_array_literal([stats.range for stats in oversized_ranges], "int")
    candidate_keys = _with_range(key_stats, splitters).where(
        F.array_contains(range_ids, F.col("range"))
    )
    sampled_keys = candidate_keys.where(uniform_draw * bytes_per_sample < F.col("size"))
    weighted_sample = sampled_keys.select(
        "range", "key", F.greatest("size", F.lit(bytes_per_sample)).alias("stands_for")
    )
    new_splitters = []
    for _, range_samples in groupby(
        sorted(weighted_sample.collect()), lambda row: row.range
    ):
        accumulated_bytes = same_text_bytes = 0.0
        for previous, current in pairwise(range_samples):
            accumulated_bytes += previous.stands_for
            same_text_bytes = (
                same_text_bytes + previous.stands_for
                if previous.key[0] == current.key[0]
                else 0.0
            )
            if accumulated_bytes + current.stands_for / 2 >= target_bytes:
                new_splitters.append(
                    (
                        current.key[0],
                        (
                            current.key[1]
                            if same_text_bytes >= target_bytes
                            else _MIN_LONG
                        ),
                    )
                )
                accumulated_bytes = 0.0
    return new_splitters


def _compute_shard_starts(range_stats: list[Row], num_shards: int) -> list[int]:
    """Return the rank of each shard's first record, using the range boundary nearest to its target byte offset.

    All records in a single-key range have the same size, so a shard can start anywhere within such a range.
    """
    shard_bytes = sum(stats.bytes for stats in range_stats) / num_shards
    starts, row_offset, byte_offset = [0], 0, 0
    for stats in range_stats:
        while (
            len(starts) < num_shards
            and (fraction := (len(starts) * shard_bytes - byte_offset) / stats.bytes)
            <= 1
        ):
            is_single_key = stats.low == stats.high
            starts.append(
                row_offset
                + (
                    round(fraction * stats.rows)
                    if is_single_key
                    else round(fraction) * stats.rows
                )
            )
        row_offset = row_offset + stats.rows
        byte_offset = byte_offset + stats.bytes
    return starts
