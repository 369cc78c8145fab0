"""Compute running aggregates per key without sorting a hot key in a single task.

A standard window sends all rows of a key to one task. This module range-partitions hot keys into slices at
quantiles of the order column. Each slice is aggregated independently, seeded with an extra row that holds
the aggregate of the preceding slices. All other keys use a standard window.
"""

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import (
    repartition_for_parallelism,
    get_hot_key_split_count,
    hot_key_rows,
    skew_join,
)
from rosterflow.sources.folders import materialize

_SAMPLES_PER_BOUNDARY = 16


@dataclass(frozen=True)
class RunningAggregate:
    """An input expression and a window aggregate that ignores nulls and can merge its own partial results."""

    value: Column
    aggregate: Callable[[str, WindowSpec], Column]
    includes_own_row: bool = True
    backwards: bool = False

    def over(
        self, name: str, partition_columns: list[str], order: str, frame_end: int
    ) -> Column:
        """Aggregate the named column from the start of its partition to the row at offset ``frame_end``."""
        sort_order = (
            F.desc_nulls_first(order) if self.backwards else F.asc_nulls_first(order)
        )
        window = (
            Window.partitionBy(*partition_columns)
            .orderBy(sort_order)
            .rowsBetween(Window.unboundedPreceding, frame_end)
        )
        return self.aggregate(name, window)


def latest(value: Column) -> RunningAggregate:
    """Forward-fill with the last non-null value up to and including the current row."""
    return RunningAggregate(
        value, lambda name, window: F.last(name, ignorenulls=True).over(window)
    )


def running_max(value: Column) -> RunningAggregate:
    """Compute the running maximum. For a boolean column, this is whether any row so far was true."""
    return RunningAggregate(value, lambda name, window: F.max(name).over(window))


def total(value: Column) -> RunningAggregate:
    """Compute the running sum. For a boolean column, this counts the true rows."""
    return RunningAggregate(
        value.cast("bigint"), lambda name, window: F.sum(name).over(window)
    )


def running_bit_or(value: Column) -> RunningAggregate:
    """Compute the running bitwise OR."""
    return RunningAggregate(value, lambda name, window: F.bit_or(name).over(window))


def running_concat(values: Column) -> RunningAggregate:
    """Concatenate arrays in order, up to and including the current row."""
    return RunningAggregate(
        values, lambda name, window: F.flatten(F.collect_list(name).over(window))
    )


def previous_non_null(value: Column) -> RunningAggregate:
    """Find the nearest non-null value before the current row."""
    return replace(latest(value), includes_own_row=False)


def next_non_null(value: Column) -> RunningAggregate:
    """Find the nearest non-null value after the current row."""
    return replace(previous_non_null(value), backwards=True)


def min_following(value: Column) -> RunningAggregate:
    """Compute the minimum over all rows after the current row."""
    return RunningAggregate(
        value,
        lambda name, window: F.min(name).over(window),
        includes_own_row=False,
        backwards=True,
    )


def with_running_aggregates(
    df: DataFrame,
    key: str,
    order: str,
    aggregates: Mapping[str, RunningAggregate],
    hot: bool | None = None,
) -> DataFrame:
    """Set one column per aggregate, partitioned by ``key`` and sorted by ``order``, a number unique within each key.

    ``hot`` says whether any key may be hot. If it is None, the key and order columns are scanned eagerly to find out.
    """
    input_df = df.withColumns({name: agg.value for name, agg in aggregates.items()})
    if not (has_hot_key(df, key, order) if hot is None else hot):
        return _apply_window_aggregates(input_df, [key], order, aggregates)
    sliced_df = _slice_hot_keys(
        materialize(input_df), key, order, hot_key_rows(df.sparkSession)
    )
    seeded_df = repartition_for_parallelism(
        union_by_name(
            sliced_df, _aggregate_preceding_slices(sliced_df, key, order, aggregates)
        ),
        key,
        "_slice",
    )
    return (
        _apply_window_aggregates(seeded_df, [key, "_slice"], order, aggregates)
        .where(F.isnotnull(order))
        .drop("_slice")
    )


def has_hot_key(df: DataFrame, key: str, order: str) -> bool:
    """Return whether any key has enough rows for ``with_running_aggregates`` to slice it."""
    threshold = hot_key_rows(df.sparkSession)
    # The range of order values bounds each key's row count, and can be computed without shuffling by key.
    min_order, max_order = df.agg(F.min(order), F.max(order)).first()
    return (
        min_order is not None
        and max_order - min_order >= threshold
        and not _find_hot_keys(df, key, threshold).isEmpty()
    )


def _find_hot_keys(df: DataFrame, key: str, threshold: int) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.count("*").alias("_rows"))
        .where(F.col("_rows") > threshold)
    )


def _apply_window_aggregates(
    df: DataFrame,
    partition_columns: list[str],
    order: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    return df.withColumns(
        {
            name: agg.over(
                name, partition_columns, order, 0 if agg.includes_own_row else -1
            )
            for name, agg in aggregates.items()
        }
    )


def _slice_hot_keys(df: DataFrame, key: str, order: str, threshold: int) -> DataFrame:
    """Add a ``_slice`` index that increases with ``order`` for hot keys and is null for all other keys.

    Boundaries come from a small sample of order values. They affect only load balancing, never the result.
    """
    hot_keys = materialize(_find_hot_keys(df, key, threshold))
    num_slices = get_hot_key_split_count(df.sparkSession)
    flagged_df = skew_join(df, hot_keys, [key], spread_by=[order])
    is_hot = F.isnotnull("_rows")
    stride = (hot_keys.agg(F.sum("_rows")).first()[0] or 0) // (
        num_slices * _SAMPLES_PER_BOUNDARY
    ) + 1
    sample_df = flagged_df.where(
        is_hot & (F.pmod(F.xxhash64(key, order), stride) == 0)
    ).select(order)
    candidates = sorted({float(value) for (value,) in sample_df.collect()})
    boundaries = candidates[:: len(candidates) // num_slices + 1] or [0.0]
    sliced_df = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=order, outputCol="_slice"
    ).transform(flagged_df)
    return sliced_df.withColumn(
        "_slice", F.when(is_hot, F.col("_slice").cast("int"))
    ).drop("_rows")


def _aggregate_preceding_slices(
    sliced_df: DataFrame,
    key: str,
    order: str,
    aggregates: Mapping[str, RunningAggregate],
) -> DataFrame:
    """Return one seed row per slice that aggregates the preceding slices. It has no order value, so it sorts first."""
    partition_columns = [key, "_slice"]
    slice_aggregates = {
        name: agg.over(name, partition_columns, order, Window.unboundedFollowing)
        for name, agg in aggregates.items()
    }
    row_number = F.row_number().over(
        Window.partitionBy(*partition_columns).orderBy(order)
    )
    slice_totals = (
        sliced_df.where(F.isnotnull("_slice"))
        .withColumns({**slice_aggregates, "_place": row_number})
        .where("_place = 1")
    )
    prefix_aggregates = [
        agg.over(name, [key], "_slice", -1).alias(name)
        for name, agg in aggregates.items()
    ]
    return slice_totals.select(*partition_columns, *prefix_aggregates)
