"""Mix data sources using weights that vary over a training run, implemented entirely in Spark SQL.

Training progress runs from 0 to 1, and each source has a piecewise linear weight schedule with evenly spaced knots.
The schedule's integral determines how many words the source contributes, and its cumulative integral determines when.
Each source's documents are arranged in a pseudo-random order that repeats every epoch. Inverting the cumulative
integral at a document's offset in that order gives its training position.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.columns import pack_row, tie_break_hash, unpack_row, word_count
from rosterflow.operators.skew import get_hot_key_split_count, with_salted_hash
from rosterflow.sources.folders import materialize

# Maps a source's name and zero-based index (names sorted by code point, nulls last) to its weights.
Schedules = Callable[[Column, Column], Column]


def schedules_by_source(
    schedules: Mapping[str | None, Sequence[float]], default: Sequence[float] = (0.0,)
) -> Schedules:
    """Assign schedules by source name, falling back to ``default`` for unlisted sources."""
    return lambda name, _: F.coalesce(
        *(
            F.when(name.eqNullSafe(source), _knots(weights))
            for source, weights in schedules.items()
        ),
        _knots(default),
    )


def round_robin_schedules(*schedules: Sequence[float]) -> Schedules:
    """Assign schedules round-robin to the sources in name order."""
    return lambda _, index: F.array(*map(_knots, schedules))[index % len(schedules)]


@dataclass(frozen=True)
class CurriculumConfig:
    """Source weight schedules, the word budget as a multiple of the corpus size, and the maximum epochs per source."""

    schedules: Schedules
    budget: float = 1.0
    max_epochs: float = 3.0
    seed: int = 0


def plan_curriculum(
    docs: DataFrame, config: CurriculumConfig, carry: Sequence[str] | None = None
) -> DataFrame:
    """Return the ``carry`` columns plus ``size`` (in words), ``source_size``, ``target``, ``taken`` and ``positions``.

    Each source's target is capped at ``max_epochs`` times its size, and the excess is redistributed to other sources by
    weight. Documents are sampled whole, once per position, so each source is within half a document of its target.
    Rows are globally sorted by first position, with unsampled rows last.

    A null source is treated as a separate source. Text that is null or has no words has size 0 and is never sampled.
    Long texts are counted in full. Duplicate rows and rows with a null ID are treated as regular documents. Ties on ID
    and text are broken by a hash of the other columns, unless the ID is a hot key and is salted by row number. Empty
    input returns no rows. Added columns replace ``carry`` columns of the same name.
    """
    plan = materialize(_build_plan(docs, config, carry)).orderBy(
        F.asc_nulls_last(F.get("positions", 0)), "lot"
    )
    return unpack_row(plan, "size", "source_size", "target", "taken", "positions")


def training_stream(docs: DataFrame, config: CurriculumConfig) -> DataFrame:
    """Return rows in training order: one copy per time a document is sampled, globally sorted by position.

    All input columns are preserved. Ties and edge cases are handled as in ``plan_curriculum``.
    """
    exploded = _build_plan(docs, config).select(
        "row", F.explode("positions").alias("position"), "lot"
    )
    return unpack_row(exploded.orderBy("position", "lot"))


def _knots(weights: Sequence[float]) -> Column:
    if not weights or min(weights) < 0:
        raise ValueError(
            f"A schedule needs weights that are not negative, not {weights}"
        )
    return F.lit(
        [float(weight) for weight in weights] * (2 if len(weights) == 1 else 1)
    )


def _build_plan(
    docs: DataFrame, config: CurriculumConfig, carry: Sequence[str] | None = None
) -> DataFrame:
    source = F.struct(F.col("source").cast("string").alias("name")).alias("source")
    text_hash = F.xxhash64("text", F.lit(config.seed)).alias("text_hash")
    packed = docs.select(
        pack_row(docs, carry), source, word_count().alias("size"), "doc_id", text_hash
    )
    hashed = with_salted_hash(packed, "doc_id", "id_hash").withColumn(
        "lot", F.xxhash64("id_hash", "text_hash")
    )
    # Split each source into hash-range buckets that are summed separately, so a large source spreads across all tasks.
    df = hashed.withColumn(
        "slice",
        F.shiftright(
            "lot", 64 - get_hot_key_split_count(docs.sparkSession).bit_length()
        ),
    )
    buckets = materialize(
        df.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    )
    offset = F.sum("size").over(Window.partitionBy("source").orderBy("slice")) - F.col(
        "size"
    )
    bucket_offsets = buckets.select("source", "slice", offset.alias("earlier")).join(
        _compute_source_targets(buckets, config), "source"
    )

    bucket_window = Window.partitionBy("source", "slice").orderBy(
        "lot", tie_break_hash(df)
    )
    cumulative_window = bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    midpoint = (
        F.col("earlier") + F.sum("size").over(cumulative_window) - F.col("size") / 2
    )
    joined = df.join(
        bucket_offsets.hint("shuffle_hash"), ["source", "slice"]
    ).withColumn("middle", midpoint)
    num_copies = F.when(
        F.col("size") > 0,
        F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")),
    ).otherwise(0)

    def compute_position(_: Column, epoch: Column) -> Column:
        return _progress_at(
            (F.col("middle") + epoch * F.col("source_size")) / F.col("target")
        )

    positions = F.transform(
        F.array_repeat(F.lit(0), num_copies.cast("int")), compute_position
    )
    return joined.withColumns(
        {"taken": num_copies * F.col("size"), "positions": positions}
    ).select("row", "lot", "size", "source_size", "target", "taken", "positions")


def _compute_source_targets(buckets: DataFrame, config: CurriculumConfig) -> DataFrame:
    """Compute each source's ``source_size``, ``target``, schedule ``knots`` and cumulative ``areas`` at each knot.

    The unpartitioned windows process only one row per source. Sources hit their caps in order of cap-to-weight ratio.
    Capping any prefix of that order leaves a candidate allocation per unit weight for the remaining sources, and the
    largest candidate is the correct allocation.
    """
    source_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source.name"))) - 1
    )
    sources = (
        buckets.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", source_index)
    )
    trapezoid_sql = "(knots[n - 1] + knots[n]) / 2 / (size(knots) - 1)"
    accumulate_sql = f"(so_far, n) -> so_far || array(so_far[n - 1] + {trapezoid_sql})"
    areas_sql = f"aggregate(sequence(1, size(knots) - 1), array(0D), {accumulate_sql})"
    weighted = (
        sources.withColumn(
            "knots", config.schedules(F.col("source.name"), F.col("place"))
        )
        .withColumn("areas", F.expr(areas_sql))
        .withColumn("weight", F.element_at("areas", -1))
        .withColumn("cap", F.col("source_size") * float(config.max_epochs))
    )
    cap_window = Window.orderBy(
        F.asc_nulls_last(F.try_divide("cap", "weight")), "place"
    )
    full_window = cap_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * config.budget - (
        F.sum("cap").over(cap_window) - F.col("cap")
    )
    remaining_weight = (
        F.sum("weight").over(full_window)
        - F.sum("weight").over(cap_window)
        + F.col("weight")
    )
    shares = weighted.withColumn(
        "share", F.try_divide(remaining_words, remaining_weight)
    )
    target = F.least(
        "cap",
        F.col("weight") * F.coalesce(F.max("share").over(full_window), F.lit(0.0)),
    )
    return shares.select(
        "source", "source_size", target.alias("target"), "knots", "areas"
    )


def _progress_at(share: Column) -> Column:
    """Return the progress at which a source reaches ``share`` of its target, solving a quadratic between knots."""
    knots = F.col("knots")
    areas = F.col("areas")
    num_intervals = F.size("knots") - 1
    target_area = share * areas[num_intervals]
    i = F.size(F.filter(areas, lambda area: area < target_area)) - 1
    residual = target_area - areas[i]
    weight = knots[i]
    slope = (knots[i + 1] - knots[i]) * num_intervals
    return i / num_intervals + 2 * residual / (
        weight + F.sqrt(F.greatest(weight * weight + 2 * slope * residual, F.lit(0.0)))
    )
