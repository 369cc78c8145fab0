"""Fuzzy matching of strings at Levenshtein distance 1."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.operators.skew import repartition_for_parallelism
from rosterflow.sources.folders import materialize

_NUM_SEGMENTS = 4


def find_one_edit_pairs(distinct_values: DataFrame, column: str) -> DataFrame:
    """Find all pairs of the distinct values that differ by one insertion, deletion or substitution.

    Returns each pair once, in columns ``one`` and ``other``. Uses symmetric deletion: two values match if and only if
    deleting the same position from both, or some position from just one, makes them equal. Each value is hashed once
    per deletion from ``find_candidate_edit_positions``, and only values with a common hash are compared, however many
    share a long substring. Candidate pairs are then verified against the original values.
    """
    texts = distinct_values.select(
        F.col(column).alias("text"), F.xxhash64(column).alias("fingerprint")
    )
    delete_pos = F.col("cut")
    variant = F.when(delete_pos == 0, F.col("text")).otherwise(
        F.overlay("text", F.lit(""), delete_pos, 1)
    )
    variants = (
        repartition_for_parallelism(texts, "fingerprint")
        .join(find_candidate_edit_positions(texts), "fingerprint")
        .withColumn("cut", F.explode(F.array_union(F.array(F.lit(0)), "cuts")))
        .select(F.xxhash64(variant).alias("remainder"), "cut", "fingerprint")
    )
    # Window partitions stay small: a deletion variant is shared by at most one value per position and character.
    with_counts = variants.withColumn(
        "sharers", F.count("*").over(Window.partitionBy("remainder"))
    )
    shared_variants = materialize(with_counts.where("sharers > 1").drop("sharers"))
    candidates = shared_variants.toDF("remainder", "cut", "left").join(
        shared_variants.toDF("remainder", "other_cut", "right"), "remainder"
    )
    is_substitution = (delete_pos == F.col("other_cut")) & (
        F.col("left") < F.col("right")
    )
    is_insertion = (delete_pos == 0) & (F.col("other_cut") > 0)
    return (
        candidates.where(is_substitution | is_insertion)
        .select("left", "right")
        .distinct()
        .join(texts.toDF("one", "left"), "left")
        .join(texts.toDF("other", "right"), "right")
        .where(F.levenshtein("one", "other", 1) == 1)
        .select("one", "other")
    )


def find_candidate_edit_positions(texts: DataFrame) -> DataFrame:
    """Return ``cuts`` for each ``fingerprint``: the positions where one edit could turn its ``text`` into another.

    An edit falls within one of a few segments and leaves the prefix and suffix around it unchanged. A segment is thus
    a candidate only if another text has the same prefix and suffix. Texts with no candidate segment are omitted.
    """
    length = F.col("length")
    segment_index = F.col("stretch")
    # A pair is segmented by the length of its longer text, which is either this text's length or one more.
    widths = F.expr(
        f"sequence(int(length div {_NUM_SEGMENTS}), int((length + 1) div {_NUM_SEGMENTS}))"
    )
    prefix_len = F.col("width") * segment_index
    suffix_len = F.col("width") * (_NUM_SEGMENTS - 1 - segment_index)
    segments = (
        texts.where(F.isnotnull("text"))
        .withColumn("length", F.length("text"))
        .withColumn("width", F.explode(widths))
        .withColumn("stretch", F.explode(F.lit(list(range(_NUM_SEGMENTS)))))
        .select(
            "fingerprint",
            F.xxhash64(
                "width",
                "stretch",
                F.left("text", prefix_len),
                F.right("text", suffix_len),
            ).alias("surroundings"),
            (prefix_len + 1).alias("first"),
            (length - suffix_len).alias("last"),
        )
    )
    # Once materialized this is a plain scan, so adaptive query execution can split skewed prefix/suffix keys.
    shared_affixes = materialize(
        segments.groupBy("surroundings").count().where("count > 1").drop("count")
    )
    positions = F.sequence(F.least("first", "last"), "last")
    candidates = repartition_for_parallelism(
        segments.join(shared_affixes, "surroundings", "left_semi"), "fingerprint"
    )
    return candidates.groupBy("fingerprint").agg(
        F.array_distinct(F.flatten(F.collect_list(positions))).alias("cuts")
    )


def symmetrise_pairs(pairs: DataFrame) -> DataFrame:
    """Emit both (a, b) and (b, a) for each row of a two-column DataFrame, in a single pass."""
    first, second = pairs.columns
    swapped = F.struct(F.col(second).alias(first), F.col(first).alias(second))
    return pairs.select(F.inline(F.array(F.struct(first, second), swapped)))
