"""Multi-pattern substring search that avoids a cross join between search strings and texts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.skew import repartition_for_parallelism, skew_join
from rosterflow.sources.folders import materialize

_ANCHOR_LENGTH = 8
_BLOCK_LENGTH = 512


def find_first_occurrences(
    patterns: DataFrame, texts: DataFrame, key: str, order: str
) -> DataFrame:
    """Add ``found_at`` to each distinct ``needle``: the minimum ``order`` of a same-key ``text`` that contains it.

    Each pattern is indexed by a short prefix, its anchor. Every position of every text is joined to the anchors
    for its key. Where one matches, a substring of the pattern's length is extracted and compared in full.
    """
    indexed_patterns = materialize(
        patterns.withColumns(
            {
                "anchor": F.left("needle", F.lit(_ANCHOR_LENGTH)),
                "length": F.length("needle"),
            }
        )
    )
    anchor_widths = indexed_patterns.groupBy(
        key, F.length("anchor").alias("width")
    ).agg(F.max("length").alias("reach"))
    candidate_texts = skew_join(
        texts.select(key, order, "text"),
        anchor_widths,
        [key],
        spread_by=[order],
        how="inner",
    )
    # Indexing into a UTF-8 string scans from the start, so split long texts into overlapping chunks first.
    chunks = _chunk_texts(
        repartition_for_parallelism(candidate_texts, key, order), step=_BLOCK_LENGTH
    )
    substrings = _chunk_texts(chunks, step=1).withColumn(
        "anchor", F.left("text", "width")
    )
    pattern_lengths = indexed_patterns.select(key, "anchor", "length").distinct()
    first_occurrences = (
        skew_join(
            substrings, pattern_lengths, [key, "anchor"], spread_by=[order], how="inner"
        )
        .groupBy(key, F.left("text", "length").alias("needle"))
        .agg(F.min(order).alias("found_at"))
    )
    return indexed_patterns.join(first_occurrences, [key, "needle"], "left").drop(
        "anchor", "length"
    )


def _chunk_texts(texts: DataFrame, step: int) -> DataFrame:
    """Emit a ``text`` chunk every ``step`` characters, with enough overlap to fit any pattern starting in that step."""
    with_offsets = texts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.length("text") + 1, F.lit(step)))
    )
    return with_offsets.withColumn(
        "text", F.substr("text", "start", F.col("reach") + step - 1)
    ).drop("start")
