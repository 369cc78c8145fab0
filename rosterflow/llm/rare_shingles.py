"""Exact prefix filtering to split MinHash buckets whose documents share a template but are not near-duplicates.

With shingles ordered from rare to common, the first one that two matching sets share must be followed by enough others
in both to reach the threshold, so it is among the rarest in each (Xiao et al., WWW 2008). Template shingles sort last,
so they only produce candidate pairs for documents that are mostly template.
"""

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.minhash import shingle_set
from rosterflow.llm.tasks import map_rows
from rosterflow.sources.folders import materialize


def select_candidate_shingles(
    texts: DataFrame, shingle_words: int, threshold: Fraction
) -> DataFrame:
    """Return (``doc_id``, ``n_shingles``, ``shingle``) rows such that any two near-duplicate texts share a shingle.

    ``texts`` must have distinct rows of ``doc_id`` and binary ``text``. Shingles found in only one text are dropped.
    """

    def compute_shingles(doc_id: int, text_hash: int, text: bytes) -> tuple:
        return doc_id, text_hash, shingle_set(text, shingle_words).view(np.int64)

    schema = "doc_id bigint, text_hash bigint, shingles array<bigint>"
    shingle_sets = materialize(
        map_rows(
            texts.select("doc_id", F.xxhash64("text"), "text"), compute_shingles, schema
        )
    )
    exploded = shingle_sets.selectExpr(
        "doc_id",
        "text_hash",
        "size(shingles) AS n_shingles",
        "explode(shingles) AS shingle",
    )
    counts = exploded.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("n_shingles").alias("smallest_holder")
    )
    # Both sides of the join are plain scans, so AQE can split a partition skewed by a hot shingle.
    shared_shingles = exploded.join(materialize(counts.where("holders > 1")), "shingle")

    frequency_window = Window.partitionBy("doc_id", "text_hash").orderBy(
        F.desc("holders"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "overlap_at_most", F.row_number().over(frequency_window).cast("bigint")
    )
    max_overlap = F.col("overlap_at_most")
    min_union_size = F.col("n_shingles") + F.greatest(
        F.col("smallest_holder") - max_overlap, F.lit(0)
    )
    candidates = ranked.where(
        max_overlap * threshold.denominator >= min_union_size * threshold.numerator
    )
    return candidates.select("doc_id", "n_shingles", "shingle")
