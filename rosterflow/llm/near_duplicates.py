"""Near-duplicate detection: circulant MinHash, LSH banding, then exact Jaccard similarity on full shingle sets.

Candidate pairs are never materialised. Documents with identical shingle sets are deduplicated first. Documents that
share a bucket are then hash-partitioned into blocks of bounded size. Two blocks that share a bucket form a *tile*, a
small group that is compared exactly and yields a spanning forest of its similarity edges.

A large candidate cluster (the ``family`` column) is first connected in linear time using overlapping blocks. Each
large component found this way is flagged in the ``crowd`` column, and its blocks are only compared with documents
outside it. If a bucket holds too many such documents, as with pages that share a template, the large buckets are
split by rare shingles.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.columns import (
    pack_row,
    tie_break_hash,
    unpack_row,
    utf8,
    anti_join_keys,
)
from rosterflow.llm.minhash import CirculantMinHash, shingle_set
from rosterflow.llm.rare_shingles import select_candidate_shingles
from rosterflow.llm.tasks import Rows, map_groups, map_rows
from rosterflow.matching.components import connected_components
from rosterflow.operators.skew import find_hot_key_hashes, skew_join
from rosterflow.sources.folders import materialize

# A document uses one unit of block capacity (the "places" column) per this many shingles, rounded up.
_SHINGLES_PER_PLACE = 4096
# Counting a text's shingles costs about as much as shuffling it to this many tiles.
_MOST_BLOCKS_TO_MEET = 12


@dataclass(frozen=True)
class SimilarityConfig:
    """The minimum Jaccard similarity for two documents to match, and the number of words per shingle."""

    similarity: float = 0.8
    shingle_words: int = 5

    @property
    def threshold(self) -> Fraction:
        """The similarity as an exact fraction, so pairs exactly at the threshold are not lost to rounding."""
        return Fraction(str(self.similarity)).limit_denominator()


def find_near_duplicate_groups(
    docs: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    minhash: CirculantMinHash | None = None,
    block_size: int = 128,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``doc_id`` and ``text``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags the document with that id.
    ``block_size`` bounds task memory and does not affect the result.

    A null or blank text has no shingles and no edges. Long texts are not truncated. Rows that share an id form one
    node, but each gets an output row. A row with a null id matches nothing and is kept, with a null component.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text"))
    sketches = materialize(
        _compute_sketches(texts, config.shingle_words, minhash or CirculantMinHash())
    )
    eligible = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        eligible.groupBy("digest", "n_shingles").agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            F.any_value("buckets").alias("buckets"),
        )
    )
    canonical = distinct_sets.where("copies > 1").select(
        "digest", F.col("doc_id").alias("root")
    )
    duplicates = skew_join(
        eligible.select("doc_id", "digest"),
        canonical,
        ["digest"],
        spread_by=["doc_id"],
        how="inner",
    )
    members = _bucket_members(
        distinct_sets.select(
            "doc_id", _size_units(), F.explode("buckets").alias("bucket")
        )
    )
    edges = _find_verified_edges(texts, members, config, block_size)
    roots = connected_components(duplicates.select("doc_id", "root").union(edges)).toDF(
        "doc_id", "root"
    )
    return sketches.join(roots, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("root", "doc_id").alias("component_id"),
        F.isnull("root").alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep each group's lowest-id document with all its columns: one row per id, or per text if the id is null.

    Ties are broken by a hash of the text and then of the other columns, never by row order. Only tied rows are
    sorted. Edge cases are handled as in ``find_near_duplicate_groups``, and columns may have any names.
    """
    dropped_ids = (
        find_near_duplicate_groups(docs, config)
        .where("NOT kept")
        .select(F.array("doc_id").alias("id"))
    )
    doc_id = F.col("doc_id").cast("bigint")
    text_hash = F.xxhash64("text").alias("text_hash")
    rows = anti_join_keys(
        docs.select(pack_row(docs), F.array(doc_id).alias("id"), text_hash), dropped_ids
    )
    duplicate_ids = materialize(
        docs.groupBy(F.array(doc_id).alias("id")).count().where("count > 1")
    )
    if duplicate_ids.isEmpty():
        return unpack_row(rows)
    with_counts = skew_join(
        rows.withColumn("tie_break", tie_break_hash(rows)),
        duplicate_ids,
        ["id"],
        ["text_hash", "tie_break"],
    )
    window = Window.partitionBy(
        "id", F.when(F.col("id")[0].isNull(), F.col("text_hash"))
    )
    row_number = F.row_number().over(window.orderBy("text_hash", "tie_break"))
    deduplicated = (
        with_counts.where("count > 1")
        .withColumn("place", row_number)
        .where("place = 1")
    )
    return unpack_row(with_counts.where("count IS NULL")).union(
        unpack_row(deduplicated)
    )


def _compute_sketches(
    texts: DataFrame, shingle_words: int, minhash: CirculantMinHash
) -> DataFrame:
    def compute_sketch(doc_id: int | None, text: bytes) -> tuple:
        shingles = shingle_set(text, shingle_words)
        return (
            doc_id,
            len(shingles),
            xxhash.xxh3_128_digest(shingles.tobytes()),
            minhash.buckets(shingles),
        )

    return map_rows(
        texts,
        compute_sketch,
        "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
    )


def _size_units() -> Column:
    return F.ceil(F.col("n_shingles") / _SHINGLES_PER_PLACE).alias("places")


def _bucket_members(entries: DataFrame) -> DataFrame:
    """Return the entries of non-singleton buckets, adding the bucket's ``size`` and smallest id (``centre``)."""
    buckets = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("centre"), F.count("*").alias("size")
    )
    # Both join sides are plain scans, so adaptive query execution can split a skewed bucket.
    return materialize(entries.join(materialize(buckets.where("size > 1")), "bucket"))


def _find_verified_edges(
    texts: DataFrame,
    members: DataFrame,
    config: SimilarityConfig,
    block_size: int,
    may_split: bool = True,
) -> DataFrame:
    """Return verified edges that give the same connected components as comparing all pairs within each bucket."""
    clusters = members.groupBy("doc_id").agg(
        F.min("centre").alias("family"), F.max("places").alias("places")
    )
    if find_hot_key_hashes(texts, F.xxhash64("doc_id")):
        texts = texts.distinct()
    candidates = materialize(
        texts.join(clusters.hint("shuffle_hash"), "doc_id").distinct()
    )
    assignments = _with_block_counts(
        candidates.select("doc_id", "family", F.lit(False).alias("crowd"), "places"),
        block_size,
    )
    in_large_cluster = assignments.where("blocks > 1")
    if in_large_cluster.isEmpty():
        return _verify_candidates(
            candidates,
            _assign_tiles(
                members, assignments, _families_per_bucket(members, assignments)
            ),
            config,
        )
    block_keys = F.array_distinct(F.array(_block_key(0), _block_key(1))).alias("tiles")
    components = connected_components(
        _verify_candidates(
            candidates, in_large_cluster.select("doc_id", block_keys), config
        )
    )
    assignments = _with_block_counts(
        _isolate_large_components(assignments, components, block_size), block_size
    )
    bucket_clusters = _families_per_bucket(members, assignments)
    if may_split and _has_skewed_bucket(bucket_clusters):
        texts = candidates.select("doc_id", "text")
        members = _split_large_buckets(texts, members, config, block_size)
        return _find_verified_edges(texts, members, config, block_size, may_split=False)
    return components.union(
        _verify_candidates(
            candidates, _assign_tiles(members, assignments, bucket_clusters), config
        )
    )


def _has_skewed_bucket(bucket_clusters: DataFrame) -> bool:
    """Check whether any bucket has too many blocks, excluding those of its largest already connected cluster."""
    total_blocks = "aggregate(met, 0L, (total, family) -> total + family.blocks)"
    max_connected_blocks = (
        "array_max(transform(met, family -> if(family.crowd, family.blocks, 0)))"
    )
    return not bucket_clusters.where(
        f"{total_blocks} - {max_connected_blocks} > {_MOST_BLOCKS_TO_MEET}"
    ).isEmpty()


def _split_large_buckets(
    texts: DataFrame, members: DataFrame, config: SimilarityConfig, block_size: int
) -> DataFrame:
    """Replace buckets larger than ``block_size`` with buckets keyed by rare shingles, without losing any edges."""
    is_large = F.col("size") > block_size
    large_bucket_texts = texts.join(
        members.where(is_large).select("doc_id").distinct(), "doc_id"
    )
    rare_shingles = materialize(
        select_candidate_shingles(
            large_bucket_texts, config.shingle_words, config.threshold
        )
    )
    small_bucket_members = members.where(~is_large).select("doc_id", "places", "bucket")
    return _bucket_members(
        small_bucket_members.union(
            rare_shingles.select("doc_id", _size_units(), "shingle")
        )
    )


def _with_block_counts(documents: DataFrame, block_size: int) -> DataFrame:
    """Add the number of ``blocks`` that each document's cluster is partitioned into."""
    sizes = documents.groupBy("family", "crowd").agg(
        F.ceil(F.sum("places") / block_size).alias("blocks")
    )
    joined = skew_join(
        documents,
        materialize(sizes.where("blocks > 1")),
        ["family", "crowd"],
        spread_by=["doc_id"],
    )
    return joined.fillna(1, "blocks")


def _isolate_large_components(
    assignments: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Move each connected component that fills a block into its own cluster, flagged in the ``crowd`` column."""
    large_roots = materialize(
        components.groupBy("root")
        .count()
        .where(F.col("count") >= block_size)
        .select("root")
    )
    large_components = (
        components.join(large_roots, "root")
        .select("node", "root")
        .union(large_roots.select("root", "root"))
    )
    joined = assignments.join(large_components.toDF("doc_id", "root"), "doc_id", "left")
    cluster_id = F.coalesce("root", "family").alias("family")
    is_connected = F.isnotnull("root").alias("crowd")
    return materialize(joined.select("doc_id", cluster_id, is_connected, "places"))


def _block_key(salt: int) -> Column:
    return F.xxhash64(
        "family", "crowd", F.pmod(F.xxhash64("doc_id", F.lit(salt)), F.col("blocks"))
    )


def _families_per_bucket(members: DataFrame, assignments: DataFrame) -> DataFrame:
    """Collect the distinct clusters in each bucket into the ``met`` column.

    A document's cluster id is the smallest ``centre`` among its buckets, so even a large bucket has few clusters.
    """
    joined = members.select("bucket", "doc_id").join(assignments, "doc_id")
    return materialize(
        joined.groupBy("bucket").agg(
            F.collect_set(F.struct("family", "crowd", "blocks")).alias("met")
        )
    )


def _assign_tiles(
    members: DataFrame, assignments: DataFrame, bucket_clusters: DataFrame
) -> DataFrame:
    """Assign tiles by pairing each document's block with every block of the clusters it shares a bucket with."""
    clusters = F.array_distinct(F.flatten(F.collect_list("met"))).alias("met")
    doc_clusters = (
        members.join(bucket_clusters, "bucket")
        .groupBy("doc_id")
        .agg(clusters)
        .join(assignments, "doc_id")
    )

    def build_tile_keys(other: Column) -> Column:
        blocks = F.transform(
            F.sequence(F.lit(0), other.blocks - 1),
            lambda i: F.xxhash64(other.family, other.crowd, i),
        )
        return F.transform(
            blocks,
            lambda block: F.xxhash64(F.least(block, "own"), F.greatest(block, "own")),
        )

    to_compare = F.filter(
        "met",
        lambda other: ~(
            F.col("crowd") & other.crowd & (other.family == F.col("family"))
        ),
    )
    tiles = F.flatten(F.transform(to_compare, build_tile_keys)).alias("tiles")
    return doc_clusters.withColumn("own", _block_key(0)).select("doc_id", tiles)


def _verify_candidates(
    candidates: DataFrame, tiles: DataFrame, config: SimilarityConfig
) -> DataFrame:
    joined = candidates.join(tiles.hint("shuffle_hash"), "doc_id")
    exploded = joined.select(F.explode("tiles").alias("tile"), "doc_id", "text")
    return map_groups(
        exploded,
        "tile",
        lambda rows: _spanning_edges(rows, config),
        "node bigint, root bigint",
    )


def _spanning_edges(tile: Rows, config: SimilarityConfig) -> Rows:
    """Compare a tile's documents by exact Jaccard similarity and link each to the smallest id in its component."""
    threshold = config.threshold
    # A blank text can reach this point if it shares its id with a candidate.
    ids, texts = zip(
        *sorted((doc_id, text) for doc_id, text in tile if text.strip()), strict=True
    )
    shingle_sets = [shingle_set(text, config.shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    offsets = np.cumsum(sizes) - sizes
    vocabulary, shingle_ids = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    mask = np.zeros(len(vocabulary), np.int32)
    roots = np.arange(len(ids))
    for i in range(1, len(ids)):
        doc_shingle_ids = shingle_ids[offsets[i] : offsets[i] + sizes[i]]
        mask[doc_shingle_ids] = 1
        overlap = np.add.reduceat(
            mask[shingle_ids[: offsets[i]]], offsets[:i], dtype=np.int32
        ).astype(np.int64)
        mask[doc_shingle_ids] = 0
        matched_roots = roots[:i][
            overlap * threshold.denominator
            >= (sizes[:i] + sizes[i] - overlap) * threshold.numerator
        ]
        if len(matched_roots):
            roots[np.isin(roots, matched_roots)] = roots[i] = matched_roots.min()
    return [(ids[i], ids[root]) for i, root in enumerate(roots) if i != root]
