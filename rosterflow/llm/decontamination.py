"""Benchmark decontamination using SimHash over sliding windows, implemented entirely in Spark SQL.

Benchmark items are bucketed by length. Each bucket uses a window slightly shorter than its items and a stride small
enough that every occurrence of an item contains a full window. Items are fingerprinted at every offset, documents at
every stride. A document window within the Hamming radius of an item window gives a candidate start position, and that
span is then verified against the item by exact shingle matching. Very short items are used as a single window.

Tokens are lowercased runs of letters and digits, so matching ignores case, punctuation and line breaks. In scripts
written without spaces, each character is a token.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from rosterflow.llm.columns import pack_row, text_or_empty, unpack_row, anti_join_keys
from rosterflow.llm.simhash import HammingIndex, with_simhash
from rosterflow.operators.frames import with_column_no_pushdown
from rosterflow.operators.skew import repartition_for_parallelism, skew_join
from rosterflow.sources.folders import materialize

# Lower bound of each length bucket, in words. Bounds grow by a factor of 1.25.
_CLASSES = sorted({round(1.25**n) for n in range(20)})
# Short words are common enough to make all fingerprints similar, so they are hashed together with the next word.
_SHORT_WORD_BYTES = 3
_LONGEST_WHOLE_WINDOW = 4
# Approximate cap on entries per index array, even if all of a benchmark's windows share one key.
_FILED_PER_PART = 200_000
_DOCUMENT = ["doc_id", "text_hash"]

# Scripts written without spaces: Thai, Lao, Myanmar, Khmer, kana and Han.
_UNSPACED = r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3005-\u30FF\uFF66-\uFF9F\u3400-\u9FFF\x{20000}-\x{3FFFF}"
_LETTER = r"\p{L}\p{N}\p{M}"
_WORD = rf"[a-z0-9]++(?![^\x00-\x7F])|[{_LETTER}&&[^{_UNSPACED}]]++|[{_LETTER}]"


@dataclass(frozen=True)
class OverlapConfig:
    """Match criteria: a span must contain at least the ``similarity`` fraction of an item's total shingle weight.

    Shingles are weighted by inverse item frequency, so a template shared across items contributes little to the score.
    """

    similarity: float = 0.8
    shingle_words: int = 5


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    overlap: OverlapConfig = OverlapConfig(),
    index: HammingIndex = HammingIndex(),
    index_rows: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash``, ``item_id``, ``similarity`` and ``first_word`` for each document-item match.

    Each document is fingerprinted at most once, regardless of benchmark size. An index of up to ``index_rows`` entries
    is broadcast; a larger one uses a shuffle join, with the same result.

    Null text is treated as empty. An item shorter than a shingle counts as one shingle; only items with no words are
    skipped. Long texts and items are not truncated. Duplicate rows in either input count once, and null ids are
    preserved. Ties between occurrences resolve to the earliest. If either input is empty, so is the result. Other
    columns are ignored.
    """
    tokenized = benchmark.select("item_id", _tokenize().alias("words")).withColumn(
        "item", F.xxhash64("words")
    )
    items = materialize(
        tokenized.where(F.size("words") > 0).select("item", "words").distinct()
    )
    candidates = _find_candidate_spans(
        docs, items, overlap.shingle_words, index, index_rows
    )
    joined = skew_join(
        candidates,
        _weighted_shingles(items, overlap.shingle_words),
        ["item"],
        _DOCUMENT,
        how="inner",
    )
    matched_shingles = with_column_no_pushdown(
        joined,
        "held",
        F.filter("shingles", lambda shingle: F.contains("stretch", shingle.text)),
    )
    prefix = F.left(
        "stretch",
        F.array_min(
            F.transform("held", lambda shingle: F.position(shingle.text, "stretch"))
        ),
    )
    scored = matched_shingles.withColumns(
        {
            "similarity": _total_weight(F.col("held"))
            / _total_weight(F.col("shingles")),
            "first_word": F.col("stretch_start")
            + F.regexp_count(prefix, F.lit(" "))
            - 1,
        }
    )
    best_scores = scored.groupBy(*_DOCUMENT, "item").agg(
        F.max("similarity").alias("similarity"),
        F.min_by("first_word", F.struct(-F.col("similarity"), "first_word")).alias(
            "first_word"
        ),
    )
    matches = best_scores.where(F.round("similarity", 9) >= overlap.similarity)
    item_ids = materialize(tokenized.select("item", "item_id").distinct())
    return matches.join(item_ids, "item").select(
        *_DOCUMENT, "item_id", "similarity", "first_word"
    )


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag, matched ``item_ids`` and highest ``similarity``.

    There is one output row per input row, including duplicates and null ids. An item with a null id still flags the
    document but is omitted from ``item_ids``. Clean rows have no items and similarity 0. See
    ``find_benchmark_matches`` for the matching rules.
    """
    matches_by_doc = find_benchmark_matches(docs, benchmark, overlap).groupBy(
        F.struct(*_DOCUMENT).alias("document")
    )
    summaries = matches_by_doc.agg(
        F.sort_array(F.collect_set("item_id")).alias("item_ids"),
        F.max("similarity").alias("best"),
    )
    return (
        docs.select("doc_id", _document_key())
        .join(summaries, "document", "left")
        .select(
            "doc_id",
            F.isnotnull("best").alias("contaminated"),
            F.coalesce("item_ids", F.array()).alias("item_ids"),
            F.coalesce("best", F.lit(0.0)).alias("similarity"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, overlap: OverlapConfig = OverlapConfig()
) -> DataFrame:
    """Drop rows that contain a benchmark item, preserving all columns.

    Rows are matched on their text as in ``find_benchmark_matches``, so null texts, empty texts and duplicates of clean
    rows are kept. An empty benchmark drops nothing. Columns may have any names.
    """
    contaminated_keys = find_benchmark_matches(docs, benchmark, overlap).select(
        F.struct(*_DOCUMENT).alias("document")
    )
    return unpack_row(
        anti_join_keys(docs.select(pack_row(docs), _document_key()), contaminated_keys)
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("document")


def _tokenize() -> Column:
    return F.regexp_extract_all(F.lower(text_or_empty()), F.lit(_WORD), 0)


def _join_and_pad(words: Column) -> Column:
    return F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))


def _total_weight(shingles: Column) -> Column:
    return F.aggregate(
        shingles, F.lit(0.0), lambda total, shingle: total + shingle.weight
    )


def _weighted_shingles(items: DataFrame, width: int) -> DataFrame:
    """Return each item's distinct ``shingles``, weighted by inverse item frequency."""
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - width + 1, F.lit(1)))
    shingle_texts = F.array_distinct(
        F.transform(starts, lambda start: _join_and_pad(F.slice("words", start, width)))
    )
    shingles = items.select("item", F.explode(shingle_texts).alias("text"))
    with_counts = shingles.join(
        materialize(shingles.groupBy("text").count().where("count > 1")), "text", "left"
    )
    weight = F.log1p(items.count() / F.coalesce("count", F.lit(1))).alias("weight")
    sorted_shingles = F.sort_array(F.collect_list(F.struct("text", weight))).alias(
        "shingles"
    )
    return materialize(with_counts.groupBy("item").agg(sorted_shingles))


def _window_params(width: Column, stride: Column, is_whole: Column) -> Column:
    return F.struct(
        width.cast("int").alias("width"),
        stride.cast("int").alias("stride"),
        is_whole.alias("is_whole"),
    )


def _item_window_params() -> Column:
    length = F.size("words")
    is_whole = F.size("words") <= _LONGEST_WHOLE_WINDOW
    bucket_min = F.array_max(
        F.filter(F.lit(_CLASSES), lambda lower_bound: lower_bound <= length)
    )
    width = F.when(is_whole, length).otherwise(bucket_min - F.floor(bucket_min / 4))
    return _window_params(
        width, F.greatest(F.floor(bucket_min / 6), F.lit(1)), is_whole
    )


def _fingerprinted(
    texts: DataFrame, own_shapes: Column, all_shapes: list[Row]
) -> DataFrame:
    """Explode ``words`` into sliding windows of each shape, adding a fingerprint and the shape's key ``space``.

    A whole-item window must not depend on the word that follows it, so its words are hashed individually.
    """

    def hash_word(word: Column, i: Column) -> Column:
        return F.xxhash64(
            word,
            F.when(F.octet_length(word) <= _SHORT_WORD_BYTES, F.get("words", i + 1)),
        )

    has_whole = any(shape.is_whole for shape in all_shapes)
    is_whole = F.col("is_whole")
    hashed = texts.withColumn("hashes", F.transform("words", hash_word))
    if has_whole:
        hashed = hashed.withColumn(
            "alone", F.transform("words", lambda word: F.xxhash64(word))
        )
    with_shapes = hashed.select("*", F.inline(own_shapes))
    if has_whole:
        with_shapes = with_column_no_pushdown(
            with_shapes,
            "hashes",
            F.when(is_whole, F.col("alone")).otherwise(F.col("hashes")),
        )
    last_start = F.size("hashes") - F.col("width") - (~is_whole).cast("int")
    windows = with_shapes.where(last_start >= 0).withColumn(
        "start", F.explode(F.sequence(F.lit(0), last_start, "stride"))
    )
    fingerprinted = with_simhash(windows, max(shape.width for shape in all_shapes))
    return fingerprinted.withColumn("space", 2 * F.col("width") + is_whole.cast("int"))


def _find_candidate_spans(
    docs: DataFrame,
    items: DataFrame,
    shingle_words: int,
    index: HammingIndex,
    index_rows: int,
) -> DataFrame:
    """Return document spans (``stretch``) aligned to an item by a fingerprint match, padded to allow for insertions."""
    shapes = sorted(
        shape for (shape,) in items.select(_item_window_params()).distinct().collect()
    )
    shapes = shapes or [Row(width=1, stride=1, is_whole=False)]
    shapes_col = F.array(*(_window_params(*map(F.lit, shape)) for shape in shapes))
    item_windows = _fingerprinted(
        items, F.array(_item_window_params().withField("stride", F.lit(1))), shapes
    )
    item_fingerprints = materialize(
        item_windows.selectExpr(
            "item",
            "size(words) AS length",
            "start AS offset",
            "space",
            "fingerprint AS wanted",
        )
    )
    texts = docs.select(_document_key(), _tokenize().alias("words"))
    fingerprint_count = item_fingerprints.count()
    if fingerprint_count * index.entries_each <= index_rows:
        matches = _match_within_radius(
            _fingerprinted(texts, shapes_col, shapes),
            F.broadcast(_group_fingerprints_by_key(item_fingerprints, index)),
            index,
        )
        return materialize(_extract_aligned_spans(matches).distinct())

    candidate_docs = materialize(
        _prefilter_by_shingles(texts, items, shingle_words, index_rows).dropDuplicates(
            ["document"]
        )
    )
    fingerprinted = _fingerprinted(
        repartition_for_parallelism(candidate_docs, "document"), shapes_col, shapes
    )
    probes = materialize(
        fingerprinted.select("document", "start", "space", "fingerprint")
    )
    index = index.suited_to(probes.count(), fingerprint_count)
    fingerprints_by_key = materialize(
        _group_fingerprints_by_key(
            repartition_for_parallelism(item_fingerprints, "item"),
            index,
            parts=fingerprint_count // _FILED_PER_PART + 1,
        )
    )
    matches = _match_within_radius(
        probes, fingerprints_by_key.hint("merge"), index
    ).select("document", "item", "length", "first_word")
    return materialize(
        _extract_aligned_spans(
            candidate_docs.join(matches.distinct(), "document")
        ).distinct()
    )


def _prefilter_by_shingles(
    texts: DataFrame, items: DataFrame, shingle_words: int, slots: int
) -> DataFrame:
    """Keep texts that share a shingle with any item. The rest have similarity 0, so their windows can skip the shuffle.

    A Bloom filter of at most ``slots`` rows, 64 bits each, removes most shingles before the join.
    """
    widths = sorted(
        width
        for (width,) in items.select(F.least(F.size("words"), F.lit(shingle_words)))
        .distinct()
        .collect()
    )
    slot = F.pmod("hash", slots).alias("slot")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))" for shift in (46, 52, 58)
    )

    def hash_shingles(df: DataFrame, widths_col: Column) -> DataFrame:
        with_widths = df.withColumn("width", F.explode(widths_col)).where(
            "size(words) >= width"
        )
        with_starts = with_widths.withColumn(
            "start", F.expr("explode(sequence(1, size(words) - width + 1))")
        )
        return with_column_no_pushdown(
            with_starts, "hash", F.expr("xxhash64(slice(words, start, width))")
        )

    item_hashes = materialize(
        hash_shingles(items, F.array(F.least(F.size("words"), F.lit(shingle_words))))
        .select("hash")
        .distinct()
    )
    bloom_filter = item_hashes.groupBy(slot).agg(
        F.expr(f"bit_or({bitmask_sql})").alias("bits")
    )
    doc_hashes = (
        hash_shingles(texts, F.lit(widths))
        .select("document", "hash", slot)
        .join(F.broadcast(bloom_filter), "slot")
    )
    matches = doc_hashes.where(f"(bits | {bitmask_sql}) = bits").join(
        item_hashes, "hash", "left_semi"
    )
    return texts.join(
        materialize(matches.select("document").distinct()), "document", "left_semi"
    )


def _group_fingerprints_by_key(
    filed: DataFrame, index: HammingIndex, parts: int = 1
) -> DataFrame:
    """Collect each index key's fingerprints into up to ``parts`` arrays, which are much faster to scan than rows."""
    entries = filed.withColumn("key", F.explode(index.entries("wanted", "space")))
    entry_list = F.collect_list(F.struct("wanted", "item", "length", "offset")).alias(
        "filed"
    )
    fingerprints_by_key = entries.groupBy(
        "key", F.pmod(F.xxhash64("item", "offset"), parts)
    ).agg(entry_list)
    return fingerprints_by_key.select("key", "filed", "filed.wanted")


def _match_within_radius(
    probes: DataFrame, fingerprints_by_key: DataFrame, index: HammingIndex
) -> DataFrame:
    """Join probes to item windows within the Hamming radius, adding ``item``, ``length`` and implied ``first_word``."""
    keyed_probes = probes.withColumn(
        "key", F.explode(index.probes("fingerprint", "space"))
    )
    candidate_pairs = keyed_probes.join(fingerprints_by_key, "key").select(
        "*", F.posexplode("wanted")
    )
    within_radius = candidate_pairs.where(
        F.expr("bit_count(fingerprint ^ col)") <= index.radius
    )
    matches = within_radius.withColumn("found", F.expr("filed[pos]")).select(
        *probes.columns, "found.*"
    )
    return matches.withColumn("first_word", F.col("start") - F.col("offset"))


def _extract_aligned_spans(matches: DataFrame) -> DataFrame:
    first_word = F.col("first_word")
    padding = F.floor(F.col("length") / 8).cast("int")
    start = F.greatest(first_word - padding, F.lit(0))
    end = first_word + F.col("length") + padding
    span = _join_and_pad(F.slice("words", start + 1, end - start)).alias("stretch")
    return matches.select("document.*", "item", start.alias("stretch_start"), span)
