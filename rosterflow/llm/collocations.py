"""Mine the top bigram and trigram collocations per language using best-first branch and bound.

A phrase with count a, split into parts with counts l and r, scores floor(1,000,000 a^2 / (l r)), taking the minimum
over all splits. Since a <= r, prefix counts give an upper bound on the score of every extension: no phrase starting
with the bigram xy scores above 1,000,000 f(xy) / f(x). The trailing bigram gives a symmetric bound.

Unigrams have the maximum possible bound, so all of them are expanded into bigrams, which form the search frontier.
Each iteration picks a score threshold (``level``) per language and, in one pass over the corpus, expands the bigrams
whose bounds meet it. This finds every phrase at or above the threshold. A language is complete once enough phrases
qualify, including all ties at the cutoff; the remaining languages continue with a lower threshold.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.llm.phrase_counts import PhraseCounter, pair_hash
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import get_hot_key_split_count, skew_join
from rosterflow.sources.folders import materialize

_SCALE = 1_000_000
_SCORED = ("lang", "phrase", "a", "l", "r", "score")
# Factor by which the number of bigrams meeting the threshold grows in each iteration.
_DEEPENING = 4

# Bit flags for why a bigram is expanded: it may start or end a trigram that meets the threshold, or meets it itself.
_OPENS, _CLOSES, _CONTENDS = 1, 2, 4
_SLOTS_PER_PAIR = 32
_MOST_SLOTS = 1 << 24


@dataclass(frozen=True)
class CollocationConfig:
    """Number of phrases to return per language and the minimum count for a phrase.

    A bigram is dropped if a trigram containing it meets ``min_count`` and accounts for at least ``absorbing_percent``
    percent of its count.
    """

    top: int = 2000
    min_count: int = 10
    absorbing_percent: int = 50


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the top collocations per language from rows of ``lang`` and ``text``.

    Output columns are ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (the language's total word count) and
    ``score``. Phrases are ranked by score descending, then count descending, then UTF-8 byte order. If two splits tie
    on score, the earlier one is used.

    A null language is treated as ``und`` and null text as empty. Long texts are not truncated. Duplicate rows are all
    counted. Empty input returns no rows. IDs and other columns are ignored.
    """
    counter = PhraseCounter(docs, config.min_count)
    counts = materialize(counter.words_and_pairs())
    pairs = materialize(
        _score_phrases(counts.where(F.col("phrase").contains(" ")), counts, words=2)
    )
    completed_dfs = []
    for iteration in count(1):
        thresholds = materialize(
            _score_thresholds(pairs, config.top * _DEEPENING**iteration)
        )
        frontier = _join_language_stats(pairs, thresholds)
        trigrams = materialize(counter.triples(_build_trigram_filter(frontier)))
        scored_trigrams = _join_language_stats(
            _score_phrases(trigrams, counts, words=3), thresholds
        )
        candidates = materialize(
            union_by_name(
                _drop_subsumed_bigrams(frontier, trigrams, config), scored_trigrams
            ).where("score >= level")
        )
        completed_langs = (
            candidates.groupBy("lang").count().where(F.col("count") >= config.top)
        )
        pending_langs = materialize(
            thresholds.where("level > 0")
            .join(completed_langs, "lang", "left_anti")
            .select("lang")
        )
        if pending_langs.isEmpty():
            break
        flagged = skew_join(
            candidates,
            pending_langs.withColumn("goes_on", F.lit(True)),
            ["lang"],
            spread_by=["phrase"],
        )
        completed_dfs.append(flagged.where("goes_on IS NULL"))
        pairs = _join_language_stats(pairs, pending_langs)
    totals = counts.where("phrase = ''").groupBy("lang").agg(F.sum("count").alias("n"))
    ranked = _rank_top_phrases(
        union_by_name(*completed_dfs, candidates).select(*_SCORED), config.top
    ).join(totals, "lang")
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def _association_score(left: str, right: str) -> Column:
    """Compute floor(1,000,000 a^2 / (left * right)) using 38-digit decimal arithmetic."""
    return F.expr(
        f"(CAST(a AS DECIMAL(19)) * a * {_SCALE}) DIV (CAST({left} AS DECIMAL(19)) * {right})"
    )


def _join_language_stats(phrases: DataFrame, language_stats: DataFrame) -> DataFrame:
    return skew_join(
        phrases, language_stats, ["lang"], spread_by=["phrase"], how="inner"
    )


def _score_phrases(phrases: DataFrame, counts: DataFrame, words: int) -> DataFrame:
    """Score n-grams of length ``words`` by their lowest-scoring split, looking up all part counts in a single join."""
    offsets = [offset for split in range(1, words) for offset in (split, split - words)]
    parts = phrases.select(
        "lang",
        "phrase",
        F.col("count").alias("a"),
        F.explode(F.lit(offsets)).alias("end"),
    )
    parts = parts.withColumn("part", F.expr("substring_index(phrase, ' ', end)"))
    joined = skew_join(
        parts,
        counts.withColumnRenamed("phrase", "part"),
        ["lang", "part"],
        ["phrase"],
        how="inner",
    )
    count_aggs = (
        F.max(F.when(F.col("end") == offset, F.col("count"))).alias(f"f{i}")
        for i, offset in enumerate(offsets)
    )

    def score_split(i: int) -> Column:
        left, right = f"f{2 * i}", f"f{2 * i + 1}"
        fields = {
            "score": _association_score(left, right),
            "place": F.lit(i),
            "l": F.col(left),
            "r": F.col(right),
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    min_split = F.array_min(F.array(*map(score_split, range(words - 1))))
    part_counts = joined.groupBy("lang", "phrase", "a").agg(*count_aggs)
    return (
        part_counts.withColumn("cut", min_split).select("*", "cut.*").select(*_SCORED)
    )


def _score_thresholds(pairs: DataFrame, cutoff_rank: int) -> DataFrame:
    """Return the score of the bigram at ``cutoff_rank`` for each language, or 0 if it has fewer bigrams.

    Each window partition holds only a language's distinct scores, so it has at most 1,000,001 rows.
    """
    cumulative_count = F.sum("count").over(
        Window.partitionBy("lang").orderBy(F.desc("score"))
    )
    histogram = (
        pairs.groupBy("lang", "score").count().withColumn("reached", cumulative_count)
    )
    threshold = F.max(
        F.when(F.col("reached") >= cutoff_rank, F.col("score")).otherwise(0)
    )
    return histogram.groupBy("lang").agg(threshold.alias("level"))


def _build_trigram_filter(frontier: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a filter for trigrams that may meet the threshold or subsume a bigram that does.

    The filter looks up a trigram's two bigram hashes in the frontier, broadcast as a hash table of at most 16 MB.
    Collisions only cause extra trigrams to be counted, each in full, so the table size never affects the result.
    """
    bounds_by_flag = {
        _OPENS: _association_score("l", "a"),
        _CLOSES: _association_score("a", "r"),
        _CONTENDS: F.col("score"),
    }
    flags = sum(
        F.when(bound >= F.col("level"), flag).otherwise(0)
        for flag, bound in bounds_by_flag.items()
    )
    words = {
        "first": F.substring_index("phrase", " ", 1),
        "second": F.substring_index("phrase", " ", -1),
    }
    flagged = frontier.withColumns({**words, "flags": flags.cast("bigint")}).where(
        "flags > 0"
    )
    num_slots = min(_MOST_SLOTS, _SLOTS_PER_PAIR * (flagged.count() + 1))
    hashed = flagged.withColumn("slot", pair_hash("lang", *words) % num_slots)
    packed = hashed.groupBy(F.expr("slot DIV 8")).agg(
        F.expr("bit_or(shiftleft(flags, int(slot % 8 * 8)))")
    )
    indices, values = packed.toArrow().columns
    table = np.zeros(num_slots // 8, "<i8")
    table[indices.to_numpy()] = values.to_numpy()
    broadcast_table = frontier.sparkSession.sparkContext.broadcast(table.view(np.uint8))

    def get_candidate_mask(hashes: np.ndarray) -> np.ndarray:
        bigram_flags = broadcast_table.value[hashes % num_slots]
        leading = bigram_flags[:-1]
        trailing = bigram_flags[1:]
        return (leading & _OPENS > 0) & (trailing & _CLOSES > 0) | (
            (leading | trailing) & _CONTENDS > 0
        )

    return get_candidate_mask


def _drop_subsumed_bigrams(
    pairs: DataFrame, trigrams: DataFrame, config: CollocationConfig
) -> DataFrame:
    bigram = F.explode(
        F.array(*(F.substring_index("phrase", " ", offset) for offset in (2, -2)))
    ).alias("phrase")
    max_counts = (
        trigrams.select("lang", bigram, "count")
        .groupBy("lang", "phrase")
        .agg(F.max("count").alias("longer"))
    )
    is_subsumed = 100 * F.col("longer") >= config.absorbing_percent * F.col("a")
    return (
        pairs.join(max_counts, ["lang", "phrase"], "left")
        .where(F.isnull("longer") | ~is_subsumed)
        .drop("longer")
    )


def _rank_top_phrases(phrases: DataFrame, top: int) -> DataFrame:
    """Rank the ``top`` phrases per language. Ties are unbounded, so prune within hash buckets first to avoid skew."""
    sort_keys = F.desc("score"), F.desc("a"), "phrase"
    phrases = phrases.withColumn(
        "slice",
        F.pmod(F.xxhash64("phrase"), get_hot_key_split_count(phrases.sparkSession)),
    )
    for partition_cols in (["lang", "slice"], ["lang"]):
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*sort_keys)
        )
        phrases = phrases.withColumn("rank", rank).where(F.col("rank") <= top)
    return phrases.withColumn("rank", F.col("rank").cast("bigint"))
