"""Remove passages that are repeated anywhere in a corpus, using sharded Aho-Corasick automata.

A *window* is a fixed number of consecutive words in a document. It is repeated if it also occurs at any other position.

1. Compute each window's *anchor* (minimizer): the short word n-gram in it with the lowest hash. Counting anchors
   across the corpus filters out most windows at a fifteenth of the cost of counting the windows themselves.
2. In each shard of documents, merge the remaining windows into distinct candidate passages and drop their positions.
3. Count the candidates' windows by 128-bit fingerprint, and trim the candidates to the confirmed repeats.
4. Compile each shard's confirmed passages into an automaton and scan the shard's documents to locate every
   occurrence. Each document is matched against one automaton of bounded size, regardless of corpus size.

Both counts are partially aggregated before the shuffle and emit only singletons, so frequent passages cause no skew.
"""

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress, repeat

import ahocorasick
import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import utf8
from rosterflow.llm.hashing import (
    hash_ngrams,
    sliding_reduce,
    hash_words_128,
    hash_words_64,
)
from rosterflow.llm.tasks import Rows, map_cogroups, map_rows
from rosterflow.operators.skew import get_hot_key_split_count, with_salted_hash

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, n_removed bigint, text binary, spans array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class WindowConfig:
    """Window and anchor sizes, in words. Only ``words`` affects the result."""

    words: int = 35
    anchor_words: int = 8

    def anchors(self, words: list[bytes]) -> np.ndarray:
        """Return the anchor hash of each window."""
        return sliding_reduce(self._runs(words), self._runs_per_window, np.minimum)

    def anchor_occurrences(self, words: list[bytes]) -> np.ndarray:
        """Return one hash for each n-gram position that is the anchor of at least one window."""
        if len(words) < self.words:
            return np.empty(0, np.int64)
        ngram_hashes = self._runs(words)
        width = self._runs_per_window
        padding = np.full(width - 1, np.iinfo(np.int64).min)
        window_minima = np.concatenate(
            [padding, sliding_reduce(ngram_hashes, width, np.minimum), padding]
        )
        return ngram_hashes[
            ngram_hashes == sliding_reduce(window_minima, width, np.maximum)
        ]

    @property
    def _runs_per_window(self) -> int:
        return max(self.words - self.anchor_words, 0) + 1

    def _runs(self, words: list[bytes]) -> np.ndarray:
        return hash_ngrams(
            hash_words_64(words), min(self.anchor_words, self.words)
        ).view(np.int64)


def remove_repeated_passages(
    docs: DataFrame, config: WindowConfig = WindowConfig(), shard_bytes: int = 4 << 20
) -> DataFrame:
    """Remove all words covered by any occurrence of a repeated window.

    For each input row (``doc_id``, ``text``), returns ``doc_id``, ``n_words``, ``n_removed``, the remaining words
    joined by single spaces as ``text``, and the removed ``spans`` as word offsets (end exclusive). Each task holds
    about ``shard_bytes`` of text at a time.

    Null text is treated as empty, and no words are removed from texts shorter than a window. Long texts are not
    truncated. Every row is a separate document, even with a duplicate or null id, so duplicate rows count as repeats.
    Empty input returns no rows. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8().alias("text"))
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    num_shards = max(
        get_hot_key_split_count(docs.sparkSession), math.ceil(total_bytes / shard_bytes)
    )
    sharded_docs = with_salted_hash(texts, "doc_id", "shard").withColumn(
        "shard", F.pmod("shard", num_shards)
    )
    passages = _verify_candidate_passages(
        _find_candidate_passages(sharded_docs, config), config.words
    )
    cleaned_docs = map_cogroups(
        sharded_docs,
        passages,
        "shard",
        lambda _, *groups: _remove_passages(*groups, config.words),
        _RESULT_SCHEMA,
    )
    return cleaned_docs.withColumn("text", F.col("text").cast("string"))


def _find_candidate_passages(
    sharded_docs: DataFrame, config: WindowConfig
) -> DataFrame:
    """Return each shard's distinct passages whose anchors are all repeated.

    Candidate windows are numbered consecutively within a shard; ``place`` is the index of a passage's first window.
    """
    doc_anchors = map_rows(
        sharded_docs.select("shard", "text"),
        lambda shard, text: (shard, config.anchor_occurrences(text.split())),
        "shard bigint, anchors array<bigint>",
    )
    anchors = doc_anchors.select("shard", F.explode("anchors").alias("anchor"))
    anchor_counts = anchors.groupBy("anchor").agg(
        F.count("*").alias("times"), F.min("shard").alias("shard")
    )

    def generate_candidates(shard: int, rows: Rows, singleton_rows: Rows) -> Rows:
        singleton_anchors = {anchor for (anchor,) in singleton_rows}
        passage_counts = Counter()
        for _, text in rows:
            words = text.split()
            distinct_anchors, anchor_indices = np.unique(
                config.anchors(words), return_inverse=True
            )
            is_repeated = np.array(
                [
                    anchor not in singleton_anchors
                    for anchor in distinct_anchors.tolist()
                ],
                bool,
            )[anchor_indices]
            for start, end in _find_true_runs(is_repeated):
                passage_counts[
                    b" ".join(words[start : end + config.words - 1]),
                    distinct_anchors[anchor_indices[start:end].min()],
                ] += 1
        offset = 0
        for (passage, min_anchor), occurrences in sorted(passage_counts.items()):
            yield shard, offset, passage, occurrences, min_anchor
            offset += passage.count(b" ") + 2 - config.words

    schema = (
        "shard bigint, place bigint, passage binary, times bigint, least_anchor bigint"
    )
    return map_cogroups(
        sharded_docs,
        anchor_counts.where("times = 1").select("shard", "anchor"),
        "shard",
        generate_candidates,
        schema,
    )


def _verify_candidate_passages(candidates: DataFrame, width: int) -> DataFrame:
    """Trim each shard's candidates to the passages in which every window is repeated."""

    def compute_fingerprints(
        shard: int, offset: int, passage: bytes, occurrences: int, _: int
    ) -> tuple:
        return (
            shard,
            offset,
            occurrences,
            *hash_ngrams(hash_words_128(passage.split()), width).view(np.int64).T,
        )

    def trim_passages(shard: int, passages: Rows, singleton_rows: Rows) -> Rows:
        singleton_offsets = np.sort(
            np.array([offset for (offset,) in singleton_rows], np.int64)
        )
        for offset, passage, *_ in passages:
            words = passage.split()
            is_repeated = np.ones(len(words) - width + 1, bool)
            first, last = np.searchsorted(
                singleton_offsets, [offset, offset + len(is_repeated)]
            )
            is_repeated[singleton_offsets[first:last] - offset] = False
            for start, end in _find_true_runs(is_repeated):
                yield shard, b" ".join(words[start : end + width - 1])

    # Co-locate similar passages so that partial aggregation combines most duplicate windows before the shuffle.
    rebalanced = candidates.hint("rebalance", "least_anchor")
    schema = "shard bigint, place bigint, times bigint, high array<bigint>, low array<bigint>"
    fingerprints = map_rows(rebalanced, compute_fingerprints, schema).select(
        "shard", "place", "times", "low", F.posexplode("high")
    )
    window_counts = fingerprints.groupBy("col", F.col("low")[F.col("pos")]).agg(
        F.sum("times").alias("times"),
        F.min("shard").alias("shard"),
        F.min(F.expr("place + pos")).alias("place"),
    )
    singleton_windows = window_counts.where("times = 1").select("shard", "place")
    return map_cogroups(
        rebalanced,
        singleton_windows,
        "shard",
        trim_passages,
        "shard bigint, passage binary",
    )


def _remove_passages(rows: Rows, passages: Rows, width: int) -> Rows:
    automaton = _PhraseAutomaton([passage for (passage,) in passages], width)
    for doc_id, text in rows:
        words = text.split()
        is_removed = automaton.covered(words)
        cleaned_text = b" ".join(compress(words, (~is_removed).tolist()))
        yield doc_id, len(words), is_removed.sum(), cleaned_text, list(
            _find_true_runs(is_removed)
        )


class _PhraseAutomaton:
    """An Aho-Corasick automaton over window-length phrases that cover the given passages.

    Transition lookup is a linear scan, so each word is encoded as two characters to keep the fan-out per state low.
    The first and second characters come from disjoint alphabets, so matches always start on a word boundary.
    """

    _FIRST_LETTERS = 64
    _UNKNOWN_WORD = chr(_FIRST_LETTERS) * 2

    def __init__(self, passages: list[bytes], width: int):
        tokenized_passages = [passage.split() for passage in passages]
        self._width = width
        self._spellings = {
            word: chr(word_id % self._FIRST_LETTERS)
            + chr(self._FIRST_LETTERS + word_id // self._FIRST_LETTERS)
            for word_id, word in enumerate(set(chain.from_iterable(tokenized_passages)))
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for words in tokenized_passages:
            encoded = self._spelt(words)
            for start in (*range(0, len(words) - width, width), len(words) - width):
                self._automaton.add_word(encoded[2 * start : 2 * (start + width)])
        self._automaton.make_automaton()

    def covered(self, words: list[bytes]) -> np.ndarray:
        """Return a boolean mask of the words covered by a phrase match."""
        mask = np.zeros(len(words), bool)
        if self._spellings:
            for last_char_index, _ in self._automaton.iter(self._spelt(words)):
                end = last_char_index // 2 + 1
                mask[end - self._width : end] = True
        return mask

    def _spelt(self, words: list[bytes]) -> str:
        return "".join(map(self._spellings.get, words, repeat(self._UNKNOWN_WORD)))


def _find_true_runs(mask: np.ndarray) -> Iterator[tuple[int, int]]:
    """Return the start and exclusive end of each run of True values."""
    padded = np.concatenate([[False], mask, [False]])
    boundaries = np.flatnonzero(padded[1:] != padded[:-1]).tolist()
    return zip(boundaries[::2], boundaries[1::2], strict=True)
