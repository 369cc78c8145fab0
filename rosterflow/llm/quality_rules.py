"""Deterministic, single-pass document quality checks based on simple counts and a likelihood ratio."""

from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import astuple, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.llm.columns import pack_row, unpack_row, utf8
from rosterflow.llm.hashing import hash_ngrams, hash_words_64
from rosterflow.llm.likelihood_ratio import LikelihoodRatio
from rosterflow.llm.tasks import map_rows

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_METRICS_SCHEMA = ", ".join(
    [*(f"{name} bigint" for name in COUNT_COLUMNS), "score double"]
)
_SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
_UNCOUNTED_BYTES = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A document fails if it has fewer than ``min_words`` words, or if over ``max_repeat_percent``
    percent of them are in repeated n-grams of ``window_words`` words. Otherwise it is kept unless its score, in nats
    per n-gram, is more than ``margin`` below the model's floor.
    """

    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30
    margin: float = 0.1


def apply_quality_rules(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed`` (failed a count-based rule), ``kept`` and ``score``.

    The counts cover words, code points in words, the symbols ``#*$%&|<>``, non-blank lines that duplicate an earlier
    line, and words in repeated n-grams.

    Null or empty text gets 0 for its counts and score, and long text is not truncated. Values exactly at a threshold
    pass. Duplicate rows and rows with a null id are preserved. Empty input returns no rows. Other columns are ignored.
    No shuffle is required.
    """
    metrics_fn = _make_metrics_fn(docs.sparkSession, model, rules)
    texts = docs.select(F.col("doc_id").cast("bigint"), utf8())
    metrics = map_rows(
        texts,
        lambda doc_id, text: (doc_id, *metrics_fn(text)),
        f"doc_id bigint, {_METRICS_SCHEMA}",
    )
    return _with_quality_flags(metrics, model, rules).select(
        "doc_id", *COUNT_COLUMNS, "base_failed", "kept", "score"
    )


def filter_by_quality_rules(
    docs: DataFrame, model: LikelihoodRatio, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Keep the rows that ``apply_quality_rules`` marks as ``kept``, preserving all columns regardless of name.

    Each row is evaluated on its own full text, so ids may be null or repeated, and duplicates get the same result. Null
    or empty text fails the minimum word count, and values exactly at a threshold pass. Empty input returns no rows. No
    shuffle is required.
    """
    metrics_fn = _make_metrics_fn(docs.sparkSession, model, rules)
    metrics_type = pa.struct(
        dict.fromkeys(COUNT_COLUMNS, pa.int64()) | {"score": pa.float64()}
    )

    def compute_batch_metrics(texts: pa.Array) -> pa.Array:
        return pa.array([metrics_fn(text.as_py()) for text in texts], metrics_type)

    metrics = docs.select(
        pack_row(docs),
        F.inline(F.array(F.arrow_udf(compute_batch_metrics, _METRICS_SCHEMA)(utf8()))),
    )
    return unpack_row(_with_quality_flags(metrics, model, rules).where("kept"))


def _make_metrics_fn(
    spark: SparkSession, model: LikelihoodRatio, rules: QualityRules
) -> Callable[[bytes], tuple]:
    """Broadcast the model and return a function that computes a text's counts and score on the executors."""
    broadcast_model = spark.sparkContext.broadcast(astuple(model))

    def compute_metrics(text: bytes) -> tuple:
        words = text.split()
        lines = [line for line in text.split(b"\n") if line.strip()]
        hashes = hash_words_64(words)
        return (
            len(words),
            len(text.translate(None, _UNCOUNTED_BYTES)),
            len(text) - len(text.translate(None, _SYMBOLS)),
            len(lines) - len(set(lines)),
            _count_words_in_repeats(words, hashes, rules.window_words),
            LikelihoodRatio(*broadcast_model.value).score(text, hashes),
        )

    return compute_metrics


def _with_quality_flags(
    metrics: DataFrame, model: LikelihoodRatio, rules: QualityRules
) -> DataFrame:
    n_words = F.col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    should_keep = ~base_failed & (F.col("score") >= model.floor - rules.margin)
    return metrics.withColumns({"base_failed": base_failed, "kept": should_keep})


def _count_words_in_repeats(
    words: Sequence[bytes], hashes: np.ndarray, ngram_size: int
) -> int:
    """Count the words covered by repeated n-grams. Candidates are found by hash, then verified by comparing words."""
    if len(words) <= ngram_size:
        return 0
    ngram_hashes = hash_ngrams(hashes, ngram_size)
    sorted_hashes = np.sort(ngram_hashes)
    if not len(
        dup_hashes := sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
    ):
        return 0
    candidates = {
        i: tuple(words[i : i + ngram_size])
        for i in np.flatnonzero(np.isin(ngram_hashes, dup_hashes)).tolist()
    }
    ngram_counts = Counter(candidates.values())
    starts = [i for i, ngram in candidates.items() if ngram_counts[ngram] > 1]
    return int(np.minimum(np.diff(starts, append=len(words)), ngram_size).sum())
