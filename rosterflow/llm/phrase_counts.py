"""Exact word and short-phrase counts per language. Tasks pre-aggregate a few megabytes at a time before the shuffle.

Texts are lowercased (ASCII only) and split into segments at punctuation and line breaks. Phrases never span segments.
"""

import string
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import text_or_empty

UNKNOWN_LANGUAGE = "und"

_ENDS_A_PIECE = ".,;:!?\n\x0b\x0c\r"
_NORMALISED = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_ENDS_A_PIECE}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_ENDS_A_PIECE),
)
_BYTES_AT_ONCE = 4 << 20
_BYTES_PER_BUCKET = 2 << 20
_COUNTS_AT_ONCE = 1 << 20
# A phrase hash is a sum of checksums weighted by these factors, modulo a prime, so Spark and NumPy get the same value.
_FACTORS = (715_827_883, 433_494_437, 179_424_673)
_PRIME = 2**31 - 1


class TokenizedText(NamedTuple):
    """A tokenized chunk of text in one language: each word's ``vocabulary`` index, its checksum, and whether the next
    word is in the same segment (``joined``).
    """

    lang: str
    vocabulary: pa.Array
    ids: np.ndarray
    checksums: np.ndarray
    joined: np.ndarray

    def pair_hashes(self) -> np.ndarray:
        """Return the ``pair_hash`` of every pair of adjacent words."""
        return self._hashes(np.arange(len(self.joined)), 2)

    def counted(
        self, starts: np.ndarray, length: int, num_buckets: int
    ) -> pa.RecordBatch:
        """Count the phrases of ``length`` words that begin at ``starts``, returning one row per hash bucket."""
        keys = self.ids[starts]
        for offset in range(1, length):
            composite_keys = keys * len(self.vocabulary) + self.ids[starts + offset]
            keys = (
                pc.dictionary_encode(composite_keys).indices.to_numpy().astype(np.int64)
            )
        counts = np.bincount(keys)
        phrase_starts = np.empty(len(counts), np.int64)
        phrase_starts[keys] = starts
        order = np.argsort(
            bucket_ids := (self._hashes(phrase_starts, length) % num_buckets).astype(
                np.int32
            )
        )
        bucket_starts = np.flatnonzero(np.diff(bucket_ids[order], prepend=-1))
        words = (
            self.vocabulary.take(self.ids[phrase_starts[order] + offset])
            for offset in range(length)
        )
        phrases = pc.binary_join_element_wise(*words, " ")
        bounds = np.append(bucket_starts, len(order)).astype(np.int32)
        return pa.record_batch(
            {
                "lang": pa.repeat(self.lang, len(bucket_starts)),
                "bucket": bucket_ids[order[bucket_starts]],
                "phrases": pc.binary_join(
                    pa.ListArray.from_arrays(bounds, phrases), "\n"
                ),
                "counts": pa.ListArray.from_arrays(
                    bounds, counts[order].astype(np.int32)
                ),
            }
        )

    def _hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        terms = (
            self.checksums[starts + offset] * _FACTORS[offset]
            for offset in range(length)
        )
        return sum(terms, zlib.crc32(self.lang.encode())) % _PRIME


def pair_hash(lang: str, first: str, second: str) -> Column:
    """Hash a bigram and its language to an integer between 0 and 2**31."""
    return (
        F.crc32(first) * _FACTORS[0] + F.crc32(second) * _FACTORS[1] + F.crc32(lang)
    ) % _PRIME


class PhraseCounter:
    """Aggregates (``lang``, ``text``) rows into (``lang``, ``phrase``, ``count``), dropping counts below ``min_count``.

    Most phrases occur once, and the overhead of a row per phrase would far exceed its few bytes, so partial counts are
    shuffled as one row per hash bucket. One bucket per few megabytes of text bounds the distinct phrases in each.
    """

    def __init__(self, docs: DataFrame, min_count: int):
        lang = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
        self.texts = docs.select(
            F.make_valid_utf8(lang), F.make_valid_utf8(text_or_empty()).cast("binary")
        )
        self.min_count = min_count
        (total_bytes,) = docs.agg(
            F.zeroifnull(F.sum(F.octet_length(text_or_empty())))
        ).first()
        self.buckets = total_bytes // _BYTES_PER_BUCKET + 1

    def words_and_pairs(self) -> DataFrame:
        """Count unigrams and bigrams. Rows with an empty phrase sum to the language's total word count."""
        return self._summed(
            lambda tokens: {
                1: np.arange(len(tokens.ids)),
                2: np.flatnonzero(tokens.joined),
            }
        )

    def triples(self, predicate: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
        """Count the trigrams selected by ``predicate``, which receives the hashes of consecutive bigrams."""
        return self._summed(
            lambda tokens: {
                3: np.flatnonzero(
                    tokens.joined[:-1]
                    & tokens.joined[1:]
                    & predicate(tokens.pair_hashes())
                )
            }
        )

    def _summed(
        self, starts_by_length: Callable[[TokenizedText], dict[int, np.ndarray]]
    ) -> DataFrame:
        num_buckets = self.buckets
        min_count = self.min_count

        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for tokens in starmap(_tokenize, _batch_by_language(batches)):
                for length, starts in starts_by_length(tokens).items():
                    yield tokens.counted(starts, length, num_buckets)

        def aggregate_bucket(
            partials: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first = next(partials)
            totals = _merge_partial_counts(chain([first], partials))
            unigram_counts = totals["count"].filter(
                pc.invert(pc.match_substring(totals["phrase"], " "))
            )
            word_total = pa.table(
                {"phrase": [""], "count": [pc.sum(unigram_counts, min_count=0)]}
            )
            result = pa.concat_tables(
                [
                    totals.filter(pc.greater_equal(totals["count"], min_count)),
                    word_total,
                ]
            )
            yield from result.add_column(
                0, "lang", pa.repeat(first["lang"][0], len(result))
            ).to_batches()

        partials = self.texts.mapInArrow(
            count_partition,
            "lang string, bucket int, phrases string, counts array<int>",
        )
        totals = partials.groupBy("lang", "bucket").applyInArrow(
            aggregate_bucket, "lang string, phrase string, count bigint"
        )
        return totals.where("count > 0")


def _merge_partial_counts(partials: Iterable[pa.RecordBatch]) -> pa.Table:
    """Sum one bucket's partial counts into a ``count`` per ``phrase``.

    A common word has a partial count from every chunk of the corpus. Merging incrementally keeps memory proportional
    to the bucket's distinct phrases rather than to the corpus size.
    """
    tables = []
    num_rows = 0
    max_rows = _COUNTS_AT_ONCE
    for batch in partials:
        phrases = pc.list_flatten(pc.split_pattern(batch["phrases"], "\n"))
        tables.append(
            pa.table(
                {
                    "phrase": phrases,
                    "count": pc.list_flatten(batch["counts"]).cast(pa.int64()),
                }
            )
        )
        if (num_rows := num_rows + len(phrases)) > max_rows:
            tables = [_merged(tables)]
            num_rows = len(tables[0])
            max_rows = max(max_rows, 2 * len(tables[0]))
    return _merged(tables)


def _merged(counts: list[pa.Table]) -> pa.Table:
    totals = (
        pa.concat_tables(counts)
        .group_by("phrase", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return totals.rename_columns({"count_sum": "count"})


def _batch_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, bytes]]:
    """Yield newline-joined texts per language, flushing the largest buffer when the total exceeds the size limit."""
    buffers = defaultdict(list)
    sizes = Counter()
    total_bytes = 0
    for batch in batches:
        for lang, text in zip(
            batch.column(0).to_pylist(), batch.column(1), strict=True
        ):
            buffers[lang].append(text := text.as_py())
            sizes[lang] += len(text) + 1
            if (total_bytes := total_bytes + len(text) + 1) > _BYTES_AT_ONCE:
                largest_lang = max(sizes, key=sizes.get)
                total_bytes -= sizes.pop(largest_lang)
                yield largest_lang, b"\n".join(buffers.pop(largest_lang))
    yield from ((lang, b"\n".join(texts)) for lang, texts in buffers.items())


def _tokenize(lang: str, text: bytes) -> TokenizedText:
    text = text.translate(_NORMALISED)
    codes = np.frombuffer(text, np.uint8)
    is_break = codes == ord("\n")
    word_bounds = np.flatnonzero(
        np.diff(~is_break & (codes != ord(" ")), prepend=False, append=False)
    )
    starts, ends = word_bounds[::2], word_bounds[1::2]
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(starts), pa.py_buffer(offsets), pa.py_buffer(text.translate(None, b" \n"))
    )
    continues_segment = np.ones(len(starts) + 1, bool)
    continues_segment[np.searchsorted(starts, np.flatnonzero(is_break))] = False
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    ids = encoded.indices.to_numpy().astype(np.int64)
    checksums = np.fromiter(
        map(zlib.crc32, vocabulary.view(pa.binary()).to_numpy(zero_copy_only=False)),
        np.int64,
    )
    return TokenizedText(lang, vocabulary, ids, checksums[ids], continues_segment[1:-1])
