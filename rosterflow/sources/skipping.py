"""Data skipping for key lookups in Parquet, using Spark's built-in writer options and predicate pushdown.

A table is hash-partitioned by key. Each row has a *locator*: its partition number followed by more bits of the hash.
Rows are sorted by locator into small row groups and smaller pages, so no two page ranges overlap. A row group's Bloom
filter rules out absent keys, such as the emails of new applicants, and its page index locates the rest.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cached_property, reduce
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import fits_broadcast
from rosterflow.sources.folders import COMPACT, find, materialize, write_table

LOCATOR = "_locator"
ROWS_PER_PAGE = 128
MOST_PUSHED_KEYS = 50_000

_HASH_BITS = 40
_ROWS_PER_GROUP = 32_768
_KEYS_PER_SCAN = 250
# Maximum 64-bit words in the ``prefilter_by_keys`` Bloom filter. The false positive rate is about 1/16 at 10M keys.
_SCREEN_WORDS = 1 << 20
_WRITER_OPTIONS = {
    **COMPACT,
    "parquet.block.row.count.limit": _ROWS_PER_GROUP,
    "parquet.page.row.count.limit": ROWS_PER_PAGE,
    f"parquet.enable.dictionary#{LOCATOR}": False,
    f"parquet.bloom.filter.enabled#{LOCATOR}": True,
    f"parquet.bloom.filter.expected.ndv#{LOCATOR}": _ROWS_PER_GROUP,
    # Each filter is probed with every key in a scan, so its false positive rate must be very low.
    f"parquet.bloom.filter.fpp#{LOCATOR}": 1e-5,
}
# Spark pushes individual IN-list values down to Parquet only up to this threshold, and page skipping depends on that.
_LONGEST_EXACT_LIST = "spark.sql.parquet.pushdown.inFilterThreshold"


def write_parts(rows: DataFrame, path: str, key: str, parts: int) -> None:
    """Write the rows to partition folders ``part=<n>of<parts>``, or unpartitioned if one partition is enough."""
    if parts > 1:
        partitioned = (
            _with_locator(rows, key, parts)
            .repartition("part")
            .sortWithinPartitions("part", LOCATOR)
        )
        write_table(partitioned, path, ["part"], _WRITER_OPTIONS)
    else:
        write_table(rows, path, options=COMPACT)


def prefilter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows matching the single-column ``keys``, plus some false positives, without shuffling ``rows``.

    The keys are broadcast as a Bloom filter of bounded size, so the false positive rate grows with the key count.
    """
    key_hash = F.xxhash64(
        F.col(keys.columns[0]).cast(rows.schema[keys.columns[0]].dataType)
    )
    one = F.lit(1).cast("bigint")
    word_index = F.pmod(key_hash, _SCREEN_WORDS)
    bit_positions = (
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (46, 52, 58)
    )
    mask = reduce(
        lambda a, b: a.bitwiseOR(b),
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )
    bloom = keys.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    might_contain = (F.col("_word") == word_index) & (
        F.col("_bits").bitwiseAND(mask) == mask
    )
    return rows.join(F.broadcast(bloom), might_contain, "left_semi")


def filter_by_keys(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return exactly the rows matching the single-column ``keys``. Very few non-matching rows are shuffled."""
    if fits_broadcast(keys) or fits_broadcast(rows):
        return rows.where(F.col(keys.columns[0]).isin(keys.distinct()))
    # Use an inner join, because Spark may reorder a semi join ahead of the Bloom prefilter.
    return (
        prefilter_by_keys(rows, keys)
        .join(keys.distinct(), keys.columns)
        .select(*rows.columns)
    )


class PartitionedTable:
    """A table written by ``write_parts``, listed once. ``read`` loads the given folders, including the locator column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        read: Callable[[list[str]], DataFrame],
        rows_per_part: int,
    ):
        self.spark = spark
        self.path = path
        self.read = read
        self.rows_per_part = rows_per_part
        self.folders = {
            folder.rpartition("=")[2]: folder for folder in find(spark, path, "part=*")
        }

    def around(self, keys: DataFrame) -> DataFrame:
        """Return a superset of the rows matching the single-column ``keys``.

        Each scan covers a few hundred keys and only their partitions, so a key costs at most one page per column. If the
        key count exceeds the table's page count or ``MOST_PUSHED_KEYS``, those partitions are read in full instead.
        """
        if not self.folders:
            return self.read([self.path])
        num_partitions = int(min(self.folders).rpartition("of")[2])
        locators_df = _with_locator(keys, keys.columns[0], num_partitions).select(
            "part", LOCATOR
        )
        max_keys = min(
            MOST_PUSHED_KEYS, num_partitions * self.rows_per_part // ROWS_PER_PAGE
        )
        if (
            len(locators := locators_df.distinct().take(max_keys + 1)) > max_keys
            or not self._has_locators
        ):
            return self._whole(
                {name for (name,) in locators_df.select("part").distinct().collect()}
            )
        scans = [
            self._whole({name for name, _ in chunk}).where(
                f"{LOCATOR} IN ({', '.join(f'{loc}L' for _, loc in chunk)})"
            )
            for chunk in batched(sorted(locators), _KEYS_PER_SCAN)
        ]
        with _in_filter_pushdown(self.spark):
            return materialize(union_by_name(*scans)) if scans else self.read([])

    @cached_property
    def _has_locators(self) -> bool:
        return LOCATOR in self.spark.read.parquet(min(self.folders.values())).columns

    def _whole(self, names: set[str]) -> DataFrame:
        return self.read(
            [self.folders[name] for name in sorted(names) if name in self.folders]
        )


def _with_locator(rows: DataFrame, key: str, parts: int) -> DataFrame:
    partition_id = F.pmod(F.xxhash64(key), parts)
    hash_bits = F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS)
    partition_name = F.concat(partition_id.cast("string"), F.lit(f"of{parts}"))
    return rows.withColumns(
        {
            "part": partition_name,
            LOCATOR: F.shiftleft(partition_id, _HASH_BITS) + hash_bits,
        }
    )


@contextmanager
def _in_filter_pushdown(spark: SparkSession) -> Iterator[None]:
    previous_threshold = spark.conf.get(_LONGEST_EXACT_LIST)
    spark.conf.set(_LONGEST_EXACT_LIST, _KEYS_PER_SCAN)
    try:
        yield
    finally:
        spark.conf.set(_LONGEST_EXACT_LIST, previous_threshold)
