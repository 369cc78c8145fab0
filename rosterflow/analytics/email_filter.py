"""A blocked Bloom filter of member emails, for confirming that an address is unused without reading the member table.

The filter is stored as a table with one row per block, so it can scale beyond a single machine. Each email
hashes to one block and sets two bits in each of that block's words. At 16 emails per block, this uses 2.5 bytes
per member and has a false positive rate of about 1 in 500.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.skew import skew_join

_WORDS = ("word_0", "word_1", "word_2", "word_3")
_EMAILS_PER_BLOCK = 16
_BLOCKS_PER_FILE = 1_000_000


def build_email_bloom_filter(members: DataFrame) -> DataFrame:
    """Build the filter from all stored emails without normalizing them. Each row has the block count in ``blocks``."""
    num_blocks = members.count() // _EMAILS_PER_BLOCK + 1
    words = (F.bit_or(_bit_mask(word)).alias(word) for word in _WORDS)
    populated_blocks = members.groupBy(_block_index(num_blocks).alias("block")).agg(
        *words
    )
    return populated_blocks.withColumn("blocks", F.lit(num_blocks)).repartition(
        num_blocks // _BLOCKS_PER_FILE + 1, "block"
    )


def probe_email_bloom_filter(
    lookups: DataFrame, email_filter: DataFrame, id_col: str = "check_id"
) -> DataFrame:
    """Add ``maybe_taken`` to rows with a cleaned ``email``. There are no false negatives."""
    first_row = email_filter.select("blocks").first()
    num_blocks = first_row["blocks"] if first_row else 1
    probes = skew_join(
        lookups.withColumn("block", _block_index(num_blocks)),
        email_filter,
        ["block"],
        spread_by=[id_col],
    )
    all_bits_set = F.isnotnull("blocks")
    for word in _WORDS:
        all_bits_set &= _bit_mask(word).bitwiseAND(F.bitwise_not(word)) == 0
    return probes.select(*lookups.columns, all_bits_set.alias("maybe_taken"))


def _block_index(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("email"), F.lit(num_blocks))


def _bit_mask(word: str) -> Column:
    first_bit, second_bit = (
        F.call_function(
            "shiftleft",
            F.lit(1).cast("bigint"),
            F.pmod(F.hash(F.lit(f"{word}/{bit}"), "email"), 64),
        )
        for bit in range(2)
    )
    return first_bit.bitwiseOR(second_bit)
