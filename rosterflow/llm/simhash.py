"""SimHash fingerprints of word windows and blocking keys for near-duplicate joins, entirely in Spark SQL.

SimHash: Charikar, STOC 2002. Multi-index hashing: Norouzi, Punjani and Fleet, CVPR 2012.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, combinations, count, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import large_array_literal

_INPUTS_PER_METHOD = 16
_COMPARISONS_PER_SHUFFLED_ROW = 1_000


def with_simhash(windows: DataFrame, max_width: int) -> DataFrame:
    """Add ``fingerprint``, the bitwise majority of the ``width`` word ``hashes`` beginning at index ``start``.

    A tree of full adders counts all 64 bit positions in parallel and compiles to straight-line code. The tree has
    2**k - 1 inputs, so the majority is the top bit of the count. Unused inputs alternate between all zeros and all ones.
    """
    column_names = (f"_plane{n}" for n in count())
    df, planes = windows, [[] for _ in range(max_width.bit_length())]
    for input_batch in batched(range(2 ** len(planes) - 1), _INPUTS_PER_METHOD):
        new_columns = {
            next(column_names): _vote_input_sql(index, max_width)
            for index in input_batch
        }
        planes[0] += new_columns
        while new_columns:
            select_exprs = (
                f"{new_columns.get(name, name)} AS {name}"
                for plane in planes
                for name in plane
            )
            df = df.selectExpr(*windows.columns, *select_exprs)
            planes, new_columns = _build_adder_layer(planes, column_names)
        # Spark codegen starts a new Java method at each generator. One method for the whole tree is too large to JIT.
        df = df.withColumn("_once", F.explode(F.array(F.lit(0))))
    return df.select(*windows.columns, F.col(planes[-1][0]).alias("fingerprint"))


def _vote_input_sql(index: int, max_width: int) -> str:
    padding = f"{-(index % 2)}L"
    return (
        f"if({index} < width, coalesce(get(hashes, start + {index}), 0L), {padding})"
        if index < max_width
        else padding
    )


def _build_adder_layer(
    planes: list[list[str]], column_names: Iterator[str]
) -> tuple[list[list[str]], dict[str, str]]:
    """Reduce every three columns of equal weight to a sum and a carry. Return the next bit planes and new columns' SQL."""
    next_planes = [plane[len(plane) // 3 * 3 :] for plane in planes]
    new_columns = {}
    for weight, plane in enumerate(planes):
        for a, b, c in zip(plane[::3], plane[1::3], plane[2::3], strict=False):
            sum_col = next(column_names)
            carry_col = next(column_names)
            new_columns |= {
                sum_col: f"{a} ^ {b} ^ {c}",
                carry_col: f"({a} & {b}) | ({c} & ({a} | {b}))",
            }
            next_planes[weight].append(sum_col)
            next_planes[weight + 1].append(carry_col)
    return next_planes, new_columns


@dataclass(frozen=True)
class HammingIndex:
    """Generates join keys that match all fingerprint pairs within Hamming distance ``radius``.

    Each of the ``blocks`` has a bit error threshold, chosen so that a pair exceeding every threshold must exceed the
    radius. The indexed side enumerates all values within each block's threshold, so the probe side needs only one key
    per block. Fewer, longer blocks need more index entries but produce fewer false positives.
    """

    radius: int = 9
    blocks: int = 5

    @property
    def entries_each(self) -> int:
        """The number of index entries per fingerprint."""
        return sum(
            _hamming_ball_size(num_bits, max_errors)
            for _, num_bits, max_errors in self._layout()
        )

    @property
    def meeting_rate(self) -> float:
        """The expected number of key collisions between two random fingerprints."""
        return sum(
            _hamming_ball_size(num_bits, max_errors) / 2**num_bits
            for _, num_bits, max_errors in self._layout()
        )

    def suited_to(self, num_queries: int, filed: int) -> "HammingIndex":
        """Return the index with this radius that minimizes the estimated shuffle join cost.

        ``num_queries`` and ``filed`` are the fingerprint counts on the probe side and the indexed side, respectively.
        """

        def estimate_cost(index: HammingIndex) -> float:
            shuffled_rows = num_queries * index.blocks + filed * index.entries_each
            return (
                shuffled_rows * _COMPARISONS_PER_SHUFFLED_ROW
                + num_queries * filed * index.meeting_rate
            )

        return min(
            (
                HammingIndex(self.radius, num_blocks)
                for num_blocks in range(1, self.radius + 2)
            ),
            key=estimate_cost,
        )

    def probes(self, fingerprint: str, namespace: str) -> Column:
        """Return a fingerprint's probe-side join keys, scoped to ``namespace`` (a small integer SQL expression)."""
        return F.array(
            *(
                _key(fingerprint, namespace, start_bit, num_bits)
                for start_bit, num_bits, _ in self._layout()
            )
        )

    def entries(self, fingerprint: str, namespace: str) -> Column:
        """Return a fingerprint's index-side join keys."""

        def build_neighbor_keys(
            start_bit: int, num_bits: int, max_errors: int
        ) -> Column:
            flip_masks = [
                sum(1 << bit for bit in positions)
                for n in range(max_errors + 1)
                for positions in combinations(range(num_bits), n)
            ]
            key = _key(fingerprint, namespace, start_bit, num_bits)
            return F.transform(
                large_array_literal(flip_masks, "bigint"),
                lambda mask: key.bitwiseXOR(mask),
            )

        return F.concat(*(build_neighbor_keys(*block) for block in self._layout()))

    def _layout(self) -> Iterator[tuple[int, int, int]]:
        """Yield each block's start bit, bit length and error threshold."""
        for n, (start_bit, end_bit) in enumerate(
            pairwise(64 * block // self.blocks for block in range(self.blocks + 1))
        ):
            yield start_bit, min(end_bit - start_bit, 32), (
                self.radius + 1 + n
            ) // self.blocks - 1


def _hamming_ball_size(num_bits: int, max_errors: int) -> int:
    return sum(math.comb(num_bits, n) for n in range(max_errors + 1))


def _key(fingerprint: str, namespace: str, start_bit: int, num_bits: int) -> Column:
    table_prefix = f"shiftleft(CAST({namespace} AS BIGINT) * 64 + {start_bit}, 32)"
    return F.expr(
        f"{table_prefix} | (shiftrightunsigned({fingerprint}, {start_bit}) & {2**num_bits - 1})"
    )
