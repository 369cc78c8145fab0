"""Document fingerprinting by consistent weighted sampling (Ioffe, ICDM 2010), implemented entirely in Spark SQL.

Each text is a bag of words weighted by term frequency. For every sample, each word draws r and c from Gamma(2, 1)
and b from Uniform(0, 1), seeded by the word alone. With t = floor(ln(weight) / r + b), the sample is the pair
(word, t) that minimises a = c / exp(r * (t - b + 1)). The probability that two texts match on a sample equals their
generalised Jaccard similarity: the sum of the minimum weights divided by the sum of the maximum weights.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.llm.columns import words
from rosterflow.operators.frames import with_column_no_pushdown, union_by_name
from rosterflow.sources.folders import materialize

_HEX_PER_SAMPLE = 4
_SAMPLE_BITS = 4 * _HEX_PER_SAMPLE
# Each candidate updates every minimum in its group: smaller groups aggregate faster, larger ones shuffle fewer rows.
_SAMPLES_PER_GROUP = 8

# A text's minimum a is exponentially distributed with rate equal to its total weight, so it exceeds this multiple of
# its mean with probability 2e-9. Words provably above this cutoff are pruned before computing any logarithms.
# If pruning leaves a sample with no candidates, the text is retried with a higher cutoff, so every sample is exact.
_HORIZON = 20.0
_WIDENING = 16


def fingerprint_documents(
    docs: DataFrame, keys: Sequence[str] = ("doc_id",), samples: int = 64
) -> DataFrame:
    """Return each document's ``keys`` and the ``fingerprint`` of its ``text``, with four hex digits per sample.

    Only aggregated samples are shuffled, never words. Null texts, empty texts and texts with no words share one
    fingerprint. Long texts are not truncated. Rows are deduplicated on keys and text, and null keys are treated as
    regular values. Empty input returns no rows. Other columns are ignored.
    """
    key_aliases = [f"key{n}" for n in range(len(keys))]
    texts = (
        docs.select(*keys, "text")
        .toDF(*key_aliases, "text")
        .withColumn("text_hash", F.xxhash64("text"))
    )
    completed, cutoff = [], _HORIZON
    while True:
        fingerprints = materialize(
            _compute_fingerprints(texts, [*key_aliases, "text_hash"], samples, cutoff)
        )
        completed.append(fingerprints.where(F.isnotnull("fingerprint")))
        if (incomplete := fingerprints.where(F.isnull("fingerprint"))).isEmpty():
            return (
                union_by_name(*completed).drop("text_hash").toDF(*keys, "fingerprint")
            )
        texts = texts.join(
            materialize(incomplete.select("text_hash").distinct()),
            "text_hash",
            "left_semi",
        )
        cutoff *= _WIDENING


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate generalised Jaccard similarity as the fraction of matching samples in two fingerprints."""
    starts = F.sequence(F.lit(1), F.length(left), F.lit(_HEX_PER_SAMPLE))
    left_bytes = left.cast("binary")
    right_bytes = right.cast("binary")
    width = F.lit(_HEX_PER_SAMPLE)
    matches = F.filter(
        starts,
        lambda start: F.substr(left_bytes, start, width)
        == F.substr(right_bytes, start, width),
    )
    return F.size(matches) / F.size(starts)


def _compute_fingerprints(
    texts: DataFrame, keys: Sequence[str], samples: int, cutoff: float
) -> DataFrame:
    """Return each text's ``fingerprint``, or null if any sample has no candidate below the cutoff."""
    candidates = _draw_sample_candidates(_weighted_terms(texts, cutoff), samples)
    min_draws = F.array(
        *(
            F.expr(f"min(if(sample = {n}, draw, NULL))")
            for n in range(_SAMPLES_PER_GROUP)
        )
    )
    sampled = candidates.groupBy(*keys, "first_sample").agg(min_draws.alias("winners"))

    def to_hex(draw: Column) -> Column:
        return F.lpad(F.lower(F.hex(draw % 2**_SAMPLE_BITS)), _HEX_PER_SAMPLE, "0")

    sorted_groups = F.sort_array(F.collect_list(F.struct("first_sample", "winners")))
    ordered_draws = F.flatten(
        F.transform(
            sorted_groups,
            lambda group: F.slice(group.winners, 1, samples - group.first_sample),
        )
    )
    encoded = sampled.groupBy(*keys).agg(
        F.array_join(F.transform(ordered_draws, to_hex), "").alias("digits")
    )
    is_complete = F.length("digits") == samples * _HEX_PER_SAMPLE
    return encoded.select(
        *keys, F.when(is_complete, F.col("digits")).alias("fingerprint")
    )


def _weighted_terms(texts: DataFrame, cutoff: float) -> DataFrame:
    """Return a row per distinct word per text, counted by an in-row sort. Texts with no words get one placeholder."""
    hashes = F.sort_array(F.transform(words(), lambda word: F.xxhash64(word)))
    hashed = with_column_no_pushdown(texts, "hashes", hashes).drop("text")
    run_bounds_sql = "filter(sequence(0, size(hashes)), n -> n = 0 OR NOT get(hashes, n) <=> get(hashes, n - 1))"
    runs = with_column_no_pushdown(
        hashed, "bounds", F.expr(f"if(size(hashes) = 0, array(0, 1), {run_bounds_sql})")
    )
    return (
        runs.withColumn("run", F.expr("explode(sequence(1, size(bounds) - 1))"))
        .withColumns(
            {
                "term": F.expr("coalesce(get(hashes, bounds[run - 1]), 0)"),
                "weight": F.expr(
                    "CAST(coalesce(bounds[run] - bounds[run - 1], 1) AS DOUBLE)"
                ),
                "rate": F.expr(f"greatest(size(hashes), 1) * {1 / cutoff}D"),
                "is_first": F.col("run") == 1,
            }
        )
        .drop("hashes", "bounds", "run")
    )


def _bits_to_fraction(bits: Column, low: int, width: int) -> Column:
    return F.shiftrightunsigned(bits, low).bitwiseAND(2**width - 1) * 2.0**-width


def _draw_sample_candidates(terms: DataFrame, samples: int) -> DataFrame:
    """Return the candidates for sample ``first_sample + sample``. Each is packed into an integer ``draw``, with ``a``
    in the high bits and a hash of (word, t) in the low bits.

    A Gamma(2, 1) variable is the negative log of the product of two uniform variables. One hash supplies the high bits
    of all four uniforms, which is enough to prune most words; a second hash supplies the remaining bits.
    """
    seeds_sql = ", ".join(
        f"xxhash64(term ^ (first_sample + {n}))" for n in range(_SAMPLES_PER_GROUP)
    )
    groups = terms.withColumn(
        "first_sample",
        F.expr(f"explode(sequence(0, {samples - 1}, {_SAMPLES_PER_GROUP}))"),
    )
    seeded_terms = groups.selectExpr(
        "*", f"posexplode(array({seeds_sql})) AS (sample, seed)"
    )

    seed, r, t = F.col("seed"), F.col("r"), F.col("t")
    coarse_u = [_bits_to_fraction(seed, 16 * n, 16) for n in range(4)]
    u = [
        coarse + (_bits_to_fraction(F.xxhash64(seed), 11 * n, 11) + 2.0**-12) * 2.0**-16
        for n, coarse in enumerate(coarse_u)
    ]
    b = _bits_to_fraction(F.xxhash64(seed), 44, 20)

    # Loose bound: with x = exp(-r) and y = exp(-c), c >= 1 - y and the denominator of a is at most weight / x.
    x = coarse_u[0] * coarse_u[1]
    y = (coarse_u[2] + 2.0**-16) * (coarse_u[3] + 2.0**-16)
    passes_loose_bound = (1 - y) * x * F.col("rate") < F.col("weight")
    # Tighter bound: c >= 2 (1 - y) / (1 + y). At weight 1, a = c * x / x**b, and z**b <= 1 - b (1 - z).
    fourth_root = F.sqrt(F.sqrt(2 * (1 - y) / (1 + y) * x * F.col("rate")))
    passes_tight_bound = (F.col("weight") > 1) | (
        fourth_root < 1 - b * (1 - F.sqrt(F.sqrt(x)))
    )
    # Always keep one sentinel row per text so that texts with no candidates are not dropped.
    is_sentinel = F.col("is_first") & (F.col("first_sample") + F.col("sample") == 0)
    candidates = seeded_terms.where(
        F.when(is_sentinel, True).when(passes_loose_bound, passes_tight_bound)
    )

    quantised = candidates.withColumn("r", -F.log(u[0] * u[1])).withColumn(
        "t", F.when(F.col("weight") > 1, F.floor(F.log("weight") / r + b)).otherwise(0)
    )
    ranked = with_column_no_pushdown(
        quantised, "rank", -F.log(u[2] * u[3]) * F.exp(-r * (t - b + 1)) * F.col("rate")
    )
    sample_hash = F.pmod(F.xxhash64(seed, t), 2**_SAMPLE_BITS)
    draw = F.when(
        F.col("rank") < 1,
        F.floor(F.col("rank") * 2.0**32) * 2**_SAMPLE_BITS + sample_hash,
    )
    return ranked.where((F.col("rank") < 1) | is_sentinel).withColumn("draw", draw)
