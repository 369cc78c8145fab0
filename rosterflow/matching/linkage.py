"""Unsupervised record linkage: identify records from any channel that refer to the same person.

Each agreement level is defined as equality on a key. The pairs that meet or exceed an agreement pattern can therefore
be counted from group sizes, covering all pairs without enumerating them. A model fitted to those counts determines
which patterns indicate a match, and each such pattern becomes a join key for linking records.

Agreement on a frequent value is down-weighted. A mailbox associated with many names is either one person with that
many aliases, or a placeholder. Each name beyond a pair's own two therefore multiplies the odds by the learned
probability of one more alias, as does each additional mailbox for a name or birth date. No values are dropped, and
there is no hard frequency cutoff.

Counting needs only hashes of the values, and a value unique to one record produces no pairs. Only records that may
share a linking key are therefore compared as strings.
"""

import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.functions import identity
from rosterflow.functions.checks import first_matching_label
from rosterflow.matching import match_model
from rosterflow.matching.components import connected_components, edges_by_shared_keys
from rosterflow.matching.edits import symmetrise_pairs, find_one_edit_pairs
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import skew_join
from rosterflow.sources.folders import materialize

# Comparison keys for each field, from loosest to strictest. Agreement on a key implies agreement on all earlier keys.
AGREEMENT_KEYS = {
    "email": ("likely_mailbox", "mailbox"),
    "name": ("likely_name", "name", "whole_name"),
    "birth_date": ("born",),
}
_KEYS = tuple(key for keys in AGREEMENT_KEYS.values() for key in keys)
_SPELLED_KEYS = ("mailbox", "name")
_LEVELS = tuple(2 + len(keys) for keys in AGREEMENT_KEYS.values())

# Value frequency columns, each mapped to (fields to group by, field whose distinct values are counted).
_USERS = {
    "mailbox_users": (("email",), "name"),
    "name_users": (("name",), "email"),
    "birthday_users": (("birth_date",), "email"),
    "person_users": (("name", "birth_date"), "email"),
}
# Pair counts use fixed-point integer weights. A record with rare values gets the full weight.
_WEIGHT_BITS = 20
_FULL_WEIGHT = 1 << _WEIGHT_BITS

_PLAIN_LETTERS = {
    letter: parts[0]
    for letter in map(chr, range(0xC0, 0x250))
    if letter.islower() and len(parts := unicodedata.normalize("NFD", letter)) > 1
}


@dataclass(frozen=True)
class LinkageResult:
    """Records with their resolved ``person_id``, and the fitted statistics for each agreement pattern."""

    people: DataFrame
    patterns: DataFrame


def link_people(
    sources: Mapping[str, DataFrame], threshold: float = 0.9
) -> LinkageResult:
    """Link records that refer to the same person.

    ``sources`` maps source names to DataFrames with ``record_id``, ``email``, ``full_name`` and ``date_of_birth``.
    """
    all_records = union_by_name(
        *(
            _normalise_records(rows).withColumn("source", F.lit(source))
            for source, rows in sources.items()
        )
    )
    records = materialize(
        all_records.withColumn("row", F.monotonically_increasing_id())
    )
    corrections = _find_spelling_corrections(records)
    hashes = records.select(
        "row", "source", *map(_hash_or_null, ["mailbox", "name", "whole_name", "born"])
    )
    corrected_hashes = _with_canonical_spellings(
        hashes, corrections.select(*map(_hash_or_null, corrections.columns))
    )
    features = materialize(_with_value_frequencies(materialize(corrected_hashes)))

    pair_counts = (
        match_model.cumulative_to_exact_counts(_count_cumulative_pairs(features))
        / _FULL_WEIGHT**2
    ).astype(float)
    log_odds = match_model.match_log_odds(pair_counts)
    link_margins = match_model.compute_link_margins(log_odds, pair_counts, threshold)
    missing_field_margins = match_model.compute_missing_field_margins(
        log_odds, link_margins, threshold
    )
    disagreement_costs = dict(
        zip(
            AGREEMENT_KEYS,
            match_model.compute_disagreement_costs(log_odds, pair_counts),
            strict=True,
        )
    )

    def is_linkable(pattern: match_model.Pattern, margin: float) -> Column:
        return _is_match_candidate(pattern) & (
            _frequency_penalty(pattern, disagreement_costs) <= margin
        )

    def build_linking_key(pattern: match_model.Pattern, margin: float) -> Column:
        return F.when(is_linkable(pattern, margin), _pattern_key(pattern))

    nodes = records.withColumn("node", F.concat_ws(":", "source", "record_id"))
    linkable = features.where(
        reduce(
            or_,
            (
                is_linkable(*rule)
                for rule in (link_margins | missing_field_margins).items()
            ),
            F.lit(False),
        )
    )
    string_keys = nodes.drop(
        "email", "full_name", "date_of_birth", "source", "record_id"
    )
    candidates = materialize(string_keys.join(linkable.drop("source", *_KEYS), "row"))
    candidates = materialize(_with_canonical_spellings(candidates, corrections))
    keys = [build_linking_key(*rule) for rule in link_margins.items()] or [
        F.col("node")
    ]
    one_sided = [
        (build_linking_key(pattern, margin), _lacks_pattern_fields(pattern))
        for pattern, margin in missing_field_margins.items()
    ]
    components = connected_components(
        edges_by_shared_keys(candidates, "node", keys, one_sided)
    )
    people = nodes.join(components, "node", "left").select(
        "source",
        "record_id",
        "email",
        "full_name",
        "date_of_birth",
        F.coalesce("root", "node").alias("person_id"),
    )
    levels = {
        f"{field}_level": level.ravel()
        for field, level in zip(AGREEMENT_KEYS, np.indices(_LEVELS), strict=True)
    }
    pattern_stats = {
        "pairs": pair_counts.ravel(),
        "match_probability": match_model.probabilities(log_odds).ravel(),
    }
    return LinkageResult(
        people, records.sparkSession.createDataFrame(pa.table(levels | pattern_stats))
    )


def _normalise_records(rows: DataFrame) -> DataFrame:
    """Add the comparison keys: the canonical mailbox, the birth date as a string, and two name keys.

    The name keys hold the first and last name tokens, and all tokens. Both are sorted, with accents removed.
    """
    cleaned = rows.withColumns(
        {
            "email": identity.clean_email("email"),
            "full_name": identity.clean_name("full_name"),
        }
    )
    valid_name = F.when(
        first_matching_label(identity.name_checks("full_name")) == codes.OK,
        F.lower("full_name"),
    )
    unaccented_name = F.translate(
        valid_name, "".join(_PLAIN_LETTERS), "".join(_PLAIN_LETTERS.values())
    )
    tokenised = cleaned.withColumn(
        "words", F.regexp_extract_all(unaccented_name, F.lit(r"[\p{L}\p{M}]+"), 0)
    )
    first_and_last = F.sort_array(
        F.array(F.get("words", 0), F.try_element_at("words", F.lit(-1)))
    )
    return tokenised.select(
        F.col("record_id").cast("string"),
        "email",
        "full_name",
        "date_of_birth",
        F.when(
            identity.is_valid_email("email"), identity.canonical_mailbox("email")
        ).alias("mailbox"),
        F.nullif(F.array_join(first_and_last, " "), F.lit("")).alias("name"),
        F.when(
            F.size("words") > 0,
            F.array_join(F.concat(first_and_last, F.sort_array("words")), " "),
        ).alias("whole_name"),
        F.col("date_of_birth").cast("string").alias("born"),
    )


def _hash_or_null(name: str) -> Column:
    return F.when(F.isnotnull(name), F.xxhash64(name)).alias(name)


def _with_value_frequencies(records: DataFrame) -> DataFrame:
    """Add the ``_USERS`` frequency columns, and flags for whether another record shares each value.

    Frequencies have a floor of 2, because a pair itself accounts for two distinct values.
    """
    enriched = records
    for name, (fields, counted_field) in _USERS.items():
        group_keys = [AGREEMENT_KEYS[field][0] for field in fields]
        agg_exprs = F.count_distinct(AGREEMENT_KEYS[counted_field][0]).alias(
            name
        ), F.count("*").alias("holders")
        frequencies = (
            records.dropna(subset=group_keys)
            .groupBy(*group_keys)
            .agg(*agg_exprs)
            .where("holders > 1")
            .drop("holders")
        )
        enriched = skew_join(
            enriched,
            materialize(frequencies),
            group_keys,
            spread_by=["row"],
            counted_in=records,
        )
        enriched = enriched.withColumns(
            {f"{name}_shared": F.isnotnull(name), name: F.greatest(name, F.lit(2))}
        )
    return enriched


def _is_match_candidate(pattern: match_model.Pattern) -> Column:
    """Check that a record has the pattern's required fields, and that no value it must agree on is unique to it."""
    levels = dict(zip(AGREEMENT_KEYS, pattern, strict=True))
    not_null_checks = [
        F.isnotnull(AGREEMENT_KEYS[field][max(level - 2, 0)])
        for field, level in levels.items()
        if level
    ]
    shared_checks = [
        F.col(f"{name}_shared")
        for name, (fields, _) in _USERS.items()
        if min(map(levels.get, fields)) > 1
    ]
    return reduce(and_, shared_checks + not_null_checks, F.lit(True))


def _frequency_penalty(
    pattern: match_model.Pattern, disagreement_costs: Mapping[str, float]
) -> Column:
    """Return a record's log-odds penalty for a pattern: the lower of its mailbox and (name, birth date) penalties.

    A name or birth date alone does not identify a person, so it cannot compensate for a frequent mailbox.
    """
    agreeing_fields = {
        field for field, level in zip(AGREEMENT_KEYS, pattern, strict=True) if level > 1
    }
    costs = {
        name: disagreement_costs[counted_field]
        for name, (fields, counted_field) in _USERS.items()
        if agreeing_fields.issuperset(fields)
    }
    frequency_columns = [
        name for name in ("mailbox_users", "person_users") if name in costs
    ] or costs
    return F.array_min(
        F.array(*((F.col(name) - 2) * costs[name] for name in frequency_columns))
    )


def _find_spelling_corrections(records: DataFrame) -> DataFrame:
    """Map each mailbox or name that has a near-duplicate to the most frequent spelling within edit distance 1."""
    spellings = records.select(
        F.explode(F.array(*_SPELLED_KEYS)).alias("spelling")
    ).dropna()
    spelling_counts = materialize(spellings.groupBy("spelling").count())
    similar_pairs = symmetrise_pairs(find_one_edit_pairs(spelling_counts, "spelling"))
    candidates = similar_pairs.select(
        "one", F.explode(F.array("one", "other")).alias("spelling")
    ).join(spelling_counts, "spelling")
    return materialize(
        candidates.groupBy("one").agg(
            F.max(F.struct("count", "spelling"))["spelling"].alias("likely")
        )
    )


def _with_canonical_spellings(records: DataFrame, corrections: DataFrame) -> DataFrame:
    """Add spelling-corrected mailbox and name keys, so that misspelled variants share a join key."""
    corrected = records
    for key in _SPELLED_KEYS:
        corrected = skew_join(
            corrected,
            corrections.toDF(key, "likely"),
            [key],
            spread_by=["row"],
            counted_in=records,
        )
        corrected = corrected.withColumn(
            f"likely_{key}", F.coalesce("likely", key)
        ).drop("likely")
    return corrected


def _pattern_key(pattern: match_model.Pattern) -> Column:
    """Build a string key that two records share if and only if they meet or exceed the pattern.

    The key is null if a required field is missing.
    """
    parts = []
    for keys, level in zip(AGREEMENT_KEYS.values(), pattern, strict=True):
        if level == 1:
            parts.append(F.when(F.isnotnull(keys[0]), "present\t"))
        elif level > 1:
            parts += [keys[level - 2], F.lit("\t")]
    return F.concat(*parts)


def _pattern_hash(pattern: match_model.Pattern) -> Column:
    """Hash the values of the pattern's agreeing fields, or return null if the record is not a match candidate."""
    key_columns = (
        keys[level - 2]
        for keys, level in zip(AGREEMENT_KEYS.values(), pattern, strict=True)
        if level > 1
    )
    return F.when(_is_match_candidate(pattern), F.xxhash64(F.lit(0), *key_columns))


def _lacks_pattern_fields(pattern: match_model.Pattern) -> Column:
    missing_keys = (
        keys[0]
        for keys, level in zip(AGREEMENT_KEYS.values(), pattern, strict=True)
        if level == 0
    )
    return F.isnull(F.coalesce(*missing_keys))


def _count_cumulative_pairs(features: DataFrame) -> np.ndarray:
    # Deduplicate within each source, because retries add no new evidence.
    # Down-weight records with frequent values, or pairs that share a placeholder would dominate the fit.
    num_aliases = F.greatest(F.greatest("mailbox_users", "person_users") - 1, F.lit(1))
    weight = F.ceil(_FULL_WEIGHT / num_aliases).alias("weight")
    deduplicated = features.select(
        "source", weight, *_KEYS, *(f"{name}_shared" for name in _USERS)
    ).distinct()
    pattern_hashes = F.array(*map(_pattern_hash, np.ndindex(_LEVELS)))
    # Sum the high and low bits of the squares separately to avoid 64-bit overflow. Decimals would be far slower.
    weight_sq = F.col("weight") * F.col("weight")
    terms = {
        "total": "weight",
        "high": F.shiftright(weight_sq, _WEIGHT_BITS),
        "low": weight_sq % _FULL_WEIGHT,
    }
    total, high, low = (F.col(name).cast("decimal(18, 0)") for name in terms)
    pattern_totals = (
        deduplicated.select(
            "weight", F.posexplode(pattern_hashes).alias("pattern", "key")
        )
        .where(F.isnotnull("key"))
        .groupBy("pattern", "key")
        .agg(
            F.count("*").alias("holders"),
            *(F.sum(term).alias(name) for name, term in terms.items()),
        )
        .where("holders > 1")
        .groupBy("pattern")
        .agg(F.sum(total * total - high * _FULL_WEIGHT - low))
    )
    # Use Python integers, because the pair counts of a large table overflow 64 bits.
    cumulative_counts = np.zeros(_LEVELS, dtype=object)
    for pattern, ordered_pair_count in pattern_totals.collect():
        cumulative_counts.flat[pattern] = int(ordered_pair_count) // 2
    return cumulative_counts
