"""The Fellegi-Sunter model of record linkage, fitted by expectation maximisation.

Comparing two records gives one agreement level per field: 0 if either lacks the field, 1 if they disagree, and higher
for closer agreement. The model needs only the pair count for each agreement pattern, which is a few dozen numbers
regardless of the number of records.
"""

import numpy as np

Pattern = tuple[int, ...]

_ITERATIONS = 200
_SMOOTHING = 0.5


def cumulative_to_exact_counts(counts: np.ndarray) -> np.ndarray:
    """Convert counts of pairs that meet or exceed each pattern into counts of pairs with exactly that pattern."""
    for axis in range(counts.ndim):
        counts = -np.diff(counts, axis=axis, append=0)
    return counts


def match_log_odds(pair_counts: np.ndarray) -> np.ndarray:
    """Estimate the log odds of a match for each pattern, assuming conditionally independent fields.

    The fit is initialised by treating pairs that agree on at least two fields as matches.
    """
    log_odds = np.where(
        (np.indices(pair_counts.shape) > 1).sum(axis=0) > 1, np.inf, -np.inf
    )
    for _ in range(_ITERATIONS):
        matches, non_matches = (
            _expected_pairs(pair_counts * probabilities(sign * log_odds))
            for sign in (1, -1)
        )
        log_odds = np.log(matches / non_matches)
    return log_odds


def probabilities(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def compute_link_margins(
    log_odds: np.ndarray, pair_counts: np.ndarray, threshold: float
) -> dict[Pattern, float]:
    """Return the linking patterns with their log-odds margins above the threshold.

    A pattern qualifies only if every observed pair that meets or exceeds it is a match.
    """
    margins: dict[Pattern, float] = {}
    for pattern in np.ndindex(pair_counts.shape):
        at_or_above = tuple(slice(level, None) for level in pattern)
        observed = log_odds[at_or_above][pair_counts[at_or_above] > 0]
        if observed.size and _improves_margin(
            margins, pattern, margin := observed.min() - _logit(threshold)
        ):
            margins[pattern] = margin
    return margins


def compute_missing_field_margins(
    log_odds: np.ndarray, link_margins: dict[Pattern, float], threshold: float
) -> dict[Pattern, float]:
    """Return margins for additional patterns that match only as long as their missing fields cannot disagree."""
    margins = {
        pattern: log_odds[pattern] - _logit(threshold)
        for pattern in np.ndindex(log_odds.shape)
        if 0 in pattern
    }
    return {
        pattern: margin
        for pattern, margin in margins.items()
        if _improves_margin(link_margins, pattern, margin)
    }


def compute_disagreement_costs(
    log_odds: np.ndarray, pair_counts: np.ndarray
) -> list[float]:
    """Return, for each field, the negative log probability that two records of the same person disagree on it."""
    match_counts = pair_counts * probabilities(log_odds)
    return [
        -np.log(_level_proportions(match_counts, axis)[0])
        for axis in range(pair_counts.ndim)
    ]


def _logit(probability: float) -> float:
    return np.log(probability) - np.log1p(-probability)


def _improves_margin(
    margins: dict[Pattern, float], pattern: Pattern, margin: float
) -> bool:
    """Check that the pattern is a match with a larger margin than any weaker pattern with the same agreeing fields."""
    agrees = np.greater(pattern, 1)
    weaker_patterns = (
        other
        for other in margins
        if np.all(np.less_equal(other, pattern) & (np.greater(other, 1) == agrees))
    )
    return (
        margin >= 0
        and agrees.any()
        and all(margins[other] < margin for other in weaker_patterns)
    )


def _level_proportions(pair_counts: np.ndarray, axis: int) -> np.ndarray:
    """Return the smoothed distribution of a field's agreement levels among pairs where both records have the field."""
    level_counts = (
        np.moveaxis(pair_counts, axis, 0)
        .reshape(pair_counts.shape[axis], -1)
        .sum(axis=1)[1:]
        + _SMOOTHING
    )
    return level_counts / level_counts.sum()


def _expected_pairs(pair_counts: np.ndarray) -> np.ndarray:
    """Return a class's expected pair count per pattern, assuming independent fields. Missing fields add no evidence."""
    expected = np.array(pair_counts.sum() + _SMOOTHING)
    for axis in range(pair_counts.ndim):
        expected = np.multiply.outer(
            expected, [1.0, *_level_proportions(pair_counts, axis)]
        )
    return expected
