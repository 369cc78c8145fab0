"""Build a grammar shared by many sequences with Re-Pair (Larsson and Moffat, DCC 1999). Each symbol is a character."""

from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

_SEPARATOR = " "
_FIRST_NONTERMINAL = 128


class Grammar(NamedTuple):
    """Production rules mapping each nonterminal to a symbol pair, in creation order, and the compressed sequences."""

    rules: dict[str, str]
    sequences: list[str]


def re_pair(sequences: Sequence[str]) -> Grammar:
    """Replace frequent pairs of adjacent symbols with new nonterminals until no pair occurs twice.

    Sequences must be ASCII without spaces. Each counting pass handles all pairs that are at least half as frequent as
    the most frequent one, so the number of passes is roughly logarithmic.
    """
    text, rules = _SEPARATOR.join(sequences), {}
    while repeated_pairs := _find_repeated_pairs(text):
        min_count = max(2, text.count(repeated_pairs[0]) // 2)
        for pair in repeated_pairs:
            if text.count(pair) >= min_count:
                rules[symbol := chr(_FIRST_NONTERMINAL + len(rules))] = pair
                text = text.replace(pair, symbol)
    return Grammar(rules, text.split(_SEPARATOR) if sequences else [])


def _find_repeated_pairs(text: str) -> list[str]:
    """Return the most frequent pairs with at least two non-overlapping occurrences, by descending frequency."""
    counts = {
        a + b: n
        for (a, b), n in Counter(pairwise(text)).items()
        if n > 1 and _SEPARATOR not in (a, b)
    }
    counts |= {pair: text.count(pair) for pair in counts if pair[0] == pair[1]}
    min_count = max(2, max(counts.values(), default=0) // 2)
    return sorted(
        (pair for pair, n in counts.items() if n >= min_count),
        key=counts.get,
        reverse=True,
    )
