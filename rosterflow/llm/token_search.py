"""Find text spans that are far more likely under a learned format than under word or noise baseline models.

A token can start and end at any separator, so it is found inside URLs and paths as well as between spaces. Candidate
characters and lengths are derived solely from the automata. All partial matches advance together, and only the best
one per state is kept (Viterbi pruning), so the search is linear in the length of the text.
"""

import math
import re
import string
from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

from rosterflow.llm.grammars import FormatAutomaton

# Baseline model costs, in bits per character: uniform noise over common token characters, and words or numbers.
_NOISE_BITS = math.log2(68)
_LETTER_BITS = 4.2
_DIGIT_BITS = math.log2(10)
_RUN_BITS = 4.0
_CHAR_RUN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+|.", re.DOTALL)
_SEGMENT_PATTERN = re.compile(r"[A-Za-z0-9]+|.", re.DOTALL)
_TOKEN_END_PATTERN = re.compile(r"(?<!\.)(?![A-Za-z0-9])")
# Maximum lookahead of the regex that prefilters start positions. The automata check the remaining candidates.
_LOOKAHEAD = 32


class Token(NamedTuple):
    """A text span matching format ``kind``, with its log-likelihood ratio over the best baseline in ``bits``."""

    kind: str
    start: int
    end: int
    bits: float


class _PartialMatch(NamedTuple):
    kind: str
    start: int
    state: int = 0
    likelihood: float = 0.0
    as_words: float = 0.0

    def lead(self, end: int) -> float:
        return self.likelihood + min(self.as_words, (end - self.start) * _NOISE_BITS)


class TokenSearch:
    """Finds tokens for which one of the ``formats`` scores at least ``min_bits`` above the baselines."""

    def __init__(self, formats: Mapping[str, FormatAutomaton], min_bits: float):
        self.formats = dict(formats)
        self.least_bits = min_bits
        prefix_pattern = (
            "|".join(automaton.opening(_LOOKAHEAD) for automaton in formats.values())
            or "(?!)"
        )
        alphabet = re.escape(
            "".join(
                sorted(
                    {
                        c
                        for automaton in formats.values()
                        for c in automaton.characters()
                    }
                )
            )
        )
        max_skip_length = (
            min(
                (
                    self._shortest_hopeful_word(automaton)
                    for automaton in formats.values()
                ),
                default=1,
            )
            - 1
        )
        short_word_pattern = (
            rf"[A-Za-z](?:[a-z]{{0,{max_skip_length - 1}}}+|(?<=[A-Z])[A-Z]{{0,{max_skip_length - 1}}}+)"
            if max_skip_length
            else "(?!)"
        )
        self._start = re.compile(
            rf"(?<![A-Za-z0-9])(?!{short_word_pattern}\.*+(?![A-Za-z0-9{alphabet}]))(?={prefix_pattern})"
        )

    def tokens(self, text: str) -> list[Token]:
        """Return the longest matches in text order. Overlaps are resolved by highest score, then earliest position."""
        longest_matches = {token[:2]: token for token in self._leading(text)}
        selected = []
        for token in sorted(
            longest_matches.values(), key=lambda token: (token.start, token.kind)
        ):
            if not selected or selected[-1].end <= token.start:
                selected.append(token)
            elif token.bits > selected[-1].bits:
                selected[-1] = token
        return selected

    def _leading(self, text: str) -> Iterator[Token]:
        candidates = []
        for start, next_start in pairwise(
            [*(match.start() for match in self._start.finditer(text)), len(text)]
        ):
            candidates += [_PartialMatch(kind, start) for kind in self.formats]
            for segment in _SEGMENT_PATTERN.finditer(text, start, next_start):
                if not (
                    candidates := self._advanced(
                        candidates, segment[0], end := segment.end()
                    )
                ):
                    break
                for candidate in (
                    candidates if _TOKEN_END_PATTERN.match(text, end) else ()
                ):
                    bits = candidate.lead(end) + self.formats[candidate.kind].ending(
                        candidate.state, end - candidate.start
                    )
                    if bits >= self.least_bits:
                        yield Token(candidate.kind, candidate.start, end, bits)

    def _advanced(
        self, candidates: list[_PartialMatch], segment: str, end: int
    ) -> list[_PartialMatch]:
        best_by_state, segment_cost = {}, None
        for kind, start, state, log_likelihood, word_cost in candidates:
            if transition := self.formats[kind].read(segment, state):
                segment_cost = segment_cost or _word_cost_bits(segment)
                candidate = _PartialMatch(
                    kind,
                    start,
                    transition[0],
                    log_likelihood + transition[1],
                    word_cost + segment_cost,
                )
                state_key = (
                    kind,
                    candidate.state,
                    min(end - start, self.formats[kind].shortest),
                )
                if state_key not in best_by_state or candidate.lead(
                    end
                ) > best_by_state[state_key].lead(end):
                    best_by_state[state_key] = candidate
        return list(best_by_state.values())

    def _shortest_hopeful_word(self, automaton: FormatAutomaton) -> int:
        """Return a lower bound on the length of a plain word that can reach the score threshold.

        Skipping shorter words filters out nearly all ordinary text.
        """
        word_alphabets = (string.ascii_letters, string.ascii_lowercase), (
            string.ascii_uppercase,
            string.ascii_uppercase,
        )
        feasible_lengths = (
            length
            for first, rest in word_alphabets
            for length, log_likelihood in enumerate(
                automaton.likeliest([first, *[rest] * _LOOKAHEAD]), 1
            )
            if log_likelihood
            + min(_RUN_BITS + length * _LETTER_BITS, length * _NOISE_BITS)
            >= self.least_bits
        )
        return min(feasible_lengths, default=_LOOKAHEAD)


def _word_cost_bits(segment: str) -> float:
    return sum(
        _RUN_BITS + len(run) * (_DIGIT_BITS if run.isdigit() else _LETTER_BITS)
        for run in _CHAR_RUN_PATTERN.findall(segment)
    )
