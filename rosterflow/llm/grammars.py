"""Probabilistic automata for credential formats, inferred with ALERGIA (Carrasco and Oncina, ICGI 1994)."""

import math
import re
import string
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence

# A symbol is the string of characters it matches: one of these classes, a single character, or empty for end of input.
_CHAR_CLASSES = (
    string.digits,
    "abcdef",
    string.ascii_lowercase[6:],
    "ABCDEF",
    string.ascii_uppercase[6:],
)
_CLASS_BY_CHAR = {
    character: char_class for char_class in _CHAR_CLASSES for character in char_class
}
_END = ""

# Minimum count and fraction of a state's examples that must share the next character for a prefix to stay literal.
_PREFIX_SUPPORT = 5
_PREFIX_SHARE = 0.2


class _State:
    """An automaton state with a transition count and target state for each symbol."""

    __slots__ = ("counts", "targets")

    def __init__(self):
        self.counts: Counter[str] = Counter()
        self.targets: dict[str, _State] = {}


class FormatAutomaton:
    """A deterministic probabilistic automaton learned from examples of one credential type.

    The examples form a prefix tree whose states are visited most frequent first. Each is merged into a retained state
    if their suffix distributions match within the Hoeffding bound at ``significance``, and is otherwise retained.
    """

    def __init__(self, examples: Sequence[str], significance: float = 0.001):
        states = _merged(
            _build_prefix_tree(sorted(examples)),
            math.sqrt(math.log(2 / significance) / 2),
        )
        state_ids = {state: state_id for state_id, state in enumerate(states)}
        self.shortest = min(map(len, examples))
        self.moves = [
            {
                symbol: (
                    state_ids.get(state.targets.get(symbol)),
                    _log2_probability(state, symbol),
                )
                for symbol in state.counts
            }
            for state in states
        ]

    def log_likelihood(self, value: str) -> float:
        """Return the value's log2 probability, or -inf if it is rejected or shorter than the shortest example."""
        result = self.read(value)
        return result[1] + self.ending(result[0], len(value)) if result else -math.inf

    def read(self, characters: str, state: int = 0) -> tuple[int, float] | None:
        """Consume the characters and return the resulting state and log2 probability, or None if they are rejected."""
        log_prob = 0.0
        for character in characters:
            transitions = self.moves[state]
            if not (
                transition := transitions.get(character)
                or transitions.get(_CLASS_BY_CHAR.get(character))
            ):
                return None
            state = transition[0]
            log_prob = log_prob + transition[1]
        return state, log_prob

    def ending(self, state: int, length: int) -> float:
        """Return the log2 probability of terminating in ``state`` after ``length`` characters."""
        return (
            self.moves[state][_END][1]
            if length >= self.shortest and _END in self.moves[state]
            else -math.inf
        )

    def characters(self) -> set[str]:
        """Return all characters that can appear in an accepted value."""
        return {
            character
            for transitions in self.moves
            for symbol in transitions
            for character in symbol
        }

    def opening(self, max_length: int) -> str:
        """Build a regex matching the prefix of every accepted value, up to ``max_length`` characters."""
        states, pattern = {0}, ""
        for _ in range(min(self.shortest, max_length)):
            transitions = [
                (symbol, transition[0])
                for state in states
                for symbol, transition in self.moves[state].items()
                if symbol
            ]
            pattern += f"[{re.escape(''.join(sorted({c for symbol, _ in transitions for c in symbol})))}]"
            states = {target for _, target in transitions}
        return pattern

    def likeliest(self, alphabets: Iterable[str]) -> Iterator[float]:
        """Yield the maximum log likelihood for each length, restricting each position to its given alphabet."""
        best_by_state = {0: 0.0}
        for length, alphabet in enumerate(alphabets, 1):
            steps = (
                (self.read(character, state), log_prob)
                for state, log_prob in best_by_state.items()
                for character in alphabet
            )
            best_by_state = dict(
                sorted(
                    (step[0], log_prob + step[1]) for step, log_prob in steps if step
                )
            )
            yield max(
                (
                    log_prob + self.ending(state, length)
                    for state, log_prob in best_by_state.items()
                ),
                default=-math.inf,
            )


def _log2_probability(state: _State, symbol: str) -> float:
    return math.log2(state.counts[symbol] / state.counts.total() / max(len(symbol), 1))


def _build_prefix_tree(examples: Sequence[str]) -> _State:
    root = _State()
    stack = [(root, examples, 0, True)]
    while stack:
        state, values, depth, is_literal = stack.pop()
        next_char_counts = (
            Counter(value[depth : depth + 1] for value in values)
            if is_literal
            else Counter()
        )
        min_support = max(_PREFIX_SUPPORT, _PREFIX_SHARE * len(values))
        branches = {}
        for value in values:
            character = value[depth : depth + 1]
            symbol = (
                character
                if next_char_counts[character] >= min_support
                else _CLASS_BY_CHAR.get(character, character)
            )
            branches.setdefault(symbol, []).append(value)
        for symbol, branch in branches.items():
            state.counts[symbol] = len(branch)
            if symbol != _END:
                state.targets[symbol] = _State()
                stack.append(
                    (
                        state.targets[symbol],
                        branch,
                        depth + 1,
                        is_literal and len(symbol) == 1,
                    )
                )
    return root


def _merged(root: _State, confidence: float) -> list[_State]:
    retained = {root: None}
    while frontier := [
        (s, symbol)
        for s in retained
        for symbol, target in s.targets.items()
        if target not in retained
    ]:
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        candidate = parent.targets[symbol]
        if compatible := [
            state for state in retained if _are_compatible(state, candidate, confidence)
        ]:
            parent.targets[symbol] = max(
                compatible, key=lambda state: _fit_score(state, candidate)
            )
            _merge_states(parent.targets[symbol], candidate)
        else:
            retained[candidate] = None
    return list(retained)


def _are_compatible(retained: _State, candidate: _State, confidence: float) -> bool:
    stack = [(retained, candidate)]
    while stack:
        left, right = stack.pop()
        m, n = left.counts.total(), right.counts.total()
        bound = confidence * (m**-0.5 + n**-0.5)
        if bound < 1:
            if any(
                abs(left.counts[s] / m - right.counts[s] / n) > bound
                for s in left.counts | right.counts
            ):
                return False
            stack += [
                (left.targets[s], right.targets[s])
                for s in right.targets
                if s in left.targets
            ]
    return True


def _fit_score(retained: _State, candidate: _State) -> float:
    """Score how well ``retained`` predicts the candidate's symbols. Breaks ties, as rare states match every state."""
    total = retained.counts.total()
    return sum(
        count * math.log((retained.counts[symbol] + 0.01) / (total + 1))
        for symbol, count in candidate.counts.items()
    )


def _merge_states(retained: _State, candidate: _State) -> None:
    stack = [(retained, candidate)]
    while stack:
        dest, source = stack.pop()
        dest.counts.update(source.counts)
        for symbol, target in source.targets.items():
            if dest.targets.setdefault(symbol, target) is not target:
                stack.append((dest.targets[symbol], target))
