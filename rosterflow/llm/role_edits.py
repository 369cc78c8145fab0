"""Find the minimum-cost edits that give a conversation an optional system turn followed by user/assistant pairs.

The valid role order is a four-state automaton. A sequence of turns maps to a *transfer matrix*, which holds, for each
start and end state, the minimum cost and its audit string (one letter per edit: Keep, Rerole, Delete or Insert).
Transfer matrices compose by (min, +) multiplication. Audit strings are stored as ropes (nested pairs), so multiplying
copies no text. Each grammar rule's matrix is computed once, bottom-up, and reused by all conversations containing it.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from rosterflow.llm.re_pair import re_pair

START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)

# A turn is encoded as its role's initial, or OTHER, in upper case if truncated. END terminates a conversation.
INITIALS = "sua"
OTHER = "o"
UNUSABLE = "x"
END = "$"

_MOVES = {
    (START, "s"): AFTER_SYSTEM,
    (START, "u"): AFTER_USER,
    (AFTER_SYSTEM, "u"): AFTER_USER,
    (AFTER_USER, "a"): AFTER_ASSISTANT,
    (AFTER_ASSISTANT, "u"): AFTER_USER,
}
_CLOSING_INSERTS = {START: 0, AFTER_SYSTEM: 2, AFTER_USER: 1, AFTER_ASSISTANT: 0}
_SYMBOLS_PER_GRAMMAR = 30_000

Rope = str | tuple
# Outgoing paths from one state as (end state, cost, audit), sorted lexicographically by audit string.
Paths = Sequence[tuple[int, int, Rope]]
Transfer = Sequence[Paths]


class EditCosts(NamedTuple):
    """The cost of each edit, plus the penalty for retaining a truncated turn. Keeping a turn has no base cost."""

    rerole: int = 3
    delete: int = 4
    insert: int = 3
    truncated: int = 3


def compute_transfers(
    sequences: Iterable[str], costs: EditCosts
) -> dict[str, Transfer]:
    """Compute the transfer matrix of each distinct symbol sequence. Sequences must be non-empty."""
    symbols = INITIALS + OTHER + (INITIALS + OTHER).upper() + UNUSABLE + END
    turn_transfers = {
        symbol: [_get_turn_transitions(state, symbol, costs) for state in STATES]
        for symbol in symbols
    }
    sequence_transfers = {}
    for batch in _batch_sequences(dict.fromkeys(sequences)):
        grammar = re_pair(batch)
        symbol_transfers = dict(turn_transfers)
        for symbol, (left, right) in grammar.rules.items():
            symbol_transfers[symbol] = _product(
                symbol_transfers[left], symbol_transfers[right]
            )
        for sequence, compressed in zip(batch, grammar.sequences, strict=True):
            sequence_transfers[sequence] = reduce(
                _product, map(symbol_transfers.get, compressed)
            )
    return sequence_transfers


def get_min_cost_path(transfer: Transfer, start: int, end: int) -> tuple[int, str]:
    """Return the minimum cost from ``start`` to ``end`` and its audit string, breaking ties lexicographically."""
    return next(
        (cost, _flatten_rope(audit))
        for state, cost, audit in transfer[start]
        if state == end
    )


def find_boundary_states(
    segments: Iterable[Sequence[Sequence[Sequence[int]]]],
) -> list[int]:
    """Return the states of the optimal repair at its start, at each segment boundary and at its end.

    Each segment is a transfer matrix without audit strings, since only their sort order is needed here.
    """
    labeled_transfers = (
        [[(end, cost, str(end)) for end, cost in paths] for paths in segment]
        for segment in segments
    )
    return [
        START,
        *map(
            int, get_min_cost_path(reduce(_product, labeled_transfers), START, START)[1]
        ),
    ]


def script(
    symbols: str, state: int, audit: str
) -> Iterator[tuple[int | None, str | None]]:
    """Replay the edits, yielding each output turn's source index (None if inserted) and role (None if unchanged)."""
    turns = enumerate(symbols)
    for edit in audit:
        source_index, symbol = (None, None) if edit == "I" else next(turns)
        if edit != "D":
            role = None if edit == "K" else _expected_role(state)
            state = _MOVES[state, (role or symbol)[0].lower()]
            yield source_index, role


def _expected_role(state: int) -> str:
    return "assistant" if state == AFTER_USER else "user"


def _get_turn_transitions(state: int, symbol: str, costs: EditCosts) -> Paths:
    """Return the minimum-cost paths for one turn: up to two inserts followed by an edit of the turn itself.

    Further inserts would only cycle through the same states. END transitions back to START.
    """
    if symbol == END:
        return [
            (
                START,
                _CLOSING_INSERTS[state] * costs.insert,
                "I" * _CLOSING_INSERTS[state],
            )
        ]
    paths = []
    for inserts in ("", "I", "II"):
        base_cost = len(inserts) * costs.insert
        next_state = _MOVES[state, _expected_role(state)[0]]
        paths.append((state, base_cost + costs.delete, inserts + "D"))
        if symbol != UNUSABLE:
            base_cost += costs.truncated * symbol.isupper()
            paths.append((next_state, base_cost + costs.rerole, inserts + "R"))
            if (state, symbol.lower()) in _MOVES:
                paths.append((_MOVES[state, symbol.lower()], base_cost, inserts + "K"))
        state = next_state
    return _best_per_state(sorted(paths, key=lambda path: path[2]))


def _product(left: Transfer, right: Transfer) -> Transfer:
    """Compute the (min, +) product of two transfer matrices.

    Audit strings for the same turns are prefix-free, so their concatenations stay sorted without being compared.
    """
    return [
        _best_per_state(
            (end, left_cost + right_cost, (head, tail))
            for via, left_cost, head in paths
            for end, right_cost, tail in right[via]
        )
        for paths in left
    ]


def _best_per_state(sorted_paths: Iterable[tuple[int, int, Rope]]) -> Paths:
    best_paths = {}
    for path in sorted_paths:
        if path[0] not in best_paths or path[1] < best_paths[path[0]][1]:
            best_paths.pop(path[0], None)
            best_paths[path[0]] = path
    return list(best_paths.values())


def _flatten_rope(rope: Rope) -> str:
    leaves, stack = [], [rope]
    while stack:
        if isinstance(node := stack.pop(), str):
            leaves.append(node)
        else:
            stack += reversed(node)
    return "".join(leaves)


def _batch_sequences(sequences: Iterable[str]) -> Iterator[list[str]]:
    batch, num_symbols = [], 0
    for sequence in sequences:
        batch.append(sequence)
        if (num_symbols := num_symbols + len(sequence)) >= _SYMBOLS_PER_GRAMMAR:
            yield batch
            batch, num_symbols = [], 0
    yield batch
