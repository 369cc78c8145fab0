"""Reference implementation of conversation repair that tracks full audit strings and conversations turn by turn."""

import re

WHITE_SPACE = " \t\n\x0b\x0c\r"
INSERTABLE_ROLES = ("user", "assistant")


def build_conversation(rows):
    """Convert (turn, role, text) rows to an ordered list of (role, text, fault) turns."""
    sorted_rows = sorted(
        (n is not None, n or 0, (role or "").encode(), (text or "").encode())
        for n, role, text in rows
    )
    seen, turns = set(), []
    for _, _, role, text in sorted_rows:
        last_char = text.decode().rstrip(WHITE_SPACE)[-1:]
        faults = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        turns.append(
            (
                role.decode(),
                text.decode(),
                next((name for name, detected in faults.items() if detected), None),
            )
        )
        seen.add((role, text))
    return turns


def candidate_edits(role, text, fault):
    """Yield (cost, audit code, resulting turns) for each edit allowed on a turn."""
    yield 4, "D", ()
    if fault in (None, "truncated"):
        yield 3 * bool(fault), "K", ((role, text),)
        yield from (
            (3 + 3 * bool(fault), "R", ((new_role, text),))
            for new_role in INSERTABLE_ROLES
        )


def candidate_insertions():
    yield 0, "", ()
    for first_role in INSERTABLE_ROLES:
        yield 3, "I", ((first_role, ""),)
        yield from (
            (6, "II", ((first_role, ""), (second_role, "")))
            for second_role in INSERTABLE_ROLES
        )


def initials(turns):
    return "".join(turn[0][:1] or "?" for turn in turns)


def find_best_repair(turns, merge=True):
    """Return the cheapest repair as (cost, audit, turns). With ``merge=False``, search every valid edit sequence."""
    repairs = [(0, "", ())]
    steps = [
        [
            (c + d, a + b, x + y)
            for c, a, x in candidate_insertions()
            for d, b, y in candidate_edits(*turn)
        ]
        for turn in turns
    ]
    for choices in steps:
        extended = ((c + d, a + b, x + y) for c, a, x in repairs for d, b, y in choices)
        repairs = [
            repair
            for repair in extended
            if re.fullmatch("s?(ua)*u?", initials(repair[2]))
        ]
        if merge:
            repairs = {
                initials(repair[2][-1:]): repair
                for repair in sorted(repairs, reverse=True)
            }.values()
    completed = (
        (c + d, a + b, x + y)
        for c, a, x in repairs
        for d, b, y in candidate_insertions()
    )
    return min(
        repair
        for repair in completed
        if re.fullmatch("(s?(ua)+)?", initials(repair[2]))
    )


def build_repair_report(rows):
    """Return counts of missing turns, each fault and invalid role transitions, then the cost, audit and repaired turns."""
    turns = build_conversation(rows)
    turn_numbers = {row[0] for row in rows} - {None}
    roles = initials(turns)
    return (
        (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        ),
        *(
            sum(turn[2] == fault for turn in turns)
            for fault in ("blank", "duplicate", "truncated")
        ),
        sum(roles[n : n + 2] not in ("su", "ua", "au") for n in range(len(roles) - 1)),
        *find_best_repair(turns),
    )
