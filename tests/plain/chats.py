"""Reference implementations of the jobs that process conversations and model replies."""

import math
from collections import Counter
from datetime import timedelta

import regex

from tests.plain import rules
from tests.plain.data import Row, group_by
from tests.plain.service import Service

FIELDS = ("full_name", "email", "goals", "date_of_birth")
PATTERNS = {
    "full_name": r"(?:I'm|I am|[Mm]y name is) (\p{Lu}[\p{L}'-]*(?: \p{Lu}[\p{L}'-]*)*)",
    "email": r"([A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)",
    "date_of_birth": r"(?<![\p{L}\d_])([0-9]{4}-[0-9]{2}-[0-9]{2})(?![\p{L}\d_])",
}
PHRASES = {goal.lower().replace("_", " "): goal for goal in rules.GOALS}
PHRASES |= {"get stronger": "BUILD_STRENGTH", "eat healthier": "EAT_WELL"}


def conversations(data):
    """Yield each conversation's id, its user turns before any exit (with text and history), and whether the user quit."""
    for conv_id, turns in group_by(data.turns, lambda turn: turn.conv_id).items():
        history, active_turns, user_quit = [], [], False
        for turn in turns:
            text = turn.utterance
            if turn.speaker == "user":
                text = regex.sub(
                    r"\A\p{White_Space}+|\p{White_Space}+\Z", "", text or ""
                )
                if user_quit := text.lower() in ("", "exit"):
                    break
            history.append(("model" if turn.speaker == "assistant" else "user", text))
            if turn.speaker == "user":
                active_turns.append(
                    turn.but(text=text, history=history, history_length=len(history))
                )
        yield conv_id, active_turns, user_quit


def conversation_contexts(data):
    active_turns = [turn for _, turns, _ in conversations(data) for turn in turns]
    return [
        (turn.conv_id, turn.turn, turn.history[: turn.history_length])
        for turn in active_turns
    ]


def rule_intents(data):
    for _, active_turns, _ in conversations(data):
        extracted_fields, goals = {}, set()
        for turn in active_turns:
            extracted_fields |= {
                name: match[1]
                for name, pattern in PATTERNS.items()
                if (match := regex.search(pattern, turn.text))
            }
            goals |= {
                goal for phrase, goal in PHRASES.items() if phrase in turn.text.lower()
            }
            intent = turn.but(**extracted_fields, goals=rules.in_catalogue_order(goals))
            yield intent.but(missing_info=rules.missing_fields(intent))


def extract_intents(data):
    for intent in rule_intents(data):
        flattened = intent.but(goals=",".join(intent.goals))
        yield *flattened.pick("conv_id", "turn", *FIELDS), ", ".join(
            intent.missing_info
        )


def validate(reply):
    parsed = rules.parse_json_object(reply)
    if parsed is not None:
        string_fields = {
            name: parsed.get(name) for name in ("full_name", "email", "date_of_birth")
        }
        list_fields = {name: parsed.get(name, []) for name in ("goals", "missing_info")}
        if all(isinstance(value, str | None) for value in string_fields.values()):
            enum_checks = zip(list_fields.values(), (rules.GOALS, rules.REQUIRED))
            if all(
                isinstance(values, list) and all(value in allowed for value in values)
                for values, allowed in enum_checks
            ):
                return Row(code="OK", **string_fields, **list_fields)
    return Row(code="EXTRACTION_FAILED")


def validate_model_replies(data):
    return [
        (
            row.conv_id,
            row.turn,
            *validate(row.reply).pick("code", *FIELDS, "missing_info"),
        )
        for row in data.replies
    ]


def follow_up_question(missing_fields):
    return (
        f"I still need your {', '.join(missing_fields)} before I can register you."
        if missing_fields
        else None
    )


def route_turns(data):
    replies = {
        (row.conv_id, row.turn): validate(row.reply).but(replied_at=row.ts)
        for row in data.replies
    }
    for _, active_turns, _ in conversations(data):
        for turn in active_turns:
            reply = replies.get((turn.conv_id, turn.turn), Row())
            route = {None: "no_reply", "EXTRACTION_FAILED": "failed"}.get(reply.code)
            yield turn.but(
                **vars(reply),
                route=route or ("follow_up" if reply.missing_info else "hand_off"),
            )


def routed_turns_by_conversation(data):
    return group_by(route_turns(data), lambda turn: turn.conv_id)


def route_intents(data):
    for turn in route_turns(data):
        payload = (
            rules.to_json_text(FIELDS, turn.pick(*FIELDS))
            if turn.route == "hand_off"
            else None
        )
        yield turn.conv_id, turn.turn, turn.route, follow_up_question(
            turn.missing_info
        ), payload


def sign_up(data, intents):
    service = Service(data.members)
    complete_intents = sorted(
        (turn for turn in intents if turn.missing_info == []),
        key=lambda t: (t.ts, t.conv_id, t.turn),
    )
    return [
        service.run_task(turn, turn.ts).but(conv_id=turn.conv_id, turn=turn.turn)
        for turn in complete_intents
    ], service


def conversation_outcomes(data):
    turns_by_conv = routed_turns_by_conversation(data)
    tasks_by_conv = group_by(
        sign_up(data, route_turns(data))[0], lambda task: task.conv_id
    )
    for conv_id, _, user_quit in conversations(data):
        routes, tasks = [turn.route for turn in turns_by_conv[conv_id]], tasks_by_conv[
            conv_id
        ]
        missing_history = [None] + [
            ", ".join(turn.missing_info)
            for turn in turns_by_conv[conv_id]
            if turn.code == "OK"
        ]
        outcome = "refused" if tasks else "quit" if user_quit else "abandoned"
        if any(task.member_id for task in tasks):
            outcome = (
                "onboarded"
                if any(task.code == "OK" for task in tasks)
                else "registered_only"
            )
        turns_to_hand_off = (
            routes.index("hand_off") + 1 if "hand_off" in routes else None
        )
        yield conv_id, len(routes), routes.count(
            "follow_up"
        ), turns_to_hand_off, missing_history[-1], outcome


def follow_up_effect(data):
    follow_ups = []
    for turns in routed_turns_by_conversation(data).values():
        attempts_by_field = Counter()
        for turn, next_turn in zip(turns, [*turns[1:], None]):
            for field in set(turn.missing_info or ()):
                attempts_by_field[field] += 1
                if next_turn is None or next_turn.code != "OK":
                    effect = "undecided" if next_turn else "walked_away"
                else:
                    effect = (
                        "still_missing"
                        if field in next_turn.missing_info
                        else "supplied"
                    )
                follow_ups.append((field, min(attempts_by_field[field], 5), effect))
    for key, group in group_by(follow_ups, lambda follow_up: follow_up[:2]).items():
        effect_counts = Counter(follow_up[2] for follow_up in group)
        counts = [
            effect_counts[name]
            for name in ("supplied", "still_missing", "undecided", "walked_away")
        ]
        yield *key, len(group), *counts, counts[0] / len(group)


def extractor_agreement(data):
    normalisers = {
        "full_name": str,
        "email": str.lower,
        "goals": frozenset,
        "date_of_birth": str,
    }
    verdicts = []
    for rule_intent, model_intent in zip(rule_intents(data), route_turns(data)):
        for field in FIELDS if model_intent.code == "OK" else ():
            rule_value = getattr(rule_intent, field)
            model_value = getattr(model_intent, field)
            verdict = (
                "rules_only"
                if rule_value
                else "model_only" if model_value else "both_absent"
            )
            if rule_value and model_value:
                verdict = (
                    "agreed"
                    if normalisers[field](rule_value) == normalisers[field](model_value)
                    else "differed"
                )
            verdicts.append((rule_intent.ts.date(), field, verdict))
    for key, group in group_by(verdicts, lambda verdict: verdict[:2]).items():
        verdict_counts = Counter(verdict[2] for verdict in group)
        counts = [
            verdict_counts[name]
            for name in (
                "both_absent",
                "rules_only",
                "model_only",
                "agreed",
                "differed",
            )
        ]
        yield *key, *counts, (counts[0] + counts[3]) / len(group)


def ungrounded_model_values(data):
    for turns in routed_turns_by_conversation(data).values():
        user_messages = []
        for turn in turns:
            user_messages.append(turn.text.lower())
            for field in ("full_name", "email"):
                value = getattr(turn, field)
                if value and not any(
                    value.lower() in text for text in reversed(user_messages)
                ):
                    yield turn.conv_id, turn.turn, field, value, turn.route == "hand_off"


def model_reply_health(data):
    for day, turns in group_by(route_turns(data), lambda turn: turn.ts.date()).items():
        routes = [turn.route for turn in turns]
        latencies = sorted(
            (turn.replied_at - turn.ts) // timedelta(microseconds=1)
            for turn in turns
            if turn.replied_at
        )
        percentiles = [
            (
                latencies[math.ceil(len(latencies) * percent / 100) - 1]
                if latencies
                else None
            )
            for percent in (50, 95)
        ]
        yield day, len(turns), routes.count("no_reply"), routes.count(
            "failed"
        ), *percentiles
