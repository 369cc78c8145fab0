"""Plain-Python reference implementations of the member registration and onboarding jobs."""

from collections import Counter
from datetime import datetime
from http import HTTPStatus

from tests.plain import chats, members, rules
from tests.plain.data import MEMBER_COLUMNS, group_by
from tests.plain.service import Service, replay

PROBLEM_KEYS = ("type", "title", "status", "detail", "instance")
TASK_OUTCOME = (
    "task_state",
    "failed_step",
    "code",
    "member_id",
    "member_status",
    "goals",
    "date_of_birth",
)


def register_members(data):
    outcomes, _ = replay(data, "register")
    return [
        outcome.pick("seq", "email", "full_name", "code", "member_id", "registered_at")
        for outcome in outcomes
    ]


def complete_onboarding(data):
    outcomes, _ = replay(data, "onboard")
    return [
        outcome.pick(
            "seq", "member_id", "code", "goals", "date_of_birth", "onboarded_at"
        )
        for outcome in outcomes
    ]


def _http_status(outcome):
    ok = 201 if outcome.kind == "register" else 200
    return {
        "OK": ok,
        "MEMBER_NOT_FOUND": 404,
        "EMAIL_TAKEN": 409,
        "ALREADY_ONBOARDED": 409,
    }.get(outcome.code, 400)


def replay_requests(data):
    for outcome in replay(data)[0]:
        yield *outcome.pick("seq", "ts", "kind", "member_id", "code"), _http_status(
            outcome
        ), outcome.member_status


def _detail(outcome):
    requested_id = (
        outcome.request.member_id if outcome.kind == "onboard" else outcome.member_id
    )
    return {
        "EMAIL_BLANK": "Email must not be blank",
        "EMAIL_INVALID": f"Email '{outcome.email}' is not a valid email address",
        "NAME_BLANK": "Full name must not be blank",
        "NAME_TOO_LONG": "Full name must be at most 120 characters",
        "EMAIL_TAKEN": f"Email {outcome.email} is already registered",
        "GOALS_EMPTY": "Onboarding requires at least one wellness goal",
        "DOB_NOT_PAST": "Date of birth must be in the past",
        "MEMBER_NOT_FOUND": f"Member {requested_id} was not found",
        "ALREADY_ONBOARDED": f"Member {outcome.member_id} has already completed onboarding",
    }.get(outcome.code)


def rejection_report(data):
    for call in replay(data)[0]:
        if call.code != "OK":
            yield call.seq, call.kind, call.code, _http_status(call), _detail(
                call
            ), call.request.body


def api_responses(data):
    service = Service(
        data.members, load=lambda member: members.decode(member, datetime(2026, 7, 1))
    )
    for call in map(service.call, data.calls("register", "onboard", "fetch")):
        if call.code != "OK":
            detail = _detail(
                call.but(email=rules.check_email(call.corrupt.email)[0])
                if call.corrupt
                else call
            )
            status = 500 if call.corrupt and not detail else _http_status(call)
            suffix = {"register": "", "fetch": "/{}", "onboard": "/{}/onboarding"}[
                call.kind
            ]
            path = "/api/members" + suffix.format(call.request.member_id or "")
            problem = "about:blank", HTTPStatus(status).phrase, status, detail, path
            yield call.seq, status, None, rules.to_json_text(PROBLEM_KEYS, problem)
        elif call.kind == "register":
            yield call.seq, 201, f"/api/members/{call.member_id}", rules.to_json_text(
                ["id"], [call.member_id]
            )
        else:
            view = members.decode(call.member, datetime.max)
            response_values = view.but(goals=view.goals or []).pick(*MEMBER_COLUMNS)
            yield call.seq, 200, None, rules.to_json_text(
                members.RESPONSE_KEYS, response_values
            )


def run_tasks(data):
    service = Service(data.members)
    intents = [(task, rules.read_intent(task.body)) for task in data.tasks]
    outcomes = [
        service.run_task(sent, task.ts).but(seq=task.seq, ts=task.ts, sent=sent)
        for task, sent in intents
    ]
    return outcomes, service


def register_and_onboard(data):
    return [outcome.pick("seq", *TASK_OUTCOME) for outcome in run_tasks(data)[0]]


def _closing_message(outcome, sent):
    if outcome.code == "OK":
        return members.welcome(
            outcome.full_name, outcome.member_id, outcome.goals.split(",")
        )
    if outcome.code == "INTENT_INCOMPLETE":
        return f"Onboarding intent is missing required field(s): {', '.join(rules.missing_fields(sent))}"
    return f"Membership API rejected the request ({_http_status(outcome)}): {_detail(outcome) or outcome.code}"


def task_replies(data):
    for task, outcome in zip(data.tasks, run_tasks(data)[0]):
        parse_error = (
            outcome.code == "MALFORMED_JSON"
            and f"Expected a JSON onboarding intent, got: {task.body or ''}"
        )
        yield task.seq, outcome.task_state, parse_error or _closing_message(
            outcome, outcome.sent
        )


def chat_replies(data):
    outcomes, service = chats.sign_up(data, chats.route_turns(data))
    tasks_by_turn = {(task.conv_id, task.turn): task for task in outcomes}
    for turn in chats.route_turns(data):
        reply = None, None, chats.follow_up_question(turn.missing_info), None
        if task := tasks_by_turn.get((turn.conv_id, turn.turn)):
            view = task.code == "OK" and service.members[task.member_id].but(
                goals=task.goals.split(",")
            )
            member_json = (
                rules.to_json_text(members.RESPONSE_KEYS, view.pick(*MEMBER_COLUMNS))
                if view
                else None
            )
            reply = (
                task.task_state,
                task.code,
                _closing_message(task, turn),
                member_json,
            )
        yield turn.conv_id, turn.turn, turn.route, *reply


def repair_stranded_signups(data):
    outcomes, _ = run_tasks(data)
    retries_by_email = group_by(
        (task for task in outcomes if task.code == "EMAIL_TAKEN"),
        lambda task: task.email,
    )
    for task in outcomes:
        if task.failed_step == "onboard":
            repairs = []
            for retry in retries_by_email[task.email]:
                goals, goals_code = rules.check_goals(retry.sent.goals)
                birth_date, birth_date_code = rules.check_birth_date(
                    retry.sent.date_of_birth, retry.ts
                )
                if goals_code == birth_date_code == "OK":
                    repairs.append((retry.seq, ",".join(goals), birth_date))
            repair = repairs[0] if repairs else (None, None, None)
            yield task.member_id, task.email, task.seq, task.code, len(
                retries_by_email[task.email]
            ), *repair


def chat_signup(data):
    return [
        task.pick("conv_id", "turn", *TASK_OUTCOME)
        for task in chats.sign_up(data, chats.route_turns(data))[0]
    ]


def chat_signup_by_rules(data):
    tasks, service = chats.sign_up(data, chats.rule_intents(data))
    registered = [task for task in tasks if task.member_id]
    return [
        (
            *service.members[task.member_id].pick(*MEMBER_COLUMNS),
            task.conv_id,
            task.turn,
        )
        for task in registered
    ]


def merge_signup_channels(data):
    commands = [
        ((request.ts, 0, request.seq), "api", request)
        for request in data.calls("register", "onboard")
    ]
    commands += [
        ((task.ts, 1, task.seq), "agent", rules.read_intent(task.body))
        for task in data.tasks
    ]
    hand_offs = [turn for turn in chats.route_turns(data) if turn.route == "hand_off"]
    commands += [
        ((turn.ts, 2, turn.conv_id, turn.turn), "chat", turn) for turn in hand_offs
    ]

    service = Service(data.members)
    registered_via = {}
    onboarded_via = {}
    conflict_counts = Counter()
    for (ts, *_), channel, command in sorted(commands, key=lambda entry: entry[0]):
        outcome = (
            service.call(command) if channel == "api" else service.run_task(command, ts)
        )
        conflict_counts[outcome.email] += outcome.code == "EMAIL_TAKEN"
        if outcome.registered_at:
            registered_via[outcome.member_id] = channel
        if outcome.onboarded_at:
            onboarded_via[outcome.member_id] = channel
    for member_id, channel in registered_via.items():
        member = service.members[member_id]
        member_values = member.pick(
            "id", "email", "status", "goals", "registered_at", "onboarded_at"
        )
        yield *member_values, channel, onboarded_via.get(member_id), conflict_counts[
            member.email
        ]
