"""Expected final output of the incremental jobs, computed in a single batch."""

from collections import Counter
from datetime import UTC, datetime, timedelta

from tests.plain import chats, members, rules, signups
from tests.plain.data import MEMBER_COLUMNS, Row, group_by
from tests.plain.service import replay

AFTER_THE_REQUESTS = datetime(2026, 7, 1, tzinfo=UTC)


def update_member_table(data):
    return [member.pick(*MEMBER_COLUMNS) for member in replay(data)[1].members.values()]


def _data_after_replay(data):
    return Row(
        members=list(replay(data)[1].members.values()),
        checks=data.checks,
        calls=data.calls,
    )


def fetch_members_from_store(data):
    return members.fetch_members(_data_after_replay(data), AFTER_THE_REQUESTS)


def lookup_by_email_from_store(data):
    return members.lookup_by_email(_data_after_replay(data), AFTER_THE_REQUESTS)


def publish_events(data):
    for outcome in replay(data, "register", "onboard")[0]:
        if outcome.code == "OK":
            event_type = (
                "MemberRegistered" if outcome.kind == "register" else "MemberOnboarded"
            )
            yield outcome.seq, event_type, *outcome.pick(
                "member_id", "email", "goals", "ts"
            )


def stream_commands(data):
    outcomes, service = replay(data, "register", "onboard")
    for outcome in outcomes:
        yield *outcome.pick("seq", "kind", "member_id", "code"), service.members.get(
            outcome.member_id, Row()
        ).status


def stream_agent_tasks(data):
    tasks, service = signups.run_tasks(data)
    return [
        (*service.members[task.member_id].pick(*MEMBER_COLUMNS), task.seq)
        for task in tasks
        if task.member_id
    ]


def stream_intake(data):
    for *fields, missing in chats.extract_intents(data):
        yield *fields, not missing, chats.follow_up_question(missing and [missing])


def stream_idle_chats(data):
    max_event_time = max((turn.ts for turn in data.turns), default=None)
    intents = {row[:2]: row[2:] for row in chats.extract_intents(data)}
    for turns in group_by(
        (turn for turn in data.turns if turn.speaker == "user"),
        lambda turn: turn.conv_id,
    ).values():
        for turn, next_turn in zip(turns, [*turns[1:], Row(ts=max_event_time)]):
            key = turn.pick("conv_id", "turn")
            deadline = turn.ts + timedelta(minutes=10)
            if key in intents and intents[key][-1] and next_turn.ts > deadline:
                reply_outcome = (
                    "resumed"
                    if next_turn.pick("conv_id", "turn") in intents
                    else "quit"
                )
                yield *key, deadline, (
                    reply_outcome if next_turn.speaker else "silent"
                ), *intents[key]


def stream_member_upserts(data):
    return [row[:-1] for row in members.upsert_members(data)]


def stream_member_commits(data):
    return members.commit_member_saves(data)


def _on_time_events_by_member(data, event_type):
    sorted_events = sorted(
        members.events(data, event_type),
        key=lambda event: (event.occurred_at, event.line_id),
    )
    return group_by(sorted_events, lambda event: event.member_id)


def stream_event_projection(data):
    registrations = _on_time_events_by_member(data, "MemberRegistered")
    onboardings = _on_time_events_by_member(data, "MemberOnboarded")
    for member_id in {*registrations, *onboardings}:
        registration = [*registrations[member_id], Row()][0]
        onboarding = [*onboardings[member_id], Row()][0]
        status = "ONBOARDED" if onboarding.goals else "REGISTERED"
        yield member_id, registration.email, status, onboarding.goals, registration.occurred_at, onboarding.occurred_at


def stream_event_counts(data):
    distinct_events = {
        event.pick(*members.EVENT_COLUMNS) for event in members.events(data)
    }
    counts = Counter(
        (event[-1].replace(minute=0, second=0, microsecond=0), event[0])
        for event in distinct_events
    )
    return [(*key, count) for key, count in counts.items()]


def stream_welcome_messages(data):
    views = members.views_by_id(data)
    for member_id, (event, *_) in group_by(
        members.events(data, "MemberOnboarded"), lambda e: e.member_id
    ).items():
        if view := views.get(member_id):
            message = members.welcome(view.full_name, member_id, event.goals.split(","))
            yield member_id, event.line_id, view.email, message


def stream_onboarding_deadlines(data):
    max_event_time = max(
        (event.occurred_at for event in members.events(data)), default=None
    )
    onboardings = _on_time_events_by_member(data, "MemberOnboarded")
    for member_id, (registration, *_) in _on_time_events_by_member(
        data, "MemberRegistered"
    ).items():
        start, deadline = (
            registration.occurred_at,
            registration.occurred_at + timedelta(days=1),
        )
        times_in_window = [
            event.occurred_at
            for event in onboardings[member_id]
            if start <= event.occurred_at <= deadline
        ]
        status = (
            "on_time"
            if times_in_window
            else "overdue" if deadline < max_event_time else "pending"
        )
        yield member_id, start, deadline, min(times_in_window, default=None), status


def stream_request_bursts(data):
    sorted_calls = sorted(data.calls("onboard", "fetch"), key=lambda call: call.ts)
    for member_id, calls in group_by(
        sorted_calls, lambda call: rules.check_id(call.member_id)[0]
    ).items():
        sessions = []
        for call in calls if member_id else ():
            if not sessions or call.ts - sessions[-1][-1].ts > timedelta(seconds=60):
                sessions.append([])
            sessions[-1].append(call)
        for session in sessions:
            if len(session) >= 5:
                onboarding_count = sum(call.kind == "onboard" for call in session)
                yield member_id, session[0].ts, session[-1].ts, len(
                    session
                ), onboarding_count


def recover_member_table(data):
    restored = [
        Row(**dict(zip(MEMBER_COLUMNS, row)))
        for row in members.restore_member_dump(data)
        if "RESTORED" in row
    ]
    table = {
        row.id.lower(): row.but(id=row.id.lower(), origin="dump") for row in restored
    }
    for (
        member_id,
        email,
        status,
        goals,
        registered_at,
        onboarded_at,
    ) in stream_event_projection(data):
        updates = {
            "status": status,
            "goals": goals and ",".join(rules.check_goals(goals.split(","))[0]),
        }
        updates |= {"date_of_birth": None, "onboarded_at": onboarded_at}
        if member_id not in table:
            table[member_id] = Row(
                id=member_id,
                email=email,
                registered_at=registered_at,
                origin="log",
                **updates,
            )
        elif status == "ONBOARDED" != table[member_id].status:
            table[member_id] = table[member_id].but(origin="rolled_forward", **updates)
    for email, group in group_by(table.values(), lambda row: row.email).items():
        for row in group:
            email_taken = email and any(
                (other.registered_at, other.id) < (row.registered_at, row.id)
                for other in group
            )
            issues = {
                "REGISTRATION_LOST": email is None,
                "EMAIL_TAKEN": email_taken,
                "NAME_LOST": row.full_name is None,
            }
            yield *row.pick(*MEMBER_COLUMNS, "origin"), next(
                (issue for issue in issues if issues[issue]), "RECOVERED"
            )
