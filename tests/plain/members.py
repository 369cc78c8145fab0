"""Reference implementations of the jobs on the member table, save feed, dump and event log."""

import re
from collections import Counter
from datetime import datetime

from tests.plain import rules
from tests.plain.data import MEMBER_COLUMNS, SNAPSHOT_AT, Row, group_by

RESPONSE_KEYS = (
    "id",
    "email",
    "fullName",
    "status",
    "goals",
    "dateOfBirth",
    "registeredAt",
    "onboardedAt",
)
EVENT_COLUMNS = ("event_type", "member_id", "email", "goals", "occurred_at")


def decode(member, now=SNAPSHOT_AT):
    goals, birth_date, codes = None, None, []
    if not rules.is_blank(member.goals):
        goals, code = rules.check_goals(
            [token for token in map(rules.trim, member.goals.split(",")) if token]
        )
        birth_date = member.date_of_birth
        codes += [
            code,
            "DOB_NOT_PAST" if birth_date and birth_date >= now.date() else "OK",
        ]
    (email, email_code), (name, name_code) = rules.check_email(
        member.email
    ), rules.check_name(member.full_name)
    codes += [rules.check_id(member.id)[1], email_code, name_code]
    codes += ["OK" if member.status in ("REGISTERED", "ONBOARDED") else "ROW_CORRUPT"]
    if error_code := next((code for code in codes if code != "OK"), None):
        return Row(id=member.id, code=error_code)
    return member.but(
        email=email, full_name=name, goals=goals, date_of_birth=birth_date, code="OK"
    )


def views_by_id(data, now=SNAPSHOT_AT):
    decoded = (decode(member, now) for member in data.members)
    return {
        row.id: row.but(goals=row.goals or []) for row in decoded if row.code == "OK"
    }


def welcome(name, member_id, goals):
    return f"Welcome, {name}! Member {member_id} is now ONBOARDED. Goals: {', '.join(goals)}."


def scan_members(data):
    return [member.pick(*MEMBER_COLUMNS) for member in data.members]


def decode_members(data):
    return [decode(member).pick(*MEMBER_COLUMNS, "code") for member in data.members]


def member_views(data):
    return [view.pick(*MEMBER_COLUMNS) for view in views_by_id(data).values()]


def export_members(data):
    return [
        (view[0], rules.to_json_text(RESPONSE_KEYS, view))
        for view in member_views(data)
    ]


def member_summaries(data):
    for view in views_by_id(data).values():
        if view.status == "ONBOARDED":
            labels = ", ".join(goal.lower().replace("_", " ") for goal in view.goals)
            yield view.id, view.full_name.split(" ")[0], labels, welcome(
                view.full_name, view.id, view.goals
            )


def fetch_members(data, now=SNAPSHOT_AT):
    ids = {member.id for member in data.members}
    valid_views = views_by_id(data, now)
    for request in data.calls("fetch"):
        member_id, code = rules.check_id(request.member_id)
        if code == "OK" and member_id not in valid_views:
            code = "ROW_CORRUPT" if member_id in ids else "MEMBER_NOT_FOUND"
        yield request.seq, member_id, code, *_flatten_view(
            valid_views.get(member_id)
        ).pick(*MEMBER_COLUMNS[1:])


def lookup_by_email(data, now=SNAPSHOT_AT):
    members_by_email = group_by(data.members, lambda member: member.email)
    valid_views = views_by_id(data, now)
    for check in data.checks:
        email, code = rules.check_email(check.email)
        owner_id = min(
            (member.id for member in members_by_email[email] if code == "OK"),
            default=None,
        )
        email_taken = owner_id is not None if code == "OK" else None
        yield check.check_id, email, code, email_taken, owner_id, *_flatten_view(
            valid_views.get(owner_id)
        ).pick("full_name", "status", "goals")


fetch_members_indexed = fetch_members
lookup_by_email_indexed = lookup_by_email


def _flatten_view(view):
    return view.but(goals=",".join(view.goals)) if view else Row()


def flatten_saves(data):
    for save in data.saves:
        goals, birth_date = save.profile.values() if save.profile else (None, None)
        text = (
            None
            if goals is None
            else ",".join(goal for goal in goals if goal is not None)
        )
        yield save.but(goals=text, date_of_birth=birth_date)


def encode_members(data):
    return [save.pick("seq", *MEMBER_COLUMNS) for save in flatten_saves(data)]


def _states_per_member(data):
    return group_by(
        [*data.members, *flatten_saves(data)], lambda state: state.id
    ).values()


def upsert_members(data):
    for states in _states_per_member(data):
        action = (
            "kept"
            if states[-1].seq is None
            else "replaced" if states[0].seq is None else "inserted"
        )
        yield *states[-1].pick(*MEMBER_COLUMNS, "seq"), action


def upsert_members_indexed(data):
    for group in group_by(
        (states[-1] for states in _states_per_member(data)), lambda member: member.email
    ).values():
        owner_id = min(member.id for member in group)
        yield from (
            (*member.pick(*MEMBER_COLUMNS), member.id == owner_id) for member in group
        )


def commit_sequentially(data):
    """Apply saves in order and return the outcome of each save and the final member table."""
    table = {member.id: member for member in data.members}
    outcomes = []
    max_lengths = {"email": 320, "full_name": 120, "status": 20, "goals": 255}
    for save in flatten_saves(data):
        member_id, code = rules.check_id(save.id)
        length_errors = [
            f"{name.upper()}_TOO_LONG"
            for name, limit in max_lengths.items()
            if len(getattr(save, name) or "") > limit
        ]
        conflicting_ids = [
            other.id
            for other in table.values()
            if other.email == save.email and other.id != member_id
        ]
        if code != "OK" or length_errors:
            outcomes.append(
                (
                    save.seq,
                    member_id,
                    length_errors[0] if code == "OK" else code,
                    None,
                    None,
                )
            )
        elif conflicting_ids:
            outcomes.append(
                (save.seq, member_id, "EMAIL_TAKEN", None, min(conflicting_ids))
            )
        else:
            outcomes.append(
                (
                    save.seq,
                    member_id,
                    "OK",
                    "replaced" if member_id in table else "inserted",
                    None,
                )
            )
            table[member_id] = save.but(id=member_id)
    return outcomes, [member.pick(*MEMBER_COLUMNS) for member in table.values()]


def commit_member_saves(data):
    return commit_sequentially(data)[0]


def member_history(data):
    for states in _states_per_member(data):
        values = [state.pick(*MEMBER_COLUMNS) for state in states]
        versions = [
            state
            for state, value, previous in zip(states, values, [None, *values])
            if value != previous
        ]
        for number, (version, next_version) in enumerate(
            zip(versions, [*versions[1:], Row()]), start=1
        ):
            yield *version.pick(
                *MEMBER_COLUMNS
            ), number, version.seq, next_version.seq, version.ts, next_version.seq is None


def audit_member_saves(data):
    table = {member.id: member for member in data.members}
    members_by_email = group_by(data.members, lambda member: member.email)
    for save in flatten_saves(data):
        violations = {
            "EMAIL_REUSED": any(
                owner.id != save.id for owner in members_by_email[save.email]
            )
        }
        if previous := table.get(save.id):
            profile_columns = "goals", "date_of_birth", "onboarded_at"
            violations["EMAIL_CHANGED"] = save.email != previous.email
            violations["NAME_CHANGED"] = save.full_name != previous.full_name
            violations["REGISTERED_AT_CHANGED"] = (
                save.registered_at != previous.registered_at
            )
            violations["STATUS_REVERTED"] = (
                previous.status == "ONBOARDED" != save.status
            )
            both_onboarded = previous.status == "ONBOARDED" == save.status
            violations["PROFILE_OVERWRITTEN"] = both_onboarded and save.pick(
                *profile_columns
            ) != previous.pick(*profile_columns)
        yield from (
            (save.seq, save.id, violation)
            for violation, detected in violations.items()
            if detected
        )
        table[save.id] = save
        members_by_email[save.email].append(save)


def _row_level_violations(row):
    for name in ("id", "email", "full_name", "status", "registered_at"):
        if getattr(row, name) is None:
            yield f"{name.upper()}_NULL"
    for name, limit in (
        ("email", 320),
        ("full_name", 120),
        ("status", 20),
        ("goals", 255),
    ):
        if len(getattr(row, name) or "") > limit:
            yield f"{name.upper()}_TOO_LONG"


def audit_members(data):
    id_counts = Counter(row.id.lower() for row in data.dump if row.id is not None)
    email_counts = Counter(row.email for row in data.dump if row.email is not None)
    for row in data.dump:
        violations = list(_row_level_violations(row))
        violations += ["ID_REPEATED"] * (
            row.id is not None and id_counts[row.id.lower()] > 1
        )
        violations += ["EMAIL_REPEATED"] * (email_counts[row.email] > 1)
        yield from ((row.id, row.email, violation) for violation in violations)


def audit_lifecycle(data):
    email_counts = Counter(
        rules.check_email(member.email)[0] for member in data.members
    )
    for member in data.members:
        email = rules.check_email(member.email)[0]
        birth_date = member.date_of_birth
        onboarded_at = member.onboarded_at
        has_goals = not rules.is_blank(member.goals)
        violations = {
            "ONBOARDED_WITHOUT_GOALS": member.status == "ONBOARDED" and not has_goals,
            "ONBOARDED_WITHOUT_TIME": member.status == "ONBOARDED" and not onboarded_at,
            "PROFILE_TOO_EARLY": member.status == "REGISTERED"
            and (has_goals or birth_date or onboarded_at),
            "ONBOARDED_BEFORE_REGISTERED": onboarded_at
            and onboarded_at < member.registered_at,
            "BIRTH_NOT_PAST": birth_date
            and onboarded_at
            and birth_date >= onboarded_at.date(),
            "EMAIL_NOT_NORMAL": email and email != member.email,
            "EMAIL_SHARED": email and email_counts[email] > 1,
        }
        yield from (
            (member.id, violation)
            for violation, detected in violations.items()
            if detected
        )


def diff_member_dump(data):
    dump_by_id = group_by(
        {row.pick(*MEMBER_COLUMNS) for row in data.dump if row.id is not None},
        lambda row: row[0],
    )
    current_by_id = {row[0]: row for row in scan_members(data)}
    for member_id in {*dump_by_id, *current_by_id}:
        old_rows, new_row = dump_by_id[member_id], current_by_id.get(member_id)
        if len(old_rows) != 1 or not new_row:
            yield member_id, (
                "AMBIGUOUS" if len(old_rows) > 1 else "REMOVED" if old_rows else "ADDED"
            ), None, not old_rows
        elif changed_columns := [
            name
            for name, before, after in zip(MEMBER_COLUMNS, old_rows[0], new_row)
            if before != after
        ]:
            became_onboarded = (old_rows[0][3], new_row[3]) == (
                "REGISTERED",
                "ONBOARDED",
            )
            identity_unchanged = not {"email", "full_name", "registered_at"} & set(
                changed_columns
            )
            yield member_id, "CHANGED", ",".join(
                changed_columns
            ), became_onboarded and identity_unchanged


def restore_member_dump(data):
    def nulls_first(values):
        return [(value is not None, value) for value in values]

    rows = [
        row.but()
        for row in {row.pick(*MEMBER_COLUMNS): row for row in data.dump}.values()
    ]
    valid = [
        row
        for row in rows
        if not any(_row_level_violations(row)) and rules.check_id(row.id)[0]
    ]
    valid.sort(key=lambda row: nulls_first(row.pick(*MEMBER_COLUMNS[:7])))
    valid.sort(key=lambda row: nulls_first([row.onboarded_at]), reverse=True)
    latest_per_id = [
        group[0] for group in group_by(valid, lambda row: row.id.lower()).values()
    ]
    latest_per_id.sort(key=lambda row: (row.registered_at, row.id))
    restored = [
        group[0] for group in group_by(latest_per_id, lambda row: row.email).values()
    ]
    for verdict, remaining in (
        ("INVALID", rows),
        ("SUPERSEDED", valid),
        ("EMAIL_TAKEN", latest_per_id),
        ("RESTORED", restored),
    ):
        for row in remaining:
            row.verdict = verdict
    return [row.pick(*MEMBER_COLUMNS, "verdict") for row in rows]


def member_events(data):
    for view in views_by_id(data).values():
        yield "MemberRegistered", view.id, view.email, None, view.registered_at
        if view.status == "ONBOARDED" and view.onboarded_at:
            yield "MemberOnboarded", view.id, None, ",".join(
                view.goals
            ) or None, view.onboarded_at


def log_lines(data):
    for event_type, member_id, email, goals, ts in member_events(data):
        text = None
        if email or goals:
            payload = (
                f"email={email}" if email else f"goals=[{goals.replace(',', ', ')}]"
            )
            iso_ts = ts.isoformat(
                timespec=(
                    "milliseconds"
                    if ts.microsecond and ts.microsecond % 1000 == 0
                    else "auto"
                )
            )
            text = f"Domain event: {event_type}[memberId={member_id}, {payload}, occurredAt={iso_ts[:-6]}Z]"
        yield ts, text, event_type, member_id, "OK" if text else "GOALS_EMPTY"


def _parse_event(text):
    pattern = r"(\w+)\[memberId=(.{36}), (\w+)=(.+), occurredAt=(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,9})?Z)\]"
    if not (match := re.fullmatch(pattern, text, re.ASCII | re.DOTALL)):
        raise ValueError(text)
    event_type, member_id, field, value, iso_ts = match.groups()
    event = Row(
        code="OK",
        event_type=event_type,
        member_id=member_id,
        occurred_at=datetime.fromisoformat(iso_ts),
    )
    if rules.check_id(member_id)[0] == member_id:
        if (event_type, field) == ("MemberRegistered", "email") and not set(
            value
        ) & set(" \t\n\v\f\r"):
            return event.but(email=value)
        goals = value[1:-1].split(", ")
        if (event_type, field, value[0] + value[-1]) == (
            "MemberOnboarded",
            "goals",
            "[]",
        ):
            if rules.check_goals(goals)[0]:
                return event.but(goals=",".join(goals))
    raise ValueError(text)


def parse_logged_events(data):
    for line in data.lines:
        _, marker, text = (line.log_text or "").partition("Domain event: ")
        if marker:
            try:
                yield _parse_event(text).but(line_id=line.line_id)
            except ValueError:
                yield Row(line_id=line.line_id, code="UNPARSEABLE")


def events(data, event_type=None):
    return [
        event
        for event in parse_logged_events(data)
        if event.code == "OK" and event_type in (None, event.event_type)
    ]


def parse_event_log(data):
    return [
        event.pick("line_id", "code", *EVENT_COLUMNS)
        for event in parse_logged_events(data)
    ]


def reconcile_event_log(data):
    events_by_member = group_by(events(data), lambda event: event.member_id)
    for member in data.members:
        logged_events = events_by_member.pop(member.id, [])
        registrations = {
            (event.email, event.occurred_at) for event in logged_events if event.email
        }
        onboardings = {
            (event.goals, event.occurred_at) for event in logged_events if event.goals
        }
        onboarded = member.status == "ONBOARDED"
        issues = {
            "REGISTRATION_NOT_LOGGED": not registrations,
            "REGISTRATION_DIFFERS": registrations
            and (member.email, member.registered_at) not in registrations,
            "ONBOARDING_NOT_LOGGED": onboarded and not onboardings,
            "ONBOARDING_NOT_STORED": not onboarded and onboardings,
            "ONBOARDING_DIFFERS": onboarded
            and onboardings
            and (member.goals, member.onboarded_at) not in onboardings,
            "ONBOARDED_TWICE": len(onboardings) > 1,
        }
        yield from (
            (member.id, issue) for issue, detected in issues.items() if detected
        )
    yield from ((member_id, "UNKNOWN_MEMBER") for member_id in events_by_member)
