"""Reference implementations of the request ingestion and field validation jobs."""

from tests.plain import rules


def _parseable_requests(data, kind):
    parse = rules.read_registration if kind == "register" else rules.read_onboarding
    return [
        (request, payload)
        for request in data.calls(kind)
        if (payload := parse(request.body))
    ]


def ingest_registrations(data):
    for request in data.calls("register"):
        if payload := rules.read_registration(request.body):
            codes = (
                rules.check_email(payload.email)[1],
                rules.check_name(payload.full_name)[1],
            )
            yield request.seq, request.ts, payload.email, payload.full_name, rules.highest_priority_code(
                "EMAIL_BLANK NAME_BLANK", *codes
            )
        else:
            yield request.seq, request.ts, None, None, "MALFORMED_JSON"


def ingest_onboardings(data):
    for request in data.calls("onboard"):
        fields = None, None, "MALFORMED_JSON"
        if payload := rules.read_onboarding(request.body):
            codes = (
                rules.check_goals(payload.goals)[1],
                rules.check_birth_date(payload.date_of_birth, request.ts)[1],
            )
            fields = (
                payload.goals,
                payload.date_of_birth,
                rules.highest_priority_code(
                    "GOAL_UNKNOWN DOB_INVALID GOALS_EMPTY", *codes
                ),
            )
        yield request.seq, request.ts, request.member_id, *fields


def ingest_intents(data):
    for task in data.tasks:
        if intent := rules.read_intent(task.body):
            missing = ", ".join(rules.missing_fields(intent))
            yield task.seq, task.ts, *vars(intent).values(), missing, (
                "INTENT_INCOMPLETE" if missing else "OK"
            )
        else:
            yield task.seq, task.ts, *[None] * 5, "MALFORMED_JSON"


def clean_emails(data):
    return [(check.check_id, *rules.check_email(check.email)) for check in data.checks]


def clean_names(data):
    for request, payload in _parseable_requests(data, "register"):
        name, code = rules.check_name(payload.full_name)
        yield request.seq, name, rules.utf16_length(name), code


def clean_member_ids(data):
    return [
        (request.seq, *rules.check_id(request.member_id))
        for request in data.calls("onboard", "fetch")
    ]


def clean_goals(data):
    return [
        (request.seq, *rules.check_goals(payload.goals))
        for request, payload in _parseable_requests(data, "onboard")
    ]


def check_birth_dates(data):
    parsed = _parseable_requests(data, "onboard")
    return [
        (request.seq, *rules.check_birth_date(payload.date_of_birth, request.ts))
        for request, payload in parsed
    ]
