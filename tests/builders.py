"""Builders for small inputs to example-based tests. All people, addresses and chat messages are synthetic."""

import json
from datetime import UTC, datetime

import pyarrow as pa

from tests.awkward import SCHEMAS
from tests.plain.rules import new_id

NOW = datetime(2026, 7, 9, 10, tzinfo=UTC)
EARLIER = datetime(2026, 1, 5, 8, 30, tzinfo=UTC)
ADA_EMAIL = "ada@example.com"
ADA_ID = "8349bf8f-da39-0f3b-119f-df5344af24a4"


def make_arrow_table(name, rows):
    return pa.Table.from_pylist(list(rows), schema=pa.schema(SCHEMAS[name]))


def make_df(spark, name, rows=()):
    """Create a DataFrame with the schema of the named input table."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def member(email=ADA_EMAIL, **fields):
    defaults = {
        "id": new_id(email),
        "email": email,
        "full_name": "Existing Member",
        "registered_at": EARLIER,
    }
    status_fields = (
        {"status": "ONBOARDED", "onboarded_at": EARLIER}
        if "goals" in fields
        else {"status": "REGISTERED"}
    )
    return defaults | status_fields | fields


def register(email=ADA_EMAIL, name="Ada Lind", **fields):
    return {
        "kind": "register",
        "body": json.dumps({"email": email, "fullName": name}),
    } | fields


def onboard(goals=("SLEEP_BETTER",), born=None, member_id=ADA_ID, **fields):
    body = json.dumps({"goals": goals, "dateOfBirth": born})
    return {"kind": "onboard", "member_id": member_id, "body": body} | fields


def fetch(member_id=ADA_ID, **fields):
    return {"kind": "fetch", "member_id": member_id} | fields


def intent(**fields):
    return json.dumps(
        {"full_name": "Ada Lind", "email": ADA_EMAIL, "goals": ["EAT_WELL"]} | fields
    )


def with_sequence_numbers(*rows, start=1):
    """Add an increasing ``seq`` to the rows, and a fixed default ``ts`` to those without one."""
    return [{"seq": seq, "ts": NOW} | row for seq, row in enumerate(rows, start)]


def chat(*utterances, conv_id=1):
    """Build the turns of one conversation. Each utterance is either user text or a ``(speaker, text)`` tuple."""
    messages = [
        utterance if isinstance(utterance, tuple) else ("user", utterance)
        for utterance in utterances
    ]
    return [
        {
            "conv_id": conv_id,
            "turn": turn,
            "ts": NOW,
            "speaker": speaker,
            "utterance": text,
        }
        for turn, (speaker, text) in enumerate(messages)
    ]


def reply(turn, text, conv_id=1):
    return {"conv_id": conv_id, "turn": turn, "ts": NOW, "reply": text}


def log_line(line_id, occurred_at, goals=None, member_id=ADA_ID):
    """Build a log line for an onboarding event if ``goals`` is given, otherwise for a registration event."""
    event_type, payload = (
        ("MemberOnboarded", f"goals=[{goals}]")
        if goals
        else ("MemberRegistered", f"email={ADA_EMAIL}")
    )
    text = f"INFO Domain event: {event_type}[memberId={member_id}, {payload}, occurredAt={occurred_at.isoformat()[:-6]}Z]"
    return {"line_id": line_id, "logged_at": occurred_at, "log_text": text}
