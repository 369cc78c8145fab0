"""Field validation and JSON body parsing rules."""

import hashlib
import json
import re
import unicodedata
import uuid
from datetime import date, datetime

from tests.plain.data import Row

GOALS = ["SLEEP_BETTER", "MOVE_MORE", "EAT_WELL", "STRESS_LESS", "BUILD_STRENGTH"]
REQUIRED = ["full_name", "email", "goals"]


def trim(text):
    return text.strip("".join(map(chr, range(0x21))))


def is_blank(text):
    def is_whitespace(character):
        is_separator = (
            unicodedata.category(character)[0] == "Z"
            and character not in "\u00a0\u2007\u202f"
        )
        return is_separator or character in "\t\n\v\f\r\x1c\x1d\x1e\x1f"

    return text is None or not trim(text) or all(map(is_whitespace, text))


def check_email(text):
    if is_blank(text):
        return None, "EMAIL_BLANK"
    email = trim(text).lower()
    local_part, _, domain = email.partition("@")
    if (
        not local_part
        or "@" in domain
        or "." not in domain[1:-1]
        or set(email) & set(" \t\n\v\f\r")
    ):
        return email, "EMAIL_INVALID"
    return email, "EMAIL_TOO_LONG" if len(email) > 320 else "OK"


def valid_email(text):
    email, code = check_email(text)
    return email if code == "OK" else None


def utf16_length(name):
    return None if name is None else len(name.encode("utf-16-le")) // 2


def check_name(text):
    if is_blank(text):
        return None, "NAME_BLANK"
    return trim(text), "NAME_TOO_LONG" if utf16_length(trim(text)) > 120 else "OK"


def check_id(text):
    groups = (text or "").split("-")
    if [len(group) for group in groups] == [8, 4, 4, 4, 12] and set(text) <= set(
        "0123456789abcdefABCDEF-"
    ):
        return text.lower(), "OK"
    return None, "ID_INVALID"


def new_id(email):
    return str(uuid.UUID(hashlib.md5(f"member:{email}".encode()).hexdigest()))


def in_catalogue_order(goals):
    return [goal for goal in GOALS if goal in goals]


def check_goals(goals):
    if not goals:
        return None, "GOALS_EMPTY"
    return (
        (in_catalogue_order(goals), "OK")
        if set(goals) <= set(GOALS)
        else (None, "GOAL_UNKNOWN")
    )


def check_birth_date(text, now):
    if not text:
        return None, "OK"
    try:
        birth_date = date.fromisoformat(
            text if re.fullmatch(r"\d{4}-\d\d-\d\d", text, re.ASCII) else ""
        )
    except ValueError:
        return None, "DOB_INVALID"
    return birth_date, "DOB_NOT_PAST" if birth_date >= now.date() else "OK"


def highest_priority_code(order, *codes):
    return next((code for code in order.split() if code in codes), "OK")


def parse_json_object(text, may_go_on=False, **options):
    def reject_constant(constant):
        raise ValueError(constant)

    text = (text or "").strip(" \t\n\r")
    try:
        value, end = json.JSONDecoder(
            parse_constant=reject_constant, **options
        ).raw_decode(text)
    except ValueError:
        return None
    return (
        value if isinstance(value, dict) and (may_go_on or end == len(text)) else None
    )


def to_json_text(keys, values):
    """Serialize to compact JSON with uppercase hex escapes and microsecond-precision timestamps."""

    def to_iso(value):
        return (
            value.isoformat(timespec="microseconds")[:-6] + "Z"
            if isinstance(value, datetime)
            else value.isoformat()
        )

    text = json.dumps(
        dict(zip(keys, values)),
        default=to_iso,
        ensure_ascii=False,
        separators=(",", ":"),
    )
    return re.sub(
        r"\\(?:u(00..)|.)",
        lambda escape: "\\u" + escape[1].upper() if escape[1] else escape[0],
        text,
    )


def read_body(body, **json_keys):
    """Parse a JSON body into a Row using a field-to-JSON-key mapping. Return None if the body is malformed."""

    def to_string(value):
        if isinstance(value, list | dict):
            raise TypeError
        return json.dumps(value) if isinstance(value, bool) else value

    def to_string_list(values):
        if values is not None and not isinstance(values, list):
            raise TypeError
        return values and [to_string(value) for value in values]

    payload = parse_json_object(body, may_go_on=True, parse_int=str, parse_float=str)
    try:
        return Row(
            **{
                name: (to_string_list if name == "goals" else to_string)(
                    payload.get(key)
                )
                for name, key in json_keys.items()
            }
        )
    except (TypeError, AttributeError):
        return None


def read_registration(body):
    return read_body(body, email="email", full_name="fullName")


def read_onboarding(body):
    return read_body(body, goals="goals", date_of_birth="dateOfBirth")


def read_intent(body):
    return read_body(
        body,
        full_name="full_name",
        email="email",
        goals="goals",
        date_of_birth="date_of_birth",
    )


def missing_fields(intent):
    return [name for name in REQUIRED if not getattr(intent, name)]
