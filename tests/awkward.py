"""Generators for small tables full of the edge cases that their data contracts allow.

All people, addresses, chats and malformed strings are synthetic. Values are drawn from short lists to force key
collisions and timestamp ties. The data is skewed toward one id, one email, one chat and one group of duplicates.
"""

import json
import random
import uuid
from datetime import UTC, date, datetime, timedelta
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from tests.plain.data import MEMBER_COLUMNS
from tests.plain.rules import GOALS, new_id

TEXT = pa.string()
NUMBER = pa.int64()
INSTANT = pa.timestamp("us", tz="UTC")
MEMBER_FIELDS = dict(zip(MEMBER_COLUMNS, [TEXT] * 5 + [pa.date32(), INSTANT, INSTANT]))
PROFILE_TYPE = pa.struct({"goals": pa.list_(TEXT), "date_of_birth": pa.date32()})
SCHEMAS = {
    "members": MEMBER_FIELDS,
    "member_dump": MEMBER_FIELDS,
    "member_saves": {"seq": NUMBER, "ts": INSTANT, "profile": PROFILE_TYPE}
    | {
        name: dtype
        for name, dtype in MEMBER_FIELDS.items()
        if name not in PROFILE_TYPE.names
    },
    "api_requests": {
        "seq": NUMBER,
        "ts": INSTANT,
        "kind": TEXT,
        "member_id": TEXT,
        "body": TEXT,
    },
    "email_checks": {"check_id": NUMBER, "ts": INSTANT, "email": TEXT},
    "agent_tasks": {"seq": NUMBER, "ts": INSTANT, "body": TEXT},
    "chat_turns": {
        "conv_id": NUMBER,
        "turn": NUMBER,
        "ts": INSTANT,
        "speaker": TEXT,
        "utterance": TEXT,
    },
    "model_replies": {"conv_id": NUMBER, "turn": NUMBER, "ts": INSTANT, "reply": TEXT},
    "service_logs": {"line_id": NUMBER, "logged_at": INSTANT, "log_text": TEXT},
}

JUNE_START = datetime(2026, 6, 1, tzinfo=UTC)
NAMES = ["Ada Lind", "Bo", "Émile D'Arc", "Ζωή Κάλλας", "ada lind", "Cy  Two-Spaces"]
EDGE_CASE_NAMES = [
    "",
    " ",
    "\x01",
    "\u2003",
    "\xa0",
    "\x01\u2003",
    " Ada Lind\n",
    'Q "q" \\ /\x1f\x7f\u2028.',
]
EDGE_CASE_NAMES += [
    "x" * 120,
    " " + "x" * 120 + " ",
    "x" * 121,
    "😀" * 60,
    "😀" * 61,
    "é" * 120,
    "%s %d",
]
EDGE_CASE_EMAILS = [
    "",
    "\t",
    "\u2003",
    "a@b",
    "a@@b.c",
    "a b@c.d",
    "@b.c",
    "a@b.",
    "a@.b",
    "a@b..c",
    "a\vb@c.d",
    "a@b.c\xa0",
]
EDGE_CASE_EMAILS += [
    "İS@ΟΔΟΣ.gr",
    "a😀@b.c",
    "a😁@b.c",
    "[x]@b.c",
    "%s@b",
    "x" * 316 + "@b.c",
    "x" * 317 + "@b.c",
    "+@b.c",
]
EDGE_CASE_GOALS = [
    None,
    [],
    [None],
    ["FLY"],
    ["eat_well"],
    [" EAT_WELL"],
    ["EAT_WELL", None],
    ["EAT_WELL"] * 3,
]
EDGE_CASE_STORED_GOALS = [
    "",
    " ",
    ",",
    "\u2003",
    " EAT_WELL, ,SLEEP_BETTER,",
    "FLY",
    "EAT_WELL,EAT_WELL",
    "MOVE_MORE," * 26,
]
EDGE_CASE_DATES = [
    None,
    "",
    " ",
    "1990-02-30",
    "1990-4-2",
    "1990",
    "1990-01-01 ",
    "1990-01-01\n",
    "0000-01-01",
    "0001-01-01",
]
EDGE_CASE_DATES += [
    "1582-10-10",
    "2026-06-01",
    "2026-06-02",
    "9999-12-31",
    "١٩٩٠-01-01",
    "1990-01-01T00:00:00",
]
EDGE_CASE_JSON_VALUES = [
    7,
    -0.0,
    True,
    ["x"],
    [["EAT_WELL"]],
    [{}],
    {"a": 1},
    [1],
    "EAT_WELL",
    "[1]",
]
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "null",
    "42",
    '"text"',
    "[]",
    "{}",
    "join=yes",
    '{"email": NaN}',
    '{"a": 01}',
    "{1: 2}",
]
EDGE_CASE_BODIES += [
    '{"email": 1.50, "fullName": 1e3, "full_name": -0, "goals": [2.0], "dateOfBirth": 19900101}'
]
EDGE_CASE_UTTERANCES = [
    "I am fine.",
    "Where is the exit?",
    "I'm\nAda",
    "x1990-01-01 1990-01-01_ é1990-01-01",
    "\x1f",
    "😀",
]
EDGE_CASE_UTTERANCES += [
    "\xa0 No need to Sleep Better\u2003",
    "1990-13-45 or 1991-01-01",
    "a@b c@d.e f@g.h",
    "word " * 400,
]
EXIT_UTTERANCES = [None, "", "\xa0", "exit", " ExIt\n"]


def write_tables(folder, **tables):
    """Write all nine tables as Parquet from lists of dictionaries. Omitted tables are written empty."""
    for name, columns in SCHEMAS.items():
        table = pa.Table.from_pylist(tables.get(name, []), schema=pa.schema(columns))
        pq.write_table(table, f"{folder}/{name}.parquet")
    return str(folder)


class EdgeCaseGenerator(random.Random):
    """Generates random rows for the input tables."""

    def tables(self):
        self.ids = [str(uuid.UUID(int=self.getrandbits(128))) for _ in range(150)]
        self.members = [
            self.member(
                self.mostly(member_id, [member_id.upper(), member_id[:30]], 0.95)
            )
            for member_id in self.ids[:120]
        ]
        turns = [turn for conv_id in range(-2, 70) for turn in self.chat(conv_id)]
        answered_turns = [turn for turn in turns if self.random() < 0.85] + [
            {"conv_id": 999, "turn": 0}
        ]
        replies = [
            turn | {"ts": self.instant(), "reply": self.reply()}
            for turn in answered_turns
        ]
        requests = self.numbered("seq", self.request, 900)
        for request, (kind, body) in zip(
            requests, product(("register", "onboard"), EDGE_CASE_BODIES)
        ):
            request.update(kind=kind, body=body)
        return {
            "members": self.members,
            "member_dump": self.delivered([self.dump_row() for _ in range(200)]),
            "member_saves": self.delivered(self.numbered("seq", self.save, 150)),
            "api_requests": self.delivered(requests),
            "email_checks": self.numbered(
                "check_id", lambda: {"email": self.mostly(self.email(), [None])}, 150
            ),
            "agent_tasks": self.delivered(
                self.numbered("seq", lambda: {"body": self.body(self.intent())}, 300)
            ),
            "chat_turns": self.delivered(turns),
            "model_replies": self.delivered(replies),
            "service_logs": self.delivered(
                self.numbered("line_id", self.log_line, 500)
            ),
        }

    def mostly(self, default, alternatives, default_probability=0.8):
        return (
            default
            if self.random() < default_probability
            else self.choice(alternatives)
        )

    def numbered(self, key, make_row, count):
        key_values = self.sample(range(-50, 10**6), count - 1) + [2**62]
        return [{key: value, "ts": self.instant()} | make_row() for value in key_values]

    def delivered(self, rows):
        with_duplicates = (
            rows
            + self.sample(rows, len(rows) // 10)
            + [self.choice(rows)] * (len(rows) // 2)
        )
        self.shuffle(with_duplicates)
        return with_duplicates

    def instant(self):
        minutes = self.choice([0, 0, 1439, 1440, 2000, 2000, 5000]) + self.randrange(8)
        return JUNE_START + timedelta(
            minutes=minutes, microseconds=self.choice([0, 0, 0, -1, 1, 120_000])
        )

    def email(self, people=60):
        email = f"p{self.mostly(self.randrange(people), [59], 0.67)}@mail.test"
        variants = [
            email.upper(),
            f"\t{email} ",
            email.replace("@", ".+x@"),
            email.replace("mail", "mal"),
        ]
        return self.mostly(self.mostly(email, variants), EDGE_CASE_EMAILS)

    def name(self):
        return self.mostly(self.choice(NAMES), EDGE_CASE_NAMES)

    def goals(self):
        return self.mostly(self.sample(GOALS, self.randint(1, 5)), EDGE_CASE_GOALS)

    def birth_date(self):
        dates = [
            date(1990, 1, 1),
            date(2008, 6, 1),
            date(2008, 6, 2),
            date(1, 1, 1),
            date(2026, 6, 1),
            date(1966, 6, 1),
        ]
        return self.mostly(
            self.choice([None, *dates]),
            [date(1970, 1, 1) + timedelta(days=self.randrange(9999))],
            0.5,
        )

    def member(self, member_id):
        days_ago = self.choice([-1, 0, 1, 7, 30, 85, 151, 211])
        id_based_email = f"{member_id[:6]}@d{self.randrange(30)}.test"
        registered_at = JUNE_START - timedelta(
            days=days_ago, hours=self.choice([0, 0, 1])
        )
        delay = timedelta(
            days=self.choice([0, 0, 1, 7, 30]), microseconds=self.choice([0, 0, 1, -1])
        )
        is_onboarded = self.random() < 0.5
        return {
            "id": member_id,
            "email": self.mostly(
                self.email(people=30).replace("59", "5"), [id_based_email]
            ),
            "full_name": self.name(),
            "status": self.mostly(
                "ONBOARDED" if is_onboarded else "REGISTERED",
                ["", "onboarded", "ONBOARDED"],
                0.9,
            ),
            "goals": self.mostly(
                ",".join(self.sample(GOALS, 2)) if is_onboarded else None,
                EDGE_CASE_STORED_GOALS,
            ),
            "date_of_birth": self.birth_date(),
            "registered_at": registered_at,
            "onboarded_at": (
                registered_at + delay
                if self.mostly(is_onboarded, [True, False])
                else None
            ),
        }

    def edited_member(self):
        member = self.mostly(self.choice(self.members), self.members[:1], 0.67)
        column = self.choice(MEMBER_COLUMNS)
        return self.mostly(
            member, [member | {column: self.member(self.choice(self.ids))[column]}], 0.5
        )

    def dump_row(self):
        row = self.edited_member()
        corruptions = [
            {self.choice(MEMBER_COLUMNS): None},
            {"id": row["id"].upper()},
            {"status": "S" * 21},
        ]
        corruptions += [
            {"status": "REGISTERED", "goals": None, "onboarded_at": None},
            dict.fromkeys(MEMBER_COLUMNS[1:]),
        ]
        return row | self.mostly({}, corruptions, 0.6)

    def save(self):
        date_of_birth = self.mostly(None, [date(1990, 1, 1)])
        profile = {
            "goals": self.mostly(["EAT_WELL"], EDGE_CASE_GOALS),
            "date_of_birth": date_of_birth,
        }
        return self.edited_member() | {"profile": self.mostly(profile, [None])}

    def body(self, fields):
        key = self.choice(list(fields))
        wrong_case = {
            name.upper() if name == key else name: value
            for name, value in fields.items()
        }
        variants = [
            fields | {key: self.choice(EDGE_CASE_JSON_VALUES)},
            fields | {"more": {key: [1.5]}},
            wrong_case,
        ]
        text = json.dumps(
            self.mostly(fields, variants),
            indent=self.mostly(None, [2]),
            ensure_ascii=self.random() < 0.5,
        )
        return self.mostly(
            text,
            [
                self.choice(EDGE_CASE_BODIES),
                text[:-1],
                text.replace('"', "'"),
                f"[{text}]",
            ],
            0.85,
        )

    def request(self):
        kind = self.choice(
            ["register", "register", "onboard", "onboard", "fetch", "fetch", "Register"]
        )
        member_id = self.choice(
            [
                self.choice(self.ids),
                new_id(self.email().lower()),
                new_id("p59@mail.test"),
            ]
        )
        fields = {
            "goals": self.goals(),
            "dateOfBirth": self.mostly("1990-04-12", EDGE_CASE_DATES, 0.6),
        }
        fields |= {"email": self.email(), "fullName": self.name()}
        edge_case_ids = [
            None,
            "",
            "1-1-1-1-1",
            member_id + "\n",
            f" {member_id}",
            member_id.upper(),
            member_id.upper(),
        ]
        return {
            "kind": kind,
            "member_id": self.mostly(member_id, edge_case_ids),
            "body": self.body(fields),
        }

    def intent(self):
        date_of_birth = self.mostly("1990-04-12", EDGE_CASE_DATES)
        return {
            "full_name": self.name(),
            "email": self.email(people=90),
            "goals": self.goals(),
            "date_of_birth": date_of_birth,
        }

    def chat(self, conv_id):
        is_long = conv_id == 7
        for turn in sorted(
            self.sample(
                range(10**12 if is_long else 12), 160 if is_long else self.randint(1, 8)
            )
        ):
            sentences = [
                f"I'm {self.choice(NAMES)}.",
                f"Write to {self.email(people=90)}!",
                "Born 1990-04-12.",
            ]
            sentences += [
                "I want to get stronger.",
                "EAT HEALTHIER and move more.",
                "Soon: 2026-06-02.",
            ]
            text = self.mostly(
                " ".join(self.sample(sentences, self.randint(1, 3))),
                EDGE_CASE_UTTERANCES,
            )
            yield {
                "conv_id": conv_id,
                "turn": turn,
                "ts": self.instant(),
                "speaker": self.mostly(
                    "user", ["assistant", "assistant", "system", "User"], 0.7
                ),
                "utterance": self.mostly(
                    text, EXIT_UTTERANCES, 1 if is_long and turn < 8 * 10**11 else 0.9
                ),
            }

    def reply(self):
        missing_fields = self.mostly(
            [],
            [["email"], ["goals", "email", "goals"], ["full_name"], ["age"], None],
            0.4,
        )
        text = self.body(self.intent() | {"missing_info": missing_fields})
        wrapped = [
            f"```json\n{text}\n```",
            f"{text} Done!",
            f"{text},1]",
            f"{text}{text}",
            f" {text}\n",
        ]
        return self.mostly(text, wrapped, 0.9)

    def log_line(self):
        member = self.edited_member()
        event = f"MemberRegistered[memberId={member['id']}, email={member['email']}"
        occurred_at = member["registered_at"]
        if self.random() < 0.5:
            goals = (member["goals"] or "EAT_WELL").replace(",", ", ")
            event = f"MemberOnboarded[memberId={member['id']}, goals=[{goals}]"
            occurred_at = member["onboarded_at"] or occurred_at
        edge_case_times = ["2026-02-30T00:00:00", "2026-01-01T24:00:00"]
        edge_case_times += ["2026-01-01T00:00:00.", "2026-01-01T00:00:00.123456789"]
        text = f"INFO Domain event: {event}, occurredAt={self.mostly(occurred_at.isoformat()[:-6], edge_case_times, 0.9)}Z]"
        corrupt_lines = [
            None,
            "",
            text[:-9],
            text + "\n",
            text.lower(),
            text.replace("Registered", "Onboarded"),
            text + text,
        ]
        return {
            "logged_at": self.instant(),
            "log_text": self.mostly(text, [*corrupt_lines, "trace\n" + text]),
        }
