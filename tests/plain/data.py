"""Load the input tables as lists of plain Python objects."""

from collections import defaultdict
from datetime import UTC, datetime
from types import SimpleNamespace

import pyarrow.parquet as pq

MEMBER_COLUMNS = (
    "id",
    "email",
    "full_name",
    "status",
    "goals",
    "date_of_birth",
    "registered_at",
    "onboarded_at",
)
SNAPSHOT_AT = datetime(2026, 6, 1, tzinfo=UTC)


class Row(SimpleNamespace):
    """A record whose unset fields default to None."""

    def __getattr__(self, name):
        if name.startswith("__"):
            raise AttributeError(name)

    def pick(self, *names):
        return tuple(getattr(self, name) for name in names)

    def but(self, **changes):
        return Row(**{**vars(self), **changes})


class InputTables:
    """The Parquet input tables in a directory. Feed tables are deduplicated and sorted by key."""

    def __init__(self, folder):
        def read_table(name):
            return [
                Row(**row)
                for row in pq.read_table(f"{folder}/{name}.parquet").to_pylist()
            ]

        def read_deduplicated(name, *key):
            rows_by_key = {row.pick(*key): row for row in read_table(name)}
            return [rows_by_key[key_value] for key_value in sorted(rows_by_key)]

        self.members = read_table("members")
        self.dump = read_table("member_dump")
        self.checks = read_table("email_checks")
        self.saves = read_deduplicated("member_saves", "seq")
        self.requests = read_deduplicated("api_requests", "seq")
        self.tasks = read_deduplicated("agent_tasks", "seq")
        self.turns = read_deduplicated("chat_turns", "conv_id", "turn")
        self.replies = read_deduplicated("model_replies", "conv_id", "turn")
        self.lines = read_deduplicated("service_logs", "line_id")

    def calls(self, *kinds):
        return [request for request in self.requests if request.kind in kinds]


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups
