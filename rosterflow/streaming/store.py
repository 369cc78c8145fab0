"""Persistent member table with its outcome and event logs, updated one batch of commands at a time."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import schemas
from rosterflow.domain import ID_PREFIX
from rosterflow.operators import decisions, ingest, validation
from rosterflow.operators.lifecycle import BatchResult
from rosterflow.sources.batches import BatchLog, MergedTable
from rosterflow.sources.folders import discarding_intermediates, materialize
from rosterflow.sources.members import require_member_schema
from rosterflow.sources.output import Output

_OUTCOME_SCHEMA = (
    "ts timestamp, code string, member_id string, member_status string, email string, full_name string, "
    "goals string, date_of_birth date, registered_at timestamp, onboarded_at timestamp"
)
_TASK_OUTCOME_SCHEMA = f"task_state string, failed_step string, {_OUTCOME_SCHEMA}"


@dataclass(frozen=True)
class CommandSpec:
    """Defines a command type: its key columns, outcome schema, and validation and decision functions."""

    key: tuple[str, ...]
    outcome: str
    validate: Callable[[DataFrame, str], DataFrame]
    decide: Callable[[DataFrame, DataFrame, decisions.MemberIdGenerator], DataFrame]


WEB_REQUESTS = CommandSpec(
    key=("seq",),
    outcome=f"kind string, {_OUTCOME_SCHEMA}",
    validate=lambda raw_df, id_prefix: validation.validate_requests(
        ingest.ingest_requests(raw_df), id_prefix
    ),
    decide=decisions.decide_requests,
)
AGENT_TASKS = CommandSpec(
    key=("seq",),
    outcome=_TASK_OUTCOME_SCHEMA,
    validate=lambda raw_df, id_prefix: validation.validate_intents(
        ingest.ingest_intents(raw_df), id_prefix
    ),
    decide=decisions.decide_intents,
)
CHAT_HAND_OFFS = CommandSpec(
    key=schemas.TURN_KEY,
    outcome=_TASK_OUTCOME_SCHEMA,
    validate=validation.validate_intents,
    decide=partial(decisions.decide_intents, order="position"),
)


class MemberStore:
    """Manages the ``members``, ``outcomes`` and ``events`` tables in one output folder.

    Each batch writes its outcomes first and derives the remaining writes from the stored outcomes: changed members
    next, and events last. As a result, an event never refers to an unsaved member, a partially written batch is
    retried with the same decisions, and the table stays readable throughout.

    A batch reads only the table pages that contain the ids it references. ``emails`` is an index from email to id.
    """

    def __init__(
        self, output: Output, commands: CommandSpec, id_prefix: str = ID_PREFIX
    ):
        self.spark = output.spark
        self.commands = commands
        self.id_prefix = id_prefix
        key_schema = ", ".join(f"{name} bigint" for name in commands.key)
        self.members = MergedTable(
            self.spark, output.path("members"), schemas.MEMBERS, key=["id"]
        )
        self.emails = MergedTable(
            self.spark,
            output.path("emails"),
            "email string, id string",
            key=["email"],
            changes=self.members.changes,
        )
        self.outcomes = BatchLog(
            self.spark, output.path("outcomes"), f"{key_schema}, {commands.outcome}"
        )
        self.events = BatchLog(
            self.spark, output.path("events"), f"{key_schema}, {schemas.EVENTS}"
        )

    def start_from(self, members: DataFrame) -> None:
        """Seed the store from an existing member table, unless it is already seeded."""
        self.members.seed(require_member_schema(members))
        self.emails.seed(self.members.read())

    def apply(self, batch_id: int, commands: DataFrame) -> None:
        """Apply a batch of commands. A duplicated command is applied once, in the first batch that contains it."""
        committed_batches = self.events.batches()
        if batch_id in committed_batches:
            return
        for other_id in self.outcomes.batches():
            if other_id > batch_id:
                raise ValueError(
                    f"Batch {batch_id} comes too late: batch {other_id} was decided without it"
                )
            if other_id < batch_id and other_id not in committed_batches:
                raise ValueError(
                    f"Batch {other_id} stopped halfway and must be applied again before batch {batch_id}"
                )
        with discarding_intermediates(self.spark):
            deduplicated = self.commands.validate(
                commands, self.id_prefix
            ).dropDuplicates(list(self.commands.key))
            new_commands = self.outcomes.unseen(
                materialize(deduplicated), self.commands.key, before=batch_id
            )
            email_owner_ids = materialize(
                self.emails.versions(
                    new_commands.select("email"), before=batch_id
                ).select("id")
            )
            members = materialize(
                self.members.get(
                    new_commands.select("member_id").union(email_owner_ids),
                    before=batch_id,
                )
            )
            id_generator = decisions.MemberIdGenerator(
                self.id_prefix, partial(self.members.get, before=batch_id)
            )
            result = BatchResult(
                members,
                self.outcomes.append(
                    batch_id, self.commands.decide(members, new_commands, id_generator)
                ),
            )
            changed_members = result.changed_members()
            self.members.merge(batch_id, changed_members)
            self.emails.merge(batch_id, changed_members)
            self.events.append(batch_id, result.events(*self.commands.key))

    def created_members(self) -> DataFrame:
        """Return the current row of each member created by a command, with that command's key."""
        creations = self.outcomes.read().where(F.isnotnull("registered_at"))
        return self.members.read().join(
            creations.select(F.col("member_id").alias("id"), *self.commands.key), "id"
        )
