"""Apply batches of commands to the member lifecycle: absent -> REGISTERED -> ONBOARDED.

Each command has a unique arrival sequence number, ``seq``, and a timestamp, ``ts``. Only ``seq`` determines
ordering; ``ts`` just timestamps the changes. Input and output members use the storage schema.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ID_PREFIX, ONBOARD, ONBOARDED, REGISTERED
from rosterflow.functions import messages
from rosterflow.functions.checks import is_ok
from rosterflow.operators import decisions, validation
from rosterflow.operators.events import derive_events
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.ingest import ingest_requests
from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_TYPES
from rosterflow.sources.folders import materialize

_ONBOARDING_COLUMNS = ("status", "goals", "date_of_birth", "onboarded_at")


@dataclass(frozen=True)
class BatchResult:
    """The result of a command batch: the member table ``before`` it, and one ``outcomes`` row per command."""

    before: DataFrame
    outcomes: DataFrame

    def members(self) -> DataFrame:
        """Return the updated member table. Values not set by a command remain exactly as stored."""
        return self._applied().select(*MEMBER_COLUMNS)

    def changed_members(self) -> DataFrame:
        """Return only the members created or onboarded by this batch."""
        return (
            self._applied()
            .where(F.col("_created") | F.isnotnull("_onboarding"))
            .select(*MEMBER_COLUMNS)
        )

    def registered(self) -> DataFrame:
        """Return the new members as of registration, omitting the columns that were still null."""
        created_df = self.outcomes.where(F.isnotnull("registered_at")).withColumn(
            "status", F.lit(REGISTERED)
        )
        return created_df.select(
            F.col("member_id").alias("id"),
            "email",
            "full_name",
            "status",
            "registered_at",
        )

    def events(self, *command_key: str) -> DataFrame:
        """Return one event per successful step, with the key columns of its command."""
        return derive_events(self.outcomes, *command_key)

    def _applied(self) -> DataFrame:
        created_df = self.registered().withColumn("_created", F.lit(True))
        onboardings = (
            self.outcomes.where(F.isnotnull("onboarded_at"))
            .withColumn("status", F.lit(ONBOARDED))
            .select(
                F.col("member_id").alias("id"),
                F.struct(*_ONBOARDING_COLUMNS).alias("_onboarding"),
            )
        )
        updates = {
            name: F.nvl2("_onboarding", f"_onboarding.{name}", name)
            for name in _ONBOARDING_COLUMNS
        }
        return (
            union_by_name(self.before, created_df)
            .join(onboardings, "id", "left")
            .withColumns(updates)
        )


def register_members(
    members: DataFrame, registrations: DataFrame, id_prefix: str = ID_PREFIX
) -> BatchResult:
    """Create a member from the first valid request for each unused email, and reject the rest with a reason."""
    commands = materialize(validation.validate_registrations(registrations, id_prefix))
    outcomes = decisions.decide_registrations(
        members, commands, decisions.MemberIdGenerator(id_prefix)
    )
    return BatchResult(
        members, _with_null_columns(outcomes, "goals", "date_of_birth", "onboarded_at")
    )


def complete_onboarding(members: DataFrame, onboardings: DataFrame) -> BatchResult:
    """Apply each member's first valid profile. Later goals never replace or extend it."""
    commands = materialize(validation.validate_onboardings(onboardings)).withColumn(
        "kind", F.lit(ONBOARD)
    )
    outcomes = decisions.decide_member_calls(members, commands)
    return BatchResult(
        members, _with_null_columns(outcomes, "email", "full_name", "registered_at")
    )


def register_and_onboard(
    members: DataFrame,
    intents: DataFrame,
    id_prefix: str = ID_PREFIX,
    order: str = "seq",
) -> BatchResult:
    """Run registration and onboarding for each ingested intent, reporting its ``task_state`` and ``failed_step``.

    The two steps are not atomic. An invalid profile leaves the member REGISTERED, and the corrected retry
    is then rejected as EMAIL_TAKEN; ``repair_partial_signups`` finds those members.
    """
    commands = materialize(validation.validate_intents(intents, id_prefix))
    return BatchResult(
        members,
        decisions.decide_intents(
            members, commands, decisions.MemberIdGenerator(id_prefix), order
        ),
    )


def replay_requests(
    members: DataFrame, raw_requests: DataFrame, id_prefix: str = ID_PREFIX
) -> BatchResult:
    """Replay raw register, onboard and fetch requests with live-service semantics, deduplicating by ``seq``."""
    requests = ingest_requests(raw_requests).dropDuplicates(["seq"])
    commands = materialize(validation.validate_requests(requests, id_prefix))
    outcomes = decisions.decide_requests(
        members, commands, decisions.MemberIdGenerator(id_prefix)
    )
    return BatchResult(
        members,
        outcomes.withColumn("http_status", messages.http_status("kind", "code")),
    )


def repair_partial_signups(
    members: DataFrame, intents: DataFrame, id_prefix: str = ID_PREFIX
) -> DataFrame:
    """Return members whose sign-up task failed at onboarding, with the first valid profile among its retries."""
    commands = materialize(validation.validate_intents(intents, id_prefix))
    # Run registration only, so that OK means the task created its member and rejected tasks retain their profile.
    tasks = decisions.decide_registrations(
        members, commands, decisions.MemberIdGenerator(id_prefix)
    )
    has_valid_profile = F.col("profile_code") == codes.OK
    is_retry = F.col("code") == codes.EMAIL_TAKEN
    failure = F.struct(
        F.col("seq").alias("failed_seq"), F.col("profile_code").alias("failed_code")
    )
    repair = F.struct(F.col("seq").alias("repair_seq"), "ts", "goals", "date_of_birth")
    signups_by_email = (
        tasks.where(is_retry | (is_ok() & ~has_valid_profile))
        .groupBy("email")
        .agg(
            F.max("member_id").alias("member_id"),
            F.min(F.when(is_ok(), failure)).alias("failure"),
            F.count_if(is_retry).alias("retries"),
            F.min(F.when(is_retry & has_valid_profile, repair)).alias("repair"),
        )
    )
    return signups_by_email.where(F.isnotnull("member_id")).select(
        "member_id", "email", "failure.*", "retries", "repair.*"
    )


def _with_null_columns(outcomes: DataFrame, *member_columns: str) -> DataFrame:
    """Add typed null columns for the lifecycle step that these commands do not run."""
    return outcomes.withColumns(
        {name: F.lit(None).cast(MEMBER_TYPES[name]) for name in member_columns}
    )
