"""Decide validated commands as if they ran sequentially, using aggregates and joins instead of a loop.

This works because the member lifecycle is monotonic. An email is claimed once and a member onboards once, so
each is decided by a minimum over the candidate commands. Registration never depends on onboarding, so all
registrations can be decided first. The minimum is pre-aggregated before the shuffle, so hot keys cost nothing extra.

``order`` names a unique column that defines the command order. The commands are read more than once, so
materialize them first. An outcome is a command with its final ``code``; ``registered_at`` is set on exactly the
outcomes that created a member, and ``onboarded_at`` on exactly those that onboarded one.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import ONBOARD, ONBOARDED, REGISTER, REGISTERED
from rosterflow.functions.checks import first_matching_label, is_ok, keep_rejection_or
from rosterflow.functions.identity import derive_member_id
from rosterflow.functions.instants import utc_date
from rosterflow.functions.profile import is_not_past
from rosterflow.operators.frames import null_unless, union_by_name, with_code
from rosterflow.operators.skew import skew_join
from rosterflow.sources.folders import materialize


@dataclass(frozen=True)
class MemberIdGenerator:
    """Generates ids for new members. If the id derived from an email collides with an existing one, as happens after
    a manual email edit, a new id is derived from the colliding id until an unused one is found.

    When commands are decided against a subset of the members, ``holders`` looks up the members for any other ids.
    """

    prefix: str
    holders: Callable[[DataFrame], DataFrame] | None = None

    def made_free(self, claims: DataFrame, members: DataFrame) -> DataFrame:
        """Resolve id collisions and return the materialized claims, each with an unused ``member_id``."""
        resolved = []
        while True:
            existing_ids = members.select(
                F.col("id").alias("member_id"), F.lit(True).alias("in_use")
            )
            checked = materialize(claims.join(existing_ids, "member_id", "left"))
            resolved.append(checked.where("in_use IS NULL").drop("in_use"))
            claims = checked.where("in_use").drop("in_use")
            claims = claims.withColumn(
                "member_id", derive_member_id("member_id", self.prefix)
            )
            if claims.isEmpty():
                return union_by_name(*resolved)
            members = (
                self.holders(claims.select("member_id")) if self.holders else members
            )


def decide_registrations(
    members: DataFrame,
    registrations: DataFrame,
    ids: MemberIdGenerator,
    order: str = "seq",
) -> DataFrame:
    """Accept the first valid registration for each unused email. Rejected registrations do not reserve the email."""
    return _mark_accepted_registrations(
        registrations,
        _select_accepted_registrations(members, registrations, ids, order),
        order,
    )


def decide_intents(
    members: DataFrame, intents: DataFrame, ids: MemberIdGenerator, order: str = "seq"
) -> DataFrame:
    """Register each intent and onboard it on success. A rejected profile does not roll back the registration."""
    outcomes = onboard_at_registration(
        decide_registrations(members, intents, ids, order)
    )
    step_failures = {
        "intent": F.col("code").isin(codes.MALFORMED_JSON, codes.INTENT_INCOMPLETE),
        "register": F.isnull("registered_at"),
        "onboard": F.isnull("onboarded_at"),
    }
    return outcomes.withColumns(
        {
            "task_state": F.when(is_ok(), "completed").otherwise("failed"),
            "failed_step": first_matching_label(step_failures, otherwise=None),
        }
    )


def decide_requests(
    members: DataFrame, requests: DataFrame, ids: MemberIdGenerator, order: str = "seq"
) -> DataFrame:
    """Decide a mixed request log. Members registered in the log are visible to later onboard and fetch calls."""
    is_registration = F.col("kind") == REGISTER
    accepted = _select_accepted_registrations(
        members, requests.where(is_registration), ids, order
    )
    new_members = accepted.withColumn("member_status", F.lit(REGISTERED))
    return union_by_name(
        _mark_accepted_registrations(requests.where(is_registration), accepted, order),
        decide_member_calls(
            members, requests.where(~is_registration), order, new_members
        ),
    )


def decide_member_calls(
    members: DataFrame,
    calls: DataFrame,
    order: str = "seq",
    new_members: DataFrame | None = None,
) -> DataFrame:
    """Decide onboard and fetch calls. A member's first valid onboarding is accepted; a rejected one may be retried.

    ``new_members`` holds members who exist only from their position in the order onward. Its columns are
    ``member_id``, ``member_status`` and the order column.
    """
    position = F.col(order)
    is_onboarding = F.col("kind") == ONBOARD
    known_members = members.select(
        F.col("id").alias("member_id"), F.col("status").alias("member_status")
    )
    member_exists = F.isnotnull("member_status")
    if new_members is not None:
        known_members = union_by_name(
            known_members,
            new_members.select("member_id", "member_status", position.alias("_joined")),
        )
        member_exists &= F.isnull("_joined") | (F.col("_joined") < position)

    dob_not_past = is_not_past("date_of_birth", utc_date("ts"))
    attempts = calls.where(is_onboarding & is_ok() & ~dob_not_past).select(
        "member_id", order
    )
    member_states = _with_first_onboarding(
        known_members, attempts, member_exists, order
    )

    onboarding_position = F.col("_onboarded")
    checks = {
        codes.MEMBER_NOT_FOUND: ~member_exists,
        codes.DOB_NOT_PAST: dob_not_past,
        codes.ALREADY_ONBOARDED: is_onboarding
        & ~onboarding_position.eqNullSafe(position),
    }
    checked = with_code(
        skew_join(calls, member_states, ["member_id"], spread_by=[order]), checks
    )
    status = F.when(onboarding_position <= position, ONBOARDED).otherwise(
        F.col("member_status")
    )
    outcomes = checked.withColumn("member_status", F.when(is_ok(), status)).drop(
        "_joined", "_onboarded"
    )
    return _with_profile_if_onboarded(outcomes, is_onboarding & is_ok())


def onboard_at_registration(registrations: DataFrame) -> DataFrame:
    """Apply the profiles submitted with decided registrations. ``profile_code`` is null where there is no profile."""
    checked = registrations.withColumn(
        "code", keep_rejection_or(F.coalesce("profile_code", "code"))
    )
    is_onboarded = is_ok() & F.isnotnull("profile_code")
    outcomes = checked.withColumn(
        "member_status",
        F.when(is_onboarded, ONBOARDED).otherwise(F.col("member_status")),
    )
    return _with_profile_if_onboarded(outcomes, is_onboarded).drop("profile_code")


def _select_accepted_registrations(
    members: DataFrame, registrations: DataFrame, ids: MemberIdGenerator, order: str
) -> DataFrame:
    """Return the ``member_id`` and order of each registration that creates a member."""
    claims = (
        registrations.where(is_ok()).groupBy("email").agg(F.min(order).alias(order))
    )
    new_emails = claims.join(members.select("email"), "email", "left_anti")
    return ids.made_free(
        new_emails.select(
            order, derive_member_id("email", ids.prefix).alias("member_id")
        ),
        members,
    )


def _mark_accepted_registrations(
    registrations: DataFrame, accepted: DataFrame, order: str
) -> DataFrame:
    # Use the order column as the join key rather than the email, to avoid skew from frequently requested addresses.
    joined = registrations.drop("member_id").join(accepted, order, "left")
    outcomes = with_code(joined, {codes.EMAIL_TAKEN: F.isnull("member_id")})
    is_accepted = is_ok()
    return outcomes.withColumns(
        {
            "registered_at": F.when(is_accepted, F.col("ts")),
            "member_status": F.when(is_accepted, REGISTERED),
        }
    )


def _with_first_onboarding(
    known_members: DataFrame, attempts: DataFrame, member_exists: Column, order: str
) -> DataFrame:
    """Add ``_onboarded``, the order of the first valid attempt made while the member exists and is not onboarded."""
    pending_members = known_members.where(F.col("member_status") != ONBOARDED)
    eligible = skew_join(
        attempts, pending_members, ["member_id"], spread_by=[order], how="inner"
    ).where(member_exists)
    return known_members.join(
        eligible.groupBy("member_id").agg(F.min(order).alias("_onboarded")),
        "member_id",
        "left",
    )


def _with_profile_if_onboarded(outcomes: DataFrame, is_onboarded: Column) -> DataFrame:
    timestamped = outcomes.withColumn("onboarded_at", F.col("ts"))
    return null_unless(
        timestamped, is_onboarded, ["goals", "date_of_birth", "onboarded_at"]
    )
