"""Parsing and validation for the wellness profile: a non-empty set of goals and an optional birth date."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.domain import GOALS
from rosterflow.functions.checks import Checks, all_matching_labels
from rosterflow.functions.text import ColumnOrName, as_column, is_full_match

ISO_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Goal sets are encoded as integer bitmasks, so unions and subset tests are bitwise operations.
GOAL_BITS = {goal: 1 << index for index, goal in enumerate(GOALS)}


def all_goals() -> Column:
    """Return an array literal of all goal codes, in catalogue order."""
    return F.lit(list(GOALS))


def normalize_goals(goals: ColumnOrName) -> Column:
    """Deduplicate goals, drop unknown ones and return the rest in catalogue order."""
    return F.array_intersect(all_goals(), goals)


def serialize_goals(goals: ColumnOrName) -> Column:
    """Serialize goals to a comma-separated string for storage, skipping null elements."""
    return F.array_join(goals, ",")


def goal_checks(goals: ColumnOrName) -> Checks:
    """Return the validation checks for an array of goals. A null element counts as an unknown goal."""
    return {
        codes.GOAL_UNKNOWN: F.array_size(F.array_except(goals, all_goals())) > 0,
        codes.GOALS_EMPTY: F.zeroifnull(F.array_size(goals)) == 0,
    }


def goal_mask(conditions: Checks) -> Column:
    """Build a bitmask of the goals whose conditions are true."""
    return sum(
        F.when(condition, GOAL_BITS[goal]).otherwise(0)
        for goal, condition in conditions.items()
    )


def goals_to_mask(goals: ColumnOrName) -> Column:
    """Encode an array of goals as a bitmask."""
    return goal_mask({goal: F.array_contains(goals, goal) for goal in GOALS})


def mask_to_goals(mask: ColumnOrName) -> Column:
    """Decode a bitmask into an array of goals, in catalogue order."""
    bits = as_column(mask)
    return all_matching_labels(
        {goal: bits.bitwiseAND(bit) != 0 for goal, bit in GOAL_BITS.items()}
    )


def parse_birth_date(text: ColumnOrName) -> Column:
    """Parse a strict yyyy-MM-dd string as a date, returning null if it is invalid."""
    return F.when(
        is_full_match(text, ISO_DATE_PATTERN), as_column(text).try_cast("date")
    )


def birth_date_checks(
    raw_date: ColumnOrName, parsed_date: ColumnOrName, today: Column
) -> Checks:
    """Return the validation checks for a birth date. The date is optional, so a null or empty string is valid."""
    return {
        codes.DOB_INVALID: (as_column(raw_date) != "") & F.isnull(parsed_date),
        codes.DOB_NOT_PAST: is_not_past(parsed_date, today),
    }


def is_not_past(birth_date: ColumnOrName, today: Column) -> Column:
    """Check whether a birth date is non-null and on or after ``today``."""
    return F.coalesce(as_column(birth_date) >= today, F.lit(False))
