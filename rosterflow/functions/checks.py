"""Helpers for deriving reason codes from validation checks.

``Checks`` maps each code to the condition that triggers it. Null conditions are treated as false.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from rosterflow import codes

Checks = Mapping[str, Column]


def first_matching_label(
    checks: Checks, otherwise: str | Column | None = codes.OK
) -> Column:
    """Return the first label whose condition is true, or ``otherwise`` if none match."""
    (label, condition), *remaining = checks.items()
    case_expr = F.when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matching_labels(checks: Checks) -> Column:
    """Return an array of all labels whose conditions are true, in check order."""
    joined = F.concat_ws(
        ",", *(F.when(condition, label) for label, condition in checks.items())
    )
    return F.array_remove(F.split(joined, ","), "")


def order_checks(checks: Checks, order: Iterable[str]) -> Checks:
    """Select the checks listed in ``order``, in that order of precedence."""
    return {code: checks[code] for code in order}


def is_ok() -> Column:
    """Check whether the row's ``code`` is OK."""
    return F.col("code") == codes.OK


def keep_rejection_or(new_code: Column) -> Column:
    """Return the existing ``code`` if the row is already rejected, otherwise ``new_code``."""
    return F.when(~is_ok(), F.col("code")).otherwise(new_code)
