"""Column-level cleaning and validation.

Each operator replaces the column with its cleaned form and sets ``code``. Operators can be chained: a row keeps
its first error code.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import identity, profile
from rosterflow.functions.checks import is_ok
from rosterflow.functions.instants import utc_date
from rosterflow.operators.frames import filter_accepted, with_code


def clean_emails(df: DataFrame, column: str = "email") -> DataFrame:
    """Trim and lowercase email addresses, and flag those that are blank, malformed or too long."""
    return with_code(
        df.withColumn(column, identity.clean_email(column)),
        identity.email_checks(column),
    )


def filter_valid_emails(df: DataFrame) -> DataFrame:
    """Clean the ``email`` column and keep only rows where it is valid."""
    return filter_accepted(clean_emails(df.drop("code")))


def clean_names(df: DataFrame, column: str = "full_name") -> DataFrame:
    """Trim names, and flag those that are blank or too long."""
    return with_code(
        df.withColumn(column, identity.clean_name(column)), identity.name_checks(column)
    )


def clean_member_ids(df: DataFrame, column: str = "member_id") -> DataFrame:
    """Convert ids to canonical form. Malformed ids are flagged and set to null."""
    return with_code(
        df.withColumn(column, identity.canonical_id(column)), identity.id_checks(column)
    )


def clean_goals(df: DataFrame, column: str = "goals") -> DataFrame:
    """Deduplicate goal lists, sort them in catalogue order, and flag unknown codes and empty lists.

    The column is set to null for rejected rows.
    """
    validated = with_code(df, profile.goal_checks(column))
    return validated.withColumn(
        column, F.when(is_ok(), profile.normalize_goals(column))
    )


def check_birth_dates(
    df: DataFrame, column: str = "date_of_birth", as_of: Column | None = None
) -> DataFrame:
    """Parse optional ISO dates, and flag those that are malformed or not before ``as_of``.

    ``as_of`` defaults to the UTC date of the row's ``ts``, so that replays are deterministic.
    """
    parsed = df.withColumns(
        {"_sent": F.col(column), column: profile.parse_birth_date(column)}
    )
    checks = profile.birth_date_checks(
        "_sent", column, utc_date("ts") if as_of is None else as_of
    )
    return with_code(parsed, checks).drop("_sent")
