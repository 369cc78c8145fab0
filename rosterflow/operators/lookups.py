"""Batch member lookups by id or email."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow import codes
from rosterflow.functions.checks import is_ok
from rosterflow.operators.cleaning import clean_emails, clean_member_ids
from rosterflow.operators.codec import decode_members
from rosterflow.operators.frames import is_in_keys, with_code
from rosterflow.operators.skew import skew_join, bucketed_skew_join


def lookup_by_id(
    keys_df: DataFrame,
    members: DataFrame,
    as_of: date,
    row_id: str = "seq",
    bucketed: bool = False,
) -> DataFrame:
    """Enrich each row with the member view for its ``member_id``, or an error ``code`` if the lookup fails.

    A member table that is ``bucketed`` by id is not shuffled.
    """
    requests = clean_member_ids(keys_df)
    stored_df = members.withColumn("member_id", F.col("id"))
    joined_df = _with_member_views(
        _join_stored_members(requests, stored_df, "member_id", row_id, bucketed), as_of
    )
    checks = {
        codes.MEMBER_NOT_FOUND: F.isnull("id"),
        codes.ROW_CORRUPT: ~F.col("is_sound"),
    }
    return with_code(joined_df, checks).drop("id", "is_sound")


def lookup_by_email(
    keys_df: DataFrame,
    members: DataFrame,
    as_of: date,
    row_id: str = "check_id",
    bucketed: bool = False,
) -> DataFrame:
    """Normalize each row's ``email``, then add ``is_taken`` and the matching member's ``member_id`` and view.

    As in the service, stored emails are not normalized, so one containing uppercase letters never matches.
    A member table ``bucketed`` by email is not shuffled, and must have been through ``deduplicate_by_email``.
    """
    cleaned_df = clean_emails(keys_df).withColumnRenamed("email", "typed")
    requests = cleaned_df.withColumn("address", F.when(is_ok(), F.col("typed")))
    deduplicated_df = (
        members
        if bucketed
        else deduplicate_by_email(
            members.where(is_in_keys("email", requests.select("address")))
        )
    )
    stored_df = deduplicated_df.withColumn("address", F.col("email"))
    joined_df = _with_member_views(
        _join_stored_members(requests, stored_df, "address", row_id, bucketed), as_of
    )
    result_df = joined_df.drop("address", "email", "is_sound").withColumnsRenamed(
        {"typed": "email", "id": "member_id"}
    )
    return result_df.withColumn("is_taken", F.when(is_ok(), F.isnotnull("member_id")))


def deduplicate_by_email(members: DataFrame) -> DataFrame:
    """Return one member per email, keeping the lowest id if a corrupt table contains duplicates."""
    return (
        members.groupBy("email")
        .agg(F.min_by(F.struct("*"), "id").alias("member"))
        .select("member.*")
    )


def _join_stored_members(
    requests: DataFrame, stored_df: DataFrame, key: str, row_id: str, bucketed: bool
) -> DataFrame:
    return (
        bucketed_skew_join(requests, stored_df, key)
        if bucketed
        else skew_join(requests, stored_df, [key], spread_by=[row_id])
    )


def _with_member_views(joined_df: DataFrame, as_of: date) -> DataFrame:
    """Decode members after the join to avoid decoding the whole table. Goals become a comma-separated string."""
    decoded_df = decode_members(joined_df.withColumnRenamed("code", "key_code"), as_of)
    view_columns = {
        "is_sound": is_ok(),
        "goals": F.when(is_ok(), F.concat_ws(",", "goals")),
        "code": F.col("key_code"),
    }
    return decoded_df.withColumns(view_columns).drop("key_code")
