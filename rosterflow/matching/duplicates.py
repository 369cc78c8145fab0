"""Detect duplicate accounts that bypass the one-member-per-email rule, deliberately or through a typo."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.functions import identity
from rosterflow.functions.text import trim
from rosterflow.matching.components import connected_components, edges_by_shared_keys
from rosterflow.matching.edits import symmetrise_pairs, find_one_edit_pairs
from rosterflow.operators.cleaning import filter_valid_emails
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import (
    repartition_for_parallelism,
    hot_key_rows,
    skew_join,
)
from rosterflow.sources.folders import materialize


def cluster_duplicate_members(members: DataFrame) -> DataFrame:
    """Cluster members linked transitively by a shared mailbox, or by a shared name and birth date.

    The cluster id is the id of the earliest registered member.
    """
    accounts = members.withColumns(
        {
            "node": F.struct("registered_at", "id"),
            "email": identity.clean_email("email"),
        }
    )
    mailbox_key = F.when(
        identity.is_valid_email("email"), identity.canonical_mailbox("email")
    )
    person_key = F.concat(
        F.col("date_of_birth").cast("string"),
        F.lit(" "),
        F.lower(identity.clean_name("full_name")),
    )
    components = connected_components(
        edges_by_shared_keys(accounts, "node", [mailbox_key, person_key])
    )

    duplicates = components.select("node.id", F.col("root.id").alias("cluster_id"))
    sizes = duplicates.groupBy("cluster_id").agg(
        (F.count("*") + 1).alias("cluster_size")
    )
    clustered = union_by_name(
        skew_join(duplicates, sizes, ["cluster_id"], spread_by=["id"]),
        sizes.withColumn("id", F.col("cluster_id")),
    )
    return members.join(clustered, "id", "left").select(
        "id",
        F.coalesce("cluster_id", "id").alias("cluster_id"),
        F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
    )


def find_similar_email_pairs(members: DataFrame) -> DataFrame:
    """Find all member pairs whose cleaned emails are within edit distance 1, and flag whether their names match.

    To avoid skew, members sharing a frequent email are hashed into blocks and the join is partitioned by block pair.
    """
    accounts = materialize(
        filter_valid_emails(members).select(
            "email", "id", F.lower(trim("full_name")).alias("name")
        )
    )
    email_counts = materialize(accounts.groupBy("email").count())
    exact_pairs = email_counts.where("count > 1").select(
        F.col("email").alias("one"), F.col("email").alias("other")
    )
    block_pairs = union_by_name(exact_pairs, find_one_edit_pairs(email_counts, "email"))

    num_blocks = F.ceil(
        F.col("count") / math.isqrt(hot_key_rows(members.sparkSession))
    ).alias("blocks")
    hot_emails = materialize(
        email_counts.select("email", num_blocks).where("blocks > 1")
    )
    for side in ("one", "other"):
        with_block_counts = block_pairs.join(
            hot_emails.toDF(side, "blocks"), side, "left"
        ).fillna(1, "blocks")
        block_pairs = with_block_counts.withColumn(
            f"{side}_block", F.expr("explode(sequence(0, blocks - 1))")
        ).drop("blocks")
    block_pairs = materialize(
        repartition_for_parallelism(block_pairs, *block_pairs.columns)
    )
    joined = skew_join(accounts, hot_emails, ["email"], spread_by=["id"]).fillna(
        1, "blocks"
    )
    salted_accounts = joined.select(
        "email", F.pmod(F.xxhash64("id"), F.col("blocks")), "id", "name"
    )
    left = block_pairs.join(
        salted_accounts.toDF("one", "one_block", "id", "name"), ["one", "one_block"]
    )
    right = block_pairs.join(
        salted_accounts.toDF("other", "other_block", "other_id", "other_name"),
        ["other", "other_block"],
    )
    pairs = repartition_for_parallelism(left, *block_pairs.columns).join(
        repartition_for_parallelism(right, *block_pairs.columns), block_pairs.columns
    )
    return pairs.where("one != other OR id < other_id").select(
        F.least("id", "other_id").alias("id_a"),
        F.greatest("id", "other_id").alias("id_b"),
        (F.col("one") != F.col("other")).cast("int").alias("distance"),
        (F.col("name") == F.col("other_name")).alias("same_name"),
    )


def find_mistyped_domains(members: DataFrame, min_ratio: int = 20) -> DataFrame:
    """Find members with a likely typo in their email domain, and suggest a corrected address.

    A domain is flagged if it is one edit away from a domain with at least ``min_ratio`` times as many members.
    """
    accounts = filter_valid_emails(members).select(
        "id", "email", identity.mail_domain("email").alias("domain")
    )
    domain_counts = materialize(accounts.groupBy("domain").count())
    candidates = (
        symmetrise_pairs(find_one_edit_pairs(domain_counts, "domain"))
        .toDF("domain", "suggestion")
        .join(domain_counts.toDF("domain", "domain_members"), "domain")
        .join(domain_counts.toDF("suggestion", "suggested_members"), "suggestion")
    )
    suggested_members = F.col("suggested_members")
    suggestions = materialize(
        candidates.where(suggested_members >= F.col("domain_members") * min_ratio)
        .groupBy("domain", "domain_members")
        .agg(
            F.min_by("suggestion", F.struct(-suggested_members, "suggestion")).alias(
                "suggestion"
            ),
            F.max(suggested_members).alias("size"),
        )
    )
    return skew_join(
        accounts, suggestions, ["domain"], spread_by=["id"], how="inner"
    ).select(
        "id",
        "email",
        F.concat_ws("@", identity.local_part("email"), "suggestion").alias(
            "suggested_email"
        ),
        "domain_members",
        F.col("size").alias("suggested_members"),
    )
