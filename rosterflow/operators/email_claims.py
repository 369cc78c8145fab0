"""Find the saves that violate the unique email constraint, given that members can also release their emails.

A rejected save leaves the member with their old email, which may cause another rejection, so results are
interdependent. However, only emails claimed by several ids can conflict, and only ids connected by such emails can
affect each other. Each connected component (a *dispute*) is resolved independently. A small one is replayed
sequentially within a task. A large one, such as that of a placeholder address, is evaluated as a whole with windows
that split hot keys, iterating until the results converge.
"""

from collections import defaultdict
from collections.abc import Iterator
from itertools import batched, groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rosterflow.matching.components import connected_components
from rosterflow.operators import sequences
from rosterflow.operators.frames import union_by_name
from rosterflow.operators.skew import hot_key_rows, skew_join
from rosterflow.sources.folders import materialize

# Each iteration resolves at least one more link in every chain of rejections. Longer chains do not benefit from
# parallelism, so their disputes fall back to sequential replay, streamed through a single task.
MOST_ROUNDS = 12

_ROWS_AT_ONCE = 10_000
_POSITION = "decimal(21, 1)"


def find_rejected_claims(stored: DataFrame, claims: DataFrame) -> DataFrame:
    """Return the ``seq`` of each rejected claim and ``held_by``, the lowest other id that owned its email at the time.

    ``stored`` has each member's ``id`` and ``email``. ``claims`` also has a ``seq``, and is read more than once.
    """
    threshold = hot_key_rows(claims.sparkSession)
    all_claims = union_by_name(claims, stored)
    email_stats = all_claims.groupBy("email").agg(
        F.min("id").alias("centre"), F.max("id").alias("last"), F.count("seq")
    )
    contested_emails = materialize(
        email_stats.where("centre != last AND `count(seq)` > 0").select(
            "email", "centre"
        )
    )
    contested_claims = skew_join(
        all_claims, contested_emails, ["email"], spread_by=["id", "seq"], how="inner"
    )
    edges = materialize(
        contested_claims.groupBy("id", "email", "centre").agg(
            F.bool_or(F.isnull("seq")).alias("is_stored")
        )
    )
    affected_claims = skew_join(
        claims, edges.select("id").distinct(), ["id"], spread_by=["seq"], how="inner"
    )
    events = materialize(
        union_by_name(affected_claims, edges.where("is_stored").select("id", "email"))
    )
    if events.count() <= threshold:
        return _replayed(events.withColumn("dispute", F.lit(0)))

    roots = connected_components(edges.select("id", "centre")).toDF("id", "root")
    labeled_events = skew_join(events, roots, ["id"], spread_by=["seq"]).withColumn(
        "dispute", F.coalesce("root", "id")
    )
    large_disputes = materialize(
        labeled_events.groupBy("dispute").count().where(F.col("count") > threshold)
    )
    events_with_counts = materialize(
        skew_join(
            labeled_events.drop("root"),
            large_disputes,
            ["dispute"],
            spread_by=["id", "seq"],
        )
    )
    rejected = _replayed(events_with_counts.where("count IS NULL"))
    return (
        rejected
        if large_disputes.isEmpty()
        else rejected.union(
            _resolve_claims_iteratively(
                events_with_counts.where("count > 0").drop("count")
            )
        )
    )


def _replayed(events: DataFrame) -> DataFrame:
    """Replay each dispute sequentially and return the rejected claims.

    Stored rows sort first, ordered by id, so the first conflicting owner of an email always has the lowest id.
    """

    def find_rejections(sorted_rows: Iterator[tuple]) -> Iterator[dict]:
        owners_by_email = defaultdict(dict)
        email_by_id = {}
        for _, seq, member_id, email in sorted_rows:
            conflicting_id = next(
                (
                    owner_id
                    for owner_id in owners_by_email[email]
                    if owner_id != member_id
                ),
                None,
            )
            if seq is not None and conflicting_id is not None:
                yield {"seq": seq, "held_by": conflicting_id}
            else:
                owners_by_email[email_by_id.get(member_id)].pop(member_id, None)
                owners_by_email[email][member_id], email_by_id[member_id] = True, email

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*batch.to_pydict().values(), strict=True)
        )
        rejections = (
            rejection
            for _, dispute in groupby(rows, key=lambda row: row[0])
            for rejection in find_rejections(dispute)
        )
        return (
            pa.RecordBatch.from_pylist(chunk)
            for chunk in batched(rejections, _ROWS_AT_ONCE)
        )

    partitioned = events.select("dispute", "seq", "id", "email").repartition("dispute")
    return partitioned.sortWithinPartitions("dispute", "seq", "id").mapInArrow(
        replay_partition, "seq bigint, held_by string"
    )


def _resolve_claims_iteratively(events: DataFrame) -> DataFrame:
    """Find rejected claims by fixed-point iteration, starting with all claims accepted. A result depends only on
    earlier ones, so each iteration corrects the first wrong result, and all are correct once an iteration changes none.
    """
    stored = events.where(F.isnull("seq")).select("id", "email")
    claims = skew_join(
        events.where(F.isnotnull("seq")),
        stored.toDF("id", "stored_email"),
        ["id"],
        spread_by=["seq"],
    )
    claims = claims.withColumns(
        {"held_by": F.lit(None).cast("string"), "changed": F.lit(True)}
    )
    for _ in range(MOST_ROUNDS):
        claims = materialize(_reevaluate_claims(stored, claims))
        if claims.where("changed").isEmpty():
            return claims.select("seq", "held_by").dropna()
    unresolved_disputes = materialize(
        claims.where("changed")
        .select("dispute", F.lit(True).alias("is_open"))
        .distinct()
    )
    resolved_claims = skew_join(
        claims, unresolved_disputes, ["dispute"], spread_by=["seq"]
    ).where("is_open IS NULL")
    unresolved_events = skew_join(
        events, unresolved_disputes, ["dispute"], spread_by=["id", "seq"], how="inner"
    )
    return (
        resolved_claims.select("seq", "held_by")
        .dropna()
        .union(_replayed(unresolved_events))
    )


def _reevaluate_claims(stored: DataFrame, claims: DataFrame) -> DataFrame:
    """Re-evaluate each claim assuming all earlier results are correct, and flag whether its result ``changed``.

    An email is owned by its last accepted claimant, until their next accepted claim, or by stored owners who release
    it later. Stored owners are sorted among the claims at the point of release. A corrupt table may have several owners
    for one email, and the claimant may be one of them, so the two lowest ids are needed.
    """
    is_accepted = F.isnull("held_by") & F.isnotnull("seq")
    is_stored = F.isnull("seq")
    claim_intervals = sequences.with_running_aggregates(
        claims,
        "id",
        "seq",
        {"until": sequences.next_non_null(F.when(is_accepted, F.col("seq")))},
    )
    first_email_changes = (
        claims.where(is_accepted)
        .where("email != stored_email")
        .groupBy("id")
        .agg(F.min("seq").alias("until"))
    )
    release_position = (F.coalesce("until", F.lit(2**63 - 1)) + F.expr("0.5")).cast(
        _POSITION
    )
    releases = stored.join(first_email_changes, "id", "left").select(
        "id", "email", release_position.alias("position")
    )
    owner_rank = F.row_number().over(
        Window.partitionBy("email", "position").orderBy("id")
    )
    rows = union_by_name(
        claim_intervals.withColumn("position", F.col("seq").cast(_POSITION)),
        releases.withColumn("place", owner_rank).where("place <= 2").drop("place"),
    )
    owner_aggregates = {
        "last": sequences.previous_non_null(
            F.when(is_accepted, F.struct("id", "until"))
        ),
        "lowest": sequences.min_following(F.when(is_stored, F.col("id"))),
    }
    second_owner_aggregates = {
        "second": sequences.min_following(
            F.when(is_stored & F.isnotnull("lowest"), F.greatest("id", "lowest"))
        )
    }
    for aggregates in (owner_aggregates, second_owner_aggregates):
        rows = sequences.with_running_aggregates(
            rows, "email", "position", aggregates, hot=True
        )
    held_by = F.expr(
        "CASE WHEN last.id != id AND (last.until IS NULL OR last.until > seq) THEN last.id "
        "WHEN lowest != id THEN lowest ELSE second END"
    )
    result_columns = {
        "held_by": held_by,
        "changed": held_by.isNull() != F.isnull("held_by"),
    }
    return rows.where(~is_stored).withColumns(result_columns).select(*claims.columns)
