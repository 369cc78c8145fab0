"""Versioned upserts into the bucketed copies of the member table. Only the saves are shuffled, never the members."""

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.frames import union_by_name
from rosterflow.operators.lookups import deduplicate_by_email
from rosterflow.operators.saves import get_latest_saves
from rosterflow.schemas import MEMBER_COLUMNS
from rosterflow.sources.catalog import MemberIndex
from rosterflow.sources.folders import (
    discarding_intermediates,
    find,
    materialize,
    rename,
)
from rosterflow.sources.output import Output

_VERSION = "saved_to="
_RIVALS = "rivals"


@dataclass(frozen=True)
class IndexVersions:
    """An initial index (``first``), plus one version in ``saved_to=<seq>`` for each load of saves.

    Each version is written to a staging folder and renamed on completion, so its two copies are always consistent and
    a running lookup keeps reading the version it started with. Each version is a full copy, written bucket by bucket.
    This suits large, infrequent loads; use a ``MergedTable`` for frequent small ones. Assumes a single writer.
    """

    first: MemberIndex

    def at(self, seq: int | None = None) -> MemberIndex:
        """Return the latest version, or the latest that contains no save after ``seq``."""
        version = max(
            (v for v in self._numbers() if seq is None or v <= seq), default=None
        )
        return self.first if version is None else self._open(f"{_VERSION}{version}")

    def apply(self, saves: DataFrame) -> MemberIndex:
        """Upsert the saves after the latest version's ``seq`` and return the resulting version.

        Saves use the storage schema plus ``seq``. The latest save for each id replaces its row, without validation.
        Duplicates are allowed within and across loads, but no save may first arrive in a later load than a higher ``seq``.
        """
        latest_version = max(self._numbers(), default=None)
        current = self.at(latest_version)
        with discarding_intermediates(current.output.spark):
            changed = materialize(
                get_latest_saves(
                    saves
                    if latest_version is None
                    else saves.where(F.col("seq") > latest_version)
                )
            )
            (last_seq,) = changed.agg(F.max("last_seq")).first()
            if last_seq is None:
                return current
            staging = self._open(f"draft-{uuid.uuid4().hex}")
            _write_next_version(current, changed.select(*MEMBER_COLUMNS), staging)
        rename(
            staging.output.spark,
            staging.output.folder,
            self.first.output.path(f"{_VERSION}{last_seq}"),
        )
        return self.at(last_seq)

    def _numbers(self) -> list[int]:
        output = self.first.output
        return [
            int(path.rpartition("=")[2])
            for path in find(output.spark, output.folder, f"{_VERSION}*[0-9]")
        ]

    def _open(self, name: str) -> MemberIndex:
        output = Output(self.first.output.spark, self.first.output.path(name))

        def raise_missing_table() -> DataFrame:
            raise FileNotFoundError(
                f"A table of the index version {output.folder} is missing"
            )

        return MemberIndex(output, raise_missing_table)


def rivals(index: MemberIndex) -> DataFrame:
    """Return the members whose email is owned by a lower id. One of them becomes the owner if that id releases it.

    A valid table has no such duplicates. They are stored unbucketed, so a placeholder address cannot skew a bucket.
    """
    return index.output.finish(
        _RIVALS,
        lambda: index.by_id().join(
            index.dealt(index.by_email().select("id"), "id"), "id", "left_anti"
        ),
    )


def replaced(index: MemberIndex, keys: DataFrame, rows: DataFrame) -> DataFrame:
    """Return a copy of the index with each given key upserted from ``rows``, or deleted if it has no row there.

    ``keys`` has one column of distinct values, whose name selects the copy. The result stays partitioned by bucket.
    """
    (key,), member = keys.columns, F.struct(*MEMBER_COLUMNS)
    updates = keys.withColumn("is_touched", F.lit(True)).join(
        rows.select(key, member.alias("new")), key, "left"
    )
    joined = (
        index.by(key)
        .select(key, member.alias("old"))
        .join(index.dealt(updates, key), key, "full")
    )
    return (
        joined.select(F.nvl2("is_touched", "new", "old").alias("row"))
        .where(F.isnotnull("row"))
        .select("row.*")
    )


def _write_next_version(
    index: MemberIndex, changed: DataFrame, staging: MemberIndex
) -> None:
    """Write the next version, recomputing the owners of duplicate emails and of changed members' old and new emails."""
    ids = changed.select("id")
    duplicates = rivals(index)
    emails = materialize(
        union_by_name(index.get(ids), changed, duplicates).select("email").distinct()
    )
    candidates = materialize(
        union_by_name(
            union_by_name(index.get(emails), duplicates).join(ids, "id", "left_anti"),
            changed,
        )
    )
    owners = materialize(deduplicate_by_email(candidates))

    staging.take_layout_of(index)
    staging.write("id", replaced(index, ids, changed))
    staging.write("email", replaced(index, emails, owners))
    staging.output.write(_RIVALS, candidates.join(owners, "id", "left_anti"))
