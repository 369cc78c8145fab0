"""Incremental Parquet tables with idempotent batch writes.

Both table types assume a single writer and monotonically increasing batch IDs.
"""

import math
import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rosterflow.operators.frames import union_by_name
from rosterflow.sources.folders import COMPACT, find, materialize, write_table
from rosterflow.sources.skipping import (
    LOCATOR,
    PartitionedTable,
    filter_by_keys,
    write_parts,
)

# Session config key for the number of rows per partition of a merged table.
ROWS_PER_PART = "spark.rosterflow.rowsPerPart"
_DEFAULT_ROWS_PER_PART = 250_000

_FINISHED_ATTEMPT = re.compile(r"batch=(-?\d+)/attempt=\w+(?=/_SUCCESS$)")
_SEED_BATCH = -1
_write_compact_table = partial(write_table, options=COMPACT)


class BatchLog:
    """An append-only table partitioned as ``batch=<n>/attempt=<id>/``.

    Each attempt writes to its own directory and is committed once Spark writes the ``_SUCCESS`` marker. This needs
    no overwrite or atomic rename, so it is also safe on object stores. The writer lists the directories once and
    then tracks commits in memory; they are only listed again when reading the current table state.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: str):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self._highest_keys: dict[int, object] = {}

    @cached_property
    def _finished(self) -> dict[int, str]:
        return self._listed()

    def refresh(self) -> None:
        """Refresh the cached listing to include batches committed by another process."""
        self._finished.update(self._listed())

    def batches(self, before: int | None = None) -> dict[int, str]:
        """Return committed batch paths by batch ID, optionally limited to IDs below ``before``."""
        return {
            batch: path
            for batch, path in self._finished.copy().items()
            if before is None or batch < before
        }

    def append(
        self,
        batch: int,
        rows: DataFrame,
        write: Callable[[DataFrame, str], None] = _write_compact_table,
    ) -> DataFrame:
        """Write the batch unless it is already committed, and return its stored rows in either case."""
        if batch not in self._finished:
            attempt_path = f"{self.folder}/batch={batch}/attempt=a{uuid.uuid4().hex}"
            write(rows.select(*self.columns), attempt_path)
            self._finished[batch] = attempt_path
        return self.files([self._finished[batch]])

    def read(self, before: int | None = None) -> DataFrame:
        """Read all committed batches, optionally limited to IDs below ``before``."""
        if before is None:
            self.refresh()
        return self.files(self.batches(before).values())

    def latest(self, before: int) -> DataFrame:
        """Read the latest batch with an ID below ``before``, for logs where each batch supersedes the previous one."""
        prior_batches = self.batches(before)
        return self.files([prior_batches[max(prior_batches)]] if prior_batches else [])

    def files(self, paths: Iterable[str]) -> DataFrame:
        """Read the given paths, which are directories returned by ``batches`` or their subdirectories."""
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def load(self, paths: Iterable[str]) -> DataFrame:
        """Read the given directories returned by ``batches``, including the ``batch`` partition column."""
        reader = self.spark.read.schema(f"{self.schema}, batch bigint, attempt string")
        if path_list := list(paths):
            reader = reader.option("basePath", self.folder)
        return reader.parquet(*path_list).drop("attempt")

    def unseen(self, rows: DataFrame, key: Sequence[str], before: int) -> DataFrame:
        """Deduplicate ``rows`` by key against earlier batches. The batch must not append keys outside ``rows``.

        Only batches whose max key is at least the min incoming key are scanned, which is few when keys increase over
        time. They are semi-joined to the incoming keys first, so a small batch never shuffles them.
        """
        prior_batches, max_keys = self.batches(before), self._highest_keys
        if uncached_batches := {
            batch: path
            for batch, path in prior_batches.items()
            if batch not in max_keys
        }:
            max_keys |= dict.fromkeys(uncached_batches)
            max_keys.update(
                self.load(uncached_batches.values())
                .groupBy("batch")
                .agg(F.max(key[0]))
                .collect()
            )
        min_key, max_keys[before] = rows.agg(F.min(key[0]), F.max(key[0])).first()
        paths = [
            p
            for b, p in prior_batches.items()
            if None not in (min_key, max_keys[b]) and max_keys[b] >= min_key
        ]
        if not paths:
            return rows
        candidates = self.files(paths).where(F.col(key[0]) >= F.lit(min_key))
        duplicates = candidates.join(rows.select(*key), list(key), "left_semi")
        return materialize(rows.join(duplicates, list(key), "left_anti"))

    def _listed(self) -> dict[int, str]:
        markers = sorted(find(self.spark, self.folder, "batch=*/attempt=*/_SUCCESS"))
        return {
            int(match[1]): f"{self.folder}/{match[0]}"
            for match in map(_FINISHED_ATTEMPT.search, markers)
        }


class MergedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus a change log.

    A merge writes only the changed rows. Once ``compact_every`` change batches accumulate, they are compacted: into a
    new snapshot if the changes amount to at least 10% of the table, otherwise into a single rollup of all changes
    since the snapshot. Snapshots and rollups are partitioned and sorted by a hash of the first key column, so ``get``
    reads only the Parquet pages it needs. Older versions are retained to allow time travel to before any batch.

    A row that fails the SQL predicate ``alive`` is a tombstone that deletes its key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        key: Sequence[str],
        compact_every: int = 16,
        alive: str = "true",
        changes: BatchLog | None = None,
    ):
        """Pass another table's ``changes`` to create a secondary index: a subset of its columns under another key."""
        self.spark = spark
        self.key = list(key)
        self.compact_every = compact_every
        self.alive = alive
        self.changes = changes or BatchLog(spark, f"{folder}/changes", schema)
        self._snapshots = BatchLog(spark, f"{folder}/snapshots", schema)
        self._rollups = BatchLog(spark, f"{folder}/rollups", schema)
        self._parts: dict[str, PartitionedTable] = {}

    def is_seeded(self) -> bool:
        """Return whether the table has an initial snapshot."""
        return bool(self._snapshots.batches())

    def seed(self, rows: DataFrame) -> None:
        """Write the initial snapshot unless the table is already seeded."""
        if not self.is_seeded():
            self._lay_out(self._snapshots, _SEED_BATCH, rows, rows.count())

    def merge(self, batch: int, rows: DataFrame) -> DataFrame:
        """Upsert full rows and return them as written. ``rows`` must contain at most one row per key."""
        written = self.changes.append(batch, rows)
        snapshot_paths, rollup_paths, change_paths = self._folders(before=batch + 1)
        if len(change_paths) >= self.compact_every:
            size, change_count = (
                self._snapshots.files(p).count()
                for p in (snapshot_paths, rollup_paths + change_paths)
            )
            if change_count * 10 >= size:
                self._lay_out(
                    self._snapshots,
                    batch,
                    self.read(before=batch + 1),
                    size + change_count,
                )
            else:
                rollup = self._overlaid(
                    [self._rollups.files([folder]) for folder in rollup_paths],
                    change_paths,
                )
                self._lay_out(self._rollups, batch, rollup, change_count)
        return written

    def read(self, before: int | None = None) -> DataFrame:
        """Read the current table state, or the state just prior to batch ``before``."""
        if before is None:
            for log in (self._snapshots, self._rollups, self.changes):
                log.refresh()
        snapshot_paths, rollup_paths, change_paths = self._folders(before)
        layers = [
            self._snapshots.files([folder]) for folder in snapshot_paths + rollup_paths
        ]
        return self._overlaid(layers, change_paths).where(self.alive)

    def get(self, keys: DataFrame, before: int) -> DataFrame:
        """Look up rows by the first key column, as of just prior to batch ``before``. ``keys`` must have one column."""
        return self._newest(self.versions(keys, before)).where(self.alive)

    def versions(self, keys: DataFrame, before: int) -> DataFrame:
        """Like ``get``, but include superseded versions, identified by ``batch``. Sufficient for immutable rows."""
        lookup_keys = keys.toDF(self.key[0]).dropna()
        snapshot_paths, rollup_paths, change_paths = self._folders(before)
        # Only relative order matters, so give the snapshot and rollup synthetic IDs that sort before every batch.
        compacted = (
            self._around(lookup_keys, folder).withColumn("batch", F.lit(batch))
            for batch, folder in enumerate(
                snapshot_paths + rollup_paths, start=_SEED_BATCH - 1
            )
        )
        rows = union_by_name(
            self.changes.load(change_paths).select(*self._snapshots.columns, "batch"),
            *compacted,
        )
        return filter_by_keys(rows, lookup_keys)

    def _folders(self, before: int | None) -> tuple[list[str], list[str], list[str]]:
        """Return the paths of the latest snapshot, the latest rollup after it (if any) and the uncompacted changes."""
        last_compacted, compacted_paths = _SEED_BATCH - 1, []
        for log in (self._snapshots, self._rollups):
            newer_batches = {
                batch: path
                for batch, path in log.batches(before).items()
                if batch > last_compacted
            }
            last_compacted = max(newer_batches, default=last_compacted)
            compacted_paths.append(
                [newer_batches[last_compacted]] if newer_batches else []
            )
        return *compacted_paths, [
            path
            for batch, path in self.changes.batches(before).items()
            if batch > last_compacted
        ]

    def _overlaid(self, layers: list[DataFrame], change_paths: list[str]) -> DataFrame:
        """Return the latest row per key across ``layers`` (oldest first) and the later changes in ``change_paths``."""
        if len(change_paths) > 1:
            layers = [*layers, self._newest(self.changes.load(change_paths))]
        elif change_paths or not layers:
            layers = [*layers, self._snapshots.files(change_paths)]
        rows = layers[0]
        for updates in layers[1:]:
            rows = updates.unionByName(rows.join(updates, self.key, "left_anti"))
        return rows

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_row = F.max_by(F.struct(*self._snapshots.columns), "batch").alias("row")
        return versions.groupBy(*self.key).agg(latest_row).select("row.*")

    def _rows_per_part(self) -> int:
        return int(self.spark.conf.get(ROWS_PER_PART, str(_DEFAULT_ROWS_PER_PART)))

    def _lay_out(self, log: BatchLog, batch: int, rows: DataFrame, size: int) -> None:
        log.append(
            batch,
            rows,
            partial(
                write_parts,
                key=self.key[0],
                parts=math.ceil(size / self._rows_per_part()),
            ),
        )
        self._parts.clear()

    def _around(self, keys: DataFrame, folder: str) -> DataFrame:
        if folder not in self._parts:
            log_with_locator = BatchLog(
                self.spark, folder, f"{self._snapshots.schema}, {LOCATOR} bigint"
            )
            self._parts[folder] = PartitionedTable(
                self.spark, folder, log_with_locator.files, self._rows_per_part()
            )
        return self._parts[folder].around(keys).drop(LOCATOR)
