"""Bucketed, sorted catalog tables that let lookups avoid shuffling the member table."""

import hashlib
import math
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.lookups import deduplicate_by_email
from rosterflow.schemas import MEMBERS
from rosterflow.sources.folders import MARK_SUCCESS, qualified
from rosterflow.sources.members import require_member_schema
from rosterflow.sources.output import Output


@dataclass(frozen=True)
class MemberIndex:
    """Two copies of a member table in one directory, one bucketed by ID and the other by email.

    Each copy is written lazily on first access, and ``members`` is not read until then. Once written, a copy is
    immutable, and any session given the directory registers it in its own catalog. ``IndexVersions`` applies later
    saves.
    """

    output: Output
    members: Callable[[], DataFrame]
    rows_per_bucket: int = 1_000_000

    def by_id(self) -> DataFrame:
        """Return all members, bucketed by ID."""
        return self._table(
            "id", lambda: self.dealt(require_member_schema(self.members()), "id")
        )

    def by_email(self) -> DataFrame:
        """Return one member per email. Derived from ``by_id`` so the copies stay consistent if the source changes."""
        return self._table(
            "email", lambda: self.dealt(deduplicate_by_email(self.by_id()), "email")
        )

    def by(self, key: str) -> DataFrame:
        """Return the copy bucketed by ``key``, either ``id`` or ``email``."""
        return {"id": self.by_id, "email": self.by_email}[key]()

    def get(self, keys: DataFrame) -> DataFrame:
        """Look up the members matching a single-column DataFrame of ``id`` or ``email`` values."""
        (key,) = keys.columns
        return self.by(key).join(self.dealt(keys.distinct(), key), key, "left_semi")

    def dealt(self, rows: DataFrame, key: str) -> DataFrame:
        """Repartition by ``key`` to match the bucket count. Otherwise, a join might shuffle the member table."""
        return rows.repartition(self.buckets, key)

    def take_layout_of(self, other: "MemberIndex") -> None:
        """Initialize a new index with the bucket count of ``other``."""
        self.output.write("layout", self._layout(other.buckets))

    def write(self, key: str, rows: DataFrame) -> None:
        """Write one copy of a new index. ``rows`` must already be partitioned to match its buckets."""
        self._write(key, rows, self.output.path(f"members_by_{key}"))

    @cached_property
    def buckets(self) -> int:
        """The bucket count, at least one per core. Persisted separately because the data files do not record it."""
        spark = self.output.spark

        def build_layout() -> DataFrame:
            num_buckets = math.ceil(self.members().count() / self.rows_per_bucket)
            return self._layout(max(num_buckets, spark.sparkContext.defaultParallelism))

        return self.output.finish("layout", build_layout).first().buckets

    def _layout(self, num_buckets: int) -> DataFrame:
        return self.output.spark.range(1).select(F.lit(num_buckets).alias("buckets"))

    def _write(self, key: str, rows: DataFrame, path: str) -> None:
        # Spark only supports bucketing for named tables. This one is external, so dropping it keeps the data files.
        spark = self.output.spark
        staging_table = f"draft_{uuid.uuid4().hex}"
        writer = (
            rows.write.bucketBy(self.buckets, key).sortBy(key).options(**MARK_SUCCESS)
        )
        writer.saveAsTable(staging_table, format="parquet", path=qualified(spark, path))
        spark.sql(f"DROP TABLE {staging_table}")

    def _table(self, key: str, build_rows: Callable[[], DataFrame]) -> DataFrame:
        spark = self.output.spark
        folder = f"members_by_{key}"
        self.output.unless_finished(
            folder, lambda path: self._write(key, build_rows(), path)
        )
        location = self.output.path(folder)
        table_name = f"{folder}_{hashlib.sha256(location.encode()).hexdigest()[:16]}"
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({MEMBERS}) USING parquet "
            f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {self.buckets} BUCKETS LOCATION {{location}}",
            location=qualified(spark, location),
        )
        return spark.table(table_name)
