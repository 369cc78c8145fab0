"""File and JDBC sources for the member table, validated against the storage schema."""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from rosterflow.schemas import MEMBER_COLUMNS, MEMBER_TYPES
from rosterflow.sources.footers import find_distinct_schemas


class SchemaMismatch(ValueError):
    """Raised when a member column is missing from a source or has the wrong type."""


@dataclass(frozen=True)
class MemberFiles:
    """A member table in a self-describing file format, such as Parquet or ORC."""

    path: str
    format: str = "parquet"

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the files using the first file's schema. Raise if any has a missing or mistyped member column.

        Every file's footer is validated. Other columns may differ, and partition folders may supply columns.
        """
        df = spark.read.load(self.path, format=self.format)
        if len(files := df.inputFiles()) > 1:
            for file, file_df in find_distinct_schemas(
                spark, files, self.format, MEMBER_COLUMNS
            ):
                partition_types = {
                    name.lower(): dtype
                    for name, dtype in df.dtypes
                    if f"/{name}=" in file
                }
                _require_types(
                    dict(_lowercase_column_names(file_df).dtypes) | partition_types,
                    f" in {file}",
                )
        return df

    def save(self, members: DataFrame) -> None:
        """Write the members to the path, which must not exist yet."""
        require_member_schema(members).write.save(self.path, format=self.format)


@dataclass(frozen=True)
class MemberDatabase:
    """A JDBC member table, read and written over at most ``connections`` concurrent connections."""

    url: str
    table: str = "member"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def load(self, spark: SparkSession) -> DataFrame:
        """Read the table partitioned into equal id ranges, each of which is a primary key range scan."""
        return spark.read.jdbc(
            self.url,
            self.table,
            predicates=self._id_ranges(),
            properties=dict(self.properties),
        )

    def save(self, members: DataFrame) -> None:
        """Append the members without modifying existing rows.

        Ids are sent as strings, which PostgreSQL accepts for a UUID column given the property ``stringtype=unspecified``.
        """
        writer = require_member_schema(members).write.option(
            "numPartitions", self.connections
        )
        writer.jdbc(
            self.url, self.table, mode="append", properties=dict(self.properties)
        )

    def _id_ranges(self) -> list[str]:
        bounds = [
            uuid.UUID(int=(i << 128) // self.connections)
            for i in range(1, self.connections)
        ]
        if not bounds:
            return ["1 = 1"]
        inner_ranges = [
            f"id >= '{low}' AND id < '{high}'" for low, high in pairwise(bounds)
        ]
        return [
            f"id < '{bounds[0]}' OR id IS NULL",
            *inner_ranges,
            f"id >= '{bounds[-1]}'",
        ]


def require_member_schema(df: DataFrame) -> DataFrame:
    """Select the eight member columns in table order. Raise, listing invalid columns, before any row is read."""
    _require_types(dict(df.dtypes))
    return df.select(*MEMBER_COLUMNS)


def scan_members(
    spark: SparkSession, source: MemberFiles | MemberDatabase
) -> DataFrame:
    """Read the member table exactly as stored. Column names are case-insensitive, since databases fold their case."""
    return require_member_schema(_lowercase_column_names(source.load(spark)))


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def _require_types(actual_types: Mapping[str, str], location: str = "") -> None:
    errors = [
        (
            f"{name} is {actual_types[name]} instead of {expected_type}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in MEMBER_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaMismatch(
            "Not a member table: column " + "; column ".join(errors) + location
        )
