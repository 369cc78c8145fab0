"""The output folder for the tables of a single job run."""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rosterflow.sources.folders import find, new_temp_path, rename, write_table


class Output:
    """A job's output folder; a new one under ``spark.checkpoint.dir`` unless the caller names it.

    A table that exists is never replaced, so a failed run cannot damage its input or an earlier result.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or new_temp_path(spark, "output")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}"

    def write(self, name: str, rows: DataFrame) -> DataFrame:
        """Write a Parquet table and read it back."""
        write_table(rows, self.path(name))
        return self.spark.read.schema(rows.schema).parquet(self.path(name))

    def write_lines(self, name: str, lines: DataFrame) -> DataFrame:
        """Write a single string column as UTF-8 text files with one row per line, and read it back."""
        lines.write.text(self.path(name))
        return self.spark.read.text(self.path(name)).toDF(*lines.columns)

    def finish(self, name: str, build_df: Callable[[], DataFrame]) -> DataFrame:
        """Return the named Parquet table, building and writing it first unless an earlier run completed it."""
        reader = self.spark.read

        def write(path: str) -> None:
            write_table(df := build_df(), path)
            reader.schema(df.schema)

        self.unless_finished(name, write)
        return reader.parquet(self.path(name))

    def unless_finished(self, name: str, write: Callable[[str], None]) -> None:
        """Call ``write`` to create the named folder, unless an earlier run completed it.

        Data is written to a staging path and renamed on completion, so a failed run does not block a retry.
        """
        if not find(self.spark, self.path(name), "_SUCCESS"):
            staging_path = self.path(f"{name}-attempt-{uuid.uuid4().hex}")
            write(staging_path)
            rename(self.spark, staging_path, self.path(name))
