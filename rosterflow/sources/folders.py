"""Utilities for managing directories and intermediate tables on the cluster's shared file system."""

import re
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Writer option that adds a ``_SUCCESS`` marker when the write completes.
MARK_SUCCESS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}
# For long-lived tables. Unlike Snappy, Zstandard also compresses non-repetitive text, such as hexadecimal IDs.
COMPACT = {"compression": "zstd"}

_intermediate_paths: ContextVar[list[str] | None] = ContextVar(
    "intermediates", default=None
)


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def find(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the paths under ``folder`` that match a glob pattern."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, f"{folder}/{pattern}")
    return [
        status.getPath().toString()
        for status in file_system.globStatus(hadoop_path) or ()
    ]


def qualified(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def ensure_folder(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    file_system, hadoop_path = _resolve_hadoop_path(spark, path)
    file_system.mkdirs(hadoop_path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Move a directory written by this library to its final path, which must not already exist."""
    (file_system, source), (_, target) = _resolve_hadoop_path(
        spark, path
    ), _resolve_hadoop_path(spark, new_path)
    if file_system.exists(target) or not file_system.rename(source, target):
        raise FileExistsError(f"Cannot write {new_path}, since something else is there")


def shared_folder(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only a one-machine session may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not re.fullmatch(r"local(\[.*\])?", context.master):
        raise ValueError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rosterflow-"))
    return context.getCheckpointDir()


def new_temp_path(spark: SparkSession, label: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/rosterflow/{label}-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path, registered for cleanup by the enclosing ``discarding_intermediates`` block, if any."""
    path = new_temp_path(spark, "step")
    if (tracked_paths := _intermediate_paths.get()) is not None:
        tracked_paths.append(path)
    return path


def write_table(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    options: Mapping | None = None,
) -> None:
    """Write the rows as Parquet to a new directory, adding a ``_SUCCESS`` marker on completion."""
    rows.write.options(**MARK_SUCCESS, **options or {}).parquet(
        path, partitionBy=list(partition_by) or None
    )


def materialize(
    rows: DataFrame, reader_session: SparkSession | None = None
) -> DataFrame:
    """Eagerly write a DataFrame to the shared directory and read it back, so it can be reused without recomputation.

    Unlike caching, this survives executor loss, supports column pruning and gives the planner accurate size
    statistics. The result is read back in ``reader_session``, if provided.
    """
    path = new_intermediate_path(rows.sparkSession)
    write_table(rows, path)
    return (reader_session or rows.sparkSession).read.schema(rows.schema).parquet(path)


@contextmanager
def discarding_intermediates(spark: SparkSession) -> Iterator[None]:
    """On exit, delete only the intermediate tables that ``materialize`` created inside the block."""
    tracked_paths: list[str] = []
    token = _intermediate_paths.set(tracked_paths)
    try:
        yield
    finally:
        _intermediate_paths.reset(token)
        for path in tracked_paths:
            file_system, hadoop_path = _resolve_hadoop_path(spark, path)
            file_system.delete(hadoop_path, True)
