"""Schema inspection for every file in a table. Spark itself samples one file or fails on the first conflict."""

import re
from collections.abc import Collection, Iterator, Sequence
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FILES_PER_TASK = 100


def find_distinct_schemas(
    spark: SparkSession,
    files: Sequence[str],
    file_format: str,
    columns: Collection[str],
) -> Iterator[tuple[str, DataFrame]]:
    """Yield a sample file's path and DataFrame for each distinct schema of ``columns``, which must be lowercase.

    Executors read only the file footers, and files are grouped by the stored schema of those columns. A file that
    PyArrow cannot open, for example on a file system that only Spark supports, forms its own group.
    """
    column_names = frozenset(columns)

    def read_schema_signature(file: str) -> str:
        from pyarrow import fs, orc, parquet

        try:
            file_system, path = fs.FileSystem.from_uri(re.sub("^s3a:", "s3:", file))
            with file_system.open_input_file(path) as source:
                if file_format == "orc":
                    fields = [
                        (field.name, str(field.type))
                        for field in orc.ORCFile(source).schema
                    ]
                else:
                    schema = parquet.read_metadata(source).schema
                    fields = [
                        (
                            c.path,
                            c.physical_type,
                            str(c.logical_type),
                            c.max_repetition_level,
                        )
                        for c in schema
                    ]
        except (OSError, pa.ArrowException):
            return file
        return repr(
            sorted(
                field
                for field in fields
                if field[0].lower().partition(".")[0] in column_names
            )
        )

    def add_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "layout",
                pa.array(
                    map(read_schema_signature, batch["file"].to_pylist()), pa.string()
                ),
            )

    files_df = spark.createDataFrame(pa.table({"file": list(files)})).repartition(
        len(files) // _FILES_PER_TASK + 1
    )
    samples_df = (
        files_df.mapInArrow(add_signatures, "file string, layout string")
        .groupBy("layout")
        .agg(F.min("file"))
    )
    for file in sorted(file for _, file in samples_df.collect()):
        escaped_path = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file))
        yield file, spark.read.load(escaped_path, format=file_format)
