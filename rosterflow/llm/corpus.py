"""Read a corpus's Parquet tables: ``documents``, ``pages``, ``labels``, ``benchmark`` and ``conversations``."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read all columns of the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")
