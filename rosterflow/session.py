"""Spark session setup tuned for these jobs. Job results do not depend on these settings."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Capturing the Python call site makes each column expression several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every batch uses the same few hundred generated classes. To compile them only once, the codegen cache must fit
    # them all, and a stream's cloned session must not get its own class loader.
    "spark.sql.codegen.cache.maxEntries": "3000",
    "spark.sql.artifact.isolation.enabled": "false",
}

_DEFAULT_CONFIG = {
    # Let joins reuse the sort order of bucketed tables instead of re-sorting.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    # Streaming state keys never expire, so the state store must be able to grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session. The master and resource sizing come from ``settings`` or ``spark-submit``."""
    spark = (
        SparkSession.builder.appName("rosterflow")
        .config(map={**_STARTUP_CONFIG, **(settings or {})})
        .getOrCreate()
    )
    for key, value in _DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
