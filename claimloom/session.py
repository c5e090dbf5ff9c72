"""Spark session configuration for these jobs.

These settings only affect performance and cleanup. Results are the same on any session.
"""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # Let Spark delete a checkpoint once no DataFrame references it.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

QUERY_SETTINGS = {
    # Split skewed join partitions at a lower threshold, even if that adds a downstream shuffle.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when all partitions are small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # Bucket files are written sorted, so joins can skip re-sorting their wide rows.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Shuffle files are no longer needed once a result has been written to a table.
WRITE_SETTINGS = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}

# For scratch tables that hold every row of a source, smaller files are worth a slower codec.
COMPRESSION_SETTINGS = {"spark.sql.parquet.compression.codec": "zstd"}

# Spark picks broadcast joins by file size, but a list of ids is many times larger as a hash table.
MERGE_SETTINGS = {"spark.sql.sources.fileCompressionFactor": "16"}

# Streaming state never expires here, so it must be stored on disk instead of on the executor heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the default settings, overridden by ``settings``."""
    startup_conf = {**STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=startup_conf).getOrCreate()
    )
    for key, value in get_unset_settings(spark, QUERY_SETTINGS).items():
        spark.conf.set(key, value)
    return spark


def use_query_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply any ``QUERY_SETTINGS`` that are not already set on the session."""
    return applied(spark, get_unset_settings(spark, QUERY_SETTINGS))


def use_write_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Like ``use_query_settings``, but also clean up shuffle files after each write."""
    return applied(spark, get_unset_settings(spark, QUERY_SETTINGS | WRITE_SETTINGS))


def use_merge_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily base broadcast decisions on estimated in-memory size rather than file size."""
    return applied(spark, get_unset_settings(spark, MERGE_SETTINGS))


def use_zstd_compression(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily write Parquet with Zstandard, unless the session already sets a codec."""
    return applied(spark, get_unset_settings(spark, COMPRESSION_SETTINGS))


def get_unset_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> dict[str, str]:
    """Return the entries of ``settings`` that are not explicitly set on the session."""
    return {
        key: value
        for key, value in settings.items()
        if spark.conf.get(key, None) is None
    }


@contextmanager
def applied(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Apply ``settings`` within the block and restore the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
