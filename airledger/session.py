"""Spark session settings that the library's results depend on."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Number of table partitions that a task can write concurrently without sorting its rows first.
OPEN_FILES_PER_TASK = 32

REQUIRED_SETTINGS = {
    # All hour, day and month boundaries are in UTC.
    "spark.sql.session.timeZone": "UTC",
    # If a JSON object has duplicate keys, use the last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # The CSV feed is encoded in Windows-1252; undefined bytes decode to U+FFFD.
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
    # Unlike the default INT96, this type has statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # The node, sensor and station tables grow with the data, so they are broadcast only when their
    # measured size is small. Otherwise Spark uses a shuffle join and splits skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.maxConcurrentOutputFileWriters": str(OPEN_FILES_PER_TASK),
}

STARTUP_SETTINGS = {
    # Streaming jobs would otherwise accumulate checkpoints from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every Column dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single ingestion batch generates more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.ui.enabled": "false",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's required settings to an existing session and return it."""
    for key, value in REQUIRED_SETTINGS.items():
        spark.conf.set(key, value)
    # Pickle the few NumPy helpers by value so that executors do not need the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__package__])
    return spark


def start_session(settings: dict[str, str] | None = None) -> SparkSession:
    """Start a configured session. Master and resources come from `settings` or spark-submit."""
    builder = SparkSession.builder.appName("airledger")
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
