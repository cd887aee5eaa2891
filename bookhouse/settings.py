"""Helpers for reading and temporarily overriding Spark session configuration."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Skew threshold: keys with at most this many rows fit in one task and are never split.
HOT_KEY_ROWS = "spark.bookhouse.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000

# A table is broadcast only if its measured size is within this limit.
MAX_BROADCAST_BYTES = "spark.bookhouse.maxBroadcastBytes"
DEFAULT_MAX_BROADCAST_BYTES = 16 * 2**20

# Target rows per task, used to set the partition count for aggregations that buffer whole rows.
ROWS_PER_TASK = "spark.bookhouse.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 250_000


def hot_key_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS, str(DEFAULT_HOT_KEY_ROWS)))


def max_broadcast_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(DEFAULT_MAX_BROADCAST_BYTES)))


def rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_PER_TASK, str(DEFAULT_ROWS_PER_TASK)))


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def shuffle_bypass_threshold(spark: SparkSession) -> int:
    """Return the maximum partition count at which a shuffle writes rows without sorting them."""
    return int(spark.conf.get("spark.shuffle.sort.bypassMergeThreshold", "200"))


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone ``spark`` and apply ``settings``, for work that outlives a ``with`` block."""
    # Clone because settings such as the shared directory cannot be set on a new session.
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for name, value in settings.items():
        session.conf.set(name, str(value))
    return session


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, object]
) -> Iterator[None]:
    """Apply ``settings`` inside a ``with`` block and restore the previous values on exit."""
    previous_values = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, str(value))
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
