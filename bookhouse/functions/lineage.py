"""Lineage expressions derived from the ``source_file`` and ``loaded_at`` columns."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    hour,
    lit,
    minute,
    regexp_extract,
    regexp_replace,
    substr,
    substring_index,
    unix_date,
    when,
)

from bookhouse.schemas import RUN_INTERVAL_MINUTES

FILE_SCHEME = "file://"


def _file_name() -> Column:
    return substring_index("source_file", "/", -1)


def feed() -> Column:
    """Return a row's feed: the name of its source file up to the first underscore."""
    return substring_index(_file_name(), "_", 1)


def sent_at() -> Column:
    """Parse the timestamp in a file name like ``north_20250301T1147_01.json``; null if absent."""
    raw_timestamp = regexp_extract(
        _file_name(), r"^[^_]*_(\d{8}T(?:[01]\d|2[0-3])\d\d)[_.]", 1
    )
    iso_timestamp = regexp_replace(
        raw_timestamp, "(....)(..)(..)T(..)(..)", "$1-$2-$3 $4:$5"
    )
    return iso_timestamp.try_cast("timestamp_ntz")


def ledger_path() -> Column:
    """Return the source file path as stored in the ledger, without the ``file://`` scheme."""
    source_file = col("source_file")
    path = substr(source_file, lit(len(FILE_SCHEME) + 1))
    return when(source_file.startswith(FILE_SCHEME), path).otherwise(source_file)


def schedule_slot() -> Column:
    """Return the index, since the Unix epoch, of the schedule interval in which a row was loaded.

    Built from calendar fields, so it is independent of the session time zone and DST changes.
    """
    days = unix_date(load_date()).cast("bigint")
    minutes = (days * 24 + hour("loaded_at")) * 60 + minute("loaded_at")
    return floor(minutes / RUN_INTERVAL_MINUTES)


def slot_start(slot: Column) -> Column:
    """Return the start of a :func:`schedule_slot` as a ``timestamp_ntz``."""
    interval = expr(f"INTERVAL {RUN_INTERVAL_MINUTES} MINUTES")
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + interval * slot


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal. ``lit`` alone would apply the system time zone."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def loaded_before(cutoff: datetime) -> Column:
    """Return whether a row was loaded before ``cutoff``; false if ``loaded_at`` is null."""
    return col("loaded_at").isNotNull() & (
        col("loaded_at") < timestamp_ntz_literal(cutoff)
    )


def load_date() -> Column:
    return col("loaded_at").cast("date")
