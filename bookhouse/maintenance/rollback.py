"""Rollback of bad loads from staging by time range."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bookhouse.functions.lineage import loaded_before
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.newest import get_latest_per_booking
from bookhouse.operators.skew import null_safe_join
from bookhouse.plans.staging import clean
from bookhouse.storage.versioned import VersionedTable

RESTORED, REMOVED = "restored", "removed"


def roll_back_loads(
    staging: VersionedTable, raw: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Roll back the loads in ``[start, end)`` and return the change to each affected booking.

    A booking whose staged row was loaded in that range is restored to its latest raw row outside
    the range, or removed if it has none. The raw table is not modified, so a full rebuild stages
    those loads again.
    """
    in_rollback_range = loaded_before(end) & ~loaded_before(start)
    join_keys = ["booking_id"]
    affected_ids = Lookup.stored(
        staging.read().where(in_rollback_range).select(*join_keys).distinct(), join_keys
    )
    remaining = affected_ids.keep(clean(raw.where(~in_rollback_range)))
    restored = get_latest_per_booking(remaining).withColumn("action", lit(RESTORED))
    changes = null_safe_join(affected_ids.table, restored, join_keys, "left").fillna(
        {"action": REMOVED}
    )
    return staging.apply_changes(changes, delete=col("action") == REMOVED)
