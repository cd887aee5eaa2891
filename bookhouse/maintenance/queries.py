"""Maintenance job entry points. ``source`` is a snapshot or a reference to one."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from bookhouse.functions.lineage import loaded_before
from bookhouse.ingest.routing import route_records
from bookhouse.maintenance import history
from bookhouse.maintenance.change_feed import sync_copy
from bookhouse.maintenance.compaction import deduplicate_replays
from bookhouse.maintenance.merge import KEPT, merge_into_staging
from bookhouse.maintenance.preview import preview_load
from bookhouse.maintenance.rollback import roll_back_loads
from bookhouse.maintenance.units import repair_units
from bookhouse.plans.mart import apply_mart_rules, compute_mart
from bookhouse.plans.staging import clean, stage
from bookhouse.schemas import RECORD_COLUMNS
from bookhouse.sources.snapshot import Snapshot, SnapshotSource
from bookhouse.storage.warehouse import MARTS, RAW, Warehouse


def staging_incremental_merge(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Upsert all raw rows into staging and return the table with each id's merge action."""
    snapshot = Snapshot.of(spark, source)
    staging = Warehouse.scratch(spark).staging
    staging.expect_patches()
    staging.replace(snapshot.staging)
    merge_into_staging(staging, snapshot.bookings)
    return staging.read_with("action string").fillna({"action": KEPT})


def mart_change_feed(
    spark: SparkSession,
    source: SnapshotSource,
    published_at: datetime = datetime(2025, 4, 15),
) -> DataFrame:
    """Return the changes needed to sync a mart replica taken at ``published_at``."""
    raw = Snapshot.of(spark, source).bookings
    warehouse = Warehouse.scratch(spark)
    replica = warehouse.table("downstream", "bookings", key=["booking_id"])
    replica.expect_patches()
    replica.replace(
        compute_mart(raw.where(loaded_before(published_at))).select(*RECORD_COLUMNS)
    )
    return sync_copy(warehouse, compute_mart(raw), replica)


def load_rollback(
    spark: SparkSession,
    source: SnapshotSource,
    start: datetime = datetime(2025, 4, 7),
    end: datetime = datetime(2025, 4, 14),
) -> DataFrame:
    """Roll back the loads in ``[start, end)`` and return the restored or removed bookings."""
    raw = Snapshot.of(spark, source).bookings
    staging = Warehouse.scratch(spark).staging
    staging.expect_patches()
    staging.replace(stage(raw))
    return roll_back_loads(staging, raw, start, end)


def booking_history(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Write and return the SCD Type 2 table of booking versions and their validity periods."""
    versions = history.build_booking_versions(Snapshot.of(spark, source).bookings)
    return Warehouse.scratch(spark).store(MARTS, "booking_history", versions)


def mart_daily_backfill(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the mart's size per type as of the end of each load day."""
    return history.compute_daily_mart_size(Snapshot.of(spark, source).bookings)


def booking_best_known_values(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return each booking with the latest valid value of every field."""
    return history.get_latest_valid_values(Snapshot.of(spark, source).bookings)


def raw_replay_compaction(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Write and return a copy of the raw table without duplicates from reloaded files."""
    compacted = deduplicate_replays(Snapshot.of(spark, source).bookings)
    return Warehouse.scratch(spark).store(RAW, "bookings_compacted", compacted)


def unit_error_repair(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the mart after rescaling files with prices in cents or ratings out of ten."""
    raw = Snapshot.of(spark, source).bookings
    staging = Warehouse.scratch(spark).staging
    staging.replace(stage(raw))
    return apply_mart_rules(repair_units(staging.read(), clean(raw)))
