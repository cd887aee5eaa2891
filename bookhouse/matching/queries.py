"""Matching job entry points. ``source`` is a snapshot or a reference to one."""

from pyspark.sql import DataFrame, SparkSession

from bookhouse.audits.set_aside import union_audit_tables
from bookhouse.matching.bookings import find_double_bookings, propose_ids
from bookhouse.matching.files import group_linked_files, find_redelivered_files
from bookhouse.matching.locations import find_canonical_spellings
from bookhouse.matching.venues import resolve_venues
from bookhouse.plans.mart import compute_mart
from bookhouse.plans.staging import stage
from bookhouse.sources.snapshot import Snapshot, SnapshotSource


def invalid_row_recovery(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Propose an id for each record that lacks one, if its content matches exactly one booking."""
    snapshot = Snapshot.of(spark, source)
    quarantined = union_audit_tables(snapshot.duplicates, snapshot.invalid)
    return propose_ids(quarantined, stage(snapshot.bookings))


def suspected_double_bookings(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find mart bookings that duplicate another's content within a day, under a different id."""
    return find_double_bookings(compute_mart(Snapshot.of(spark, source).bookings))


def redelivered_files(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find pairs of differently named files that contain nearly the same bookings."""
    return find_redelivered_files(Snapshot.of(spark, source).bookings)


def linked_file_groups(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Group files that are connected by shared bookings, directly or transitively."""
    return group_linked_files(Snapshot.of(spark, source).bookings)


def location_spelling_groups(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Map each raw location to the canonical spelling of its group."""
    return find_canonical_spellings(Snapshot.of(spark, source).bookings)


def venue_matching(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Resolve the venue of every staged booking that has an id."""
    staging = stage(Snapshot.of(spark, source).bookings)
    return resolve_venues(staging.dropna(subset="booking_id"))
