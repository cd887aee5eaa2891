"""Audit entry points. ``source`` is a snapshot or the path to one."""

from pyspark.sql import DataFrame, SparkSession

from bookhouse.audits import loads, reconciliation, senders, set_aside
from bookhouse.plans.staging import stage
from bookhouse.sources.snapshot import Snapshot, SnapshotSource


def layer_reconciliation(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Reconcile each file's record counts across the raw, staging and mart layers."""
    snapshot = Snapshot.of(spark, source)
    return reconciliation.reconcile_layers(
        snapshot.raw_tables, stage(snapshot.bookings)
    )


def ledger_reconciliation(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Flag files that are missing from the ledger, loaded twice, or marked processed with no rows."""
    snapshot = Snapshot.of(spark, source)
    return reconciliation.reconcile_ledger(snapshot.raw_tables, snapshot.ledger)


def changed_after_load(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Check whether each processed file still matches the records loaded from it."""
    snapshot = Snapshot.of(spark, source)
    return reconciliation.reconcile_source_files(
        snapshot.folder, snapshot.raw_tables, snapshot.ledger
    )


def staging_rebuild_diff(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find bookings that a full rebuild would insert, delete or update in the staging table."""
    snapshot = Snapshot.of(spark, source)
    return reconciliation.compare_with_rebuild(snapshot.staging, snapshot.bookings)


def duplicate_conflicts(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Distinguish exact duplicates from duplicates with conflicting values."""
    snapshot = Snapshot.of(spark, source)
    return set_aside.find_duplicate_conflicts(snapshot.duplicates, snapshot.bookings)


def null_id_audit(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Count each feed's records with a null id in both audit tables."""
    return set_aside.count_null_ids_per_feed(Snapshot.of(spark, source).raw_tables)


def audit_review_sample(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Sample 20 rejected records per feed and audit table for manual review."""
    snapshot = Snapshot.of(spark, source)
    return set_aside.sample_rejected_records(snapshot.duplicates, snapshot.invalid)


def id_spelling_collisions(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find bookings whose id arrives in more than one string format."""
    return loads.find_id_format_variants(Snapshot.of(spark, source).bookings)


def load_gaps(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find the intervals in which no records were loaded for a feed."""
    return senders.find_feed_gaps(Snapshot.of(spark, source).bookings)


def feed_freshness(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Report freshness and load delay per feed."""
    return senders.compute_feed_freshness(Snapshot.of(spark, source).bookings)


def cross_feed_overwrites(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find feeds that overwrite each other's bookings by using the same ids."""
    return senders.count_cross_feed_overwrites(Snapshot.of(spark, source).bookings)


def approx_distinct_bookings(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Estimate daily and cumulative distinct bookings by load date."""
    return loads.estimate_distinct_bookings_by_day(Snapshot.of(spark, source).bookings)
