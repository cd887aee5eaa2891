"""Business report entry points. ``source`` is a snapshot or the path to one."""

from pyspark.sql import DataFrame, SparkSession

from bookhouse.analytics import delivered, mart_reports
from bookhouse.plans.mart import compute_mart
from bookhouse.sources.snapshot import Snapshot, SnapshotSource
from bookhouse.storage.warehouse import MARTS, Warehouse


def booking_type_summary(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Summarise the booking types and the attraction count in the folder's JSON files."""
    return delivered.summarise_booking_types(Snapshot.of(spark, source).folder)


def attraction_details(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the name and location of every attraction in the folder's JSON files."""
    return delivered.list_attractions(Snapshot.of(spark, source).folder)


def mart_rollup(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Store and return the mart rollup by type and location, with subtotals and a grand total."""
    mart = compute_mart(Snapshot.of(spark, source).bookings)
    summary = mart_reports.totals_by_type_and_location(mart)
    return Warehouse.scratch(spark).store(MARTS, "bookings_summary", summary)


def top_attractions(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return the three most booked attractions per location."""
    return mart_reports.most_booked_attractions(
        compute_mart(Snapshot.of(spark, source).bookings)
    )


def price_outliers(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Find mart prices that pass validation but are peer group outliers, such as amounts in cents."""
    return mart_reports.find_price_outliers(
        compute_mart(Snapshot.of(spark, source).bookings)
    )


def approx_price_quantiles(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Estimate price quantiles per type and category, as a basis for range checks."""
    return mart_reports.price_quantiles(
        compute_mart(Snapshot.of(spark, source).bookings)
    )
