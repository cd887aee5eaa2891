"""Entry points for the ML jobs. ``source`` is a snapshot or a reference to one."""

from pyspark.sql import DataFrame, SparkSession

from bookhouse.learning.booking_types import predict_types
from bookhouse.learning.deliveries import score_deliveries
from bookhouse.learning.prices import estimate_prices
from bookhouse.plans.mart import compute_mart
from bookhouse.plans.staging import stage
from bookhouse.sources.snapshot import Snapshot, SnapshotSource


def predict_missing_type(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Predict a type for every staged booking and log the holdout accuracy."""
    return predict_types(stage(Snapshot.of(spark, source).bookings)).rows


def estimate_missing_price(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Estimate a price for every mart booking and log the holdout error."""
    return estimate_prices(compute_mart(Snapshot.of(spark, source).bookings)).rows


def delivery_anomalies(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Score every loaded file against its feed's baseline and report which metrics deviate."""
    return score_deliveries(Snapshot.of(spark, source).raw_tables)
