"""Publish the mart only from staging data that has passed both quality gates."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct, when

from bookhouse.plans.mart import in_mart, with_mart_values
from bookhouse.plans.models import build_models
from bookhouse.plans.staging import clean, stage
from bookhouse.quality.diagnosis import gate_blocker_conditions
from bookhouse.quality.gates import enforce_staging_gates
from bookhouse.schemas import BOOKING_COLUMNS
from bookhouse.storage.files import Location
from bookhouse.storage.versioned import DELETED
from bookhouse.storage.warehouse import MARTS, QUARANTINE, Warehouse

QUARANTINED_ROWS_TABLE = "bookings"


def publish_mart(warehouse: Warehouse) -> None:
    """Sync the mart with the stored staging table, which must have passed the quality gates.

    If staging has only had incremental updates since the last publish, only the changed bookings
    are upserted or deleted, provided the mart can still be read without a shuffle. Otherwise the
    mart is fully refreshed.
    """
    staging, mart = warehouse.staging, warehouse.mart
    checkpoint_dir = Location(warehouse.spark, warehouse.checkpoint("mart"))

    def get_marker(staging_version: str) -> Location:
        """Return the marker file linking this staging version to the current mart version."""
        return checkpoint_dir / f"{staging_version}_as_{mart.versions()[-1]}"

    versions = staging.versions()
    published = [
        version
        for version in versions
        if mart.exists() and get_marker(version).exists()
    ]
    pending = [version for version in versions if version > max(published, default="")]
    if not pending:
        return
    if published and staging.has_few_changes():
        should_delete = col(DELETED) | ~in_mart(col("type"))
        mart.apply_changes(
            with_mart_values(staging.net_changes(pending)), delete=should_delete
        )
    else:
        build_models(warehouse, layer=MARTS)
    get_marker(pending[-1]).make_empty_file()


def publish_if_gates_pass(warehouse: Warehouse) -> None:
    """Run both gates on the stored staging table, then call :func:`publish_mart`.

    If a gate fails, :class:`GateFailed` is raised with the failed checks. Staging is left in place
    for inspection, and readers continue to see the last successfully published mart.
    """
    enforce_staging_gates(warehouse.staging.read())
    publish_mart(warehouse)


def refresh_mart(warehouse: Warehouse, raw: DataFrame) -> None:
    """Rebuild staging from ``raw``, then refresh the mart if the gates pass."""
    warehouse.staging.replace(stage(raw))
    publish_if_gates_pass(warehouse)


def refresh_mart_with_quarantine(warehouse: Warehouse, raw: DataFrame) -> None:
    """Quarantine raw rows that could fail a gate and refresh the mart from the remaining rows.

    Quarantined rows are stored unchanged, with a ``reason`` column. If a booking's latest row is
    quarantined, its latest valid row is used instead.
    """
    reason = coalesce(
        *[
            when(condition, cause)
            for cause, condition in gate_blocker_conditions().items()
        ]
    )
    flagged_df = clean(raw, struct(*BOOKING_COLUMNS).alias("raw")).select(
        "raw.*", reason.alias("reason")
    )
    warehouse.store(
        QUARANTINE, QUARANTINED_ROWS_TABLE, flagged_df.where("reason IS NOT NULL")
    )
    refresh_mart(warehouse, flagged_df.where("reason IS NULL"))
