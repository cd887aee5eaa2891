"""Staging and mart jobs that run on the snapshot specified by ``source``."""

from contextlib import suppress
from dataclasses import replace
from functools import cache, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, try_sum, when

from bookhouse.operators.ordered_groups import number_rows
from bookhouse.plans.elt import STEP_SCHEMA, RunStopped, run_elt
from bookhouse.plans.mart import apply_mart_rules
from bookhouse.plans.models import (
    BOOKINGS_MART,
    MODELS,
    STAGED_BOOKINGS,
    SUPERSEDED_ROWS,
    Model,
    build_models,
)
from bookhouse.plans.publishing import refresh_mart_with_quarantine
from bookhouse.plans.staging import clean_with_flags
from bookhouse.quality.gates import GateFailed
from bookhouse.sources.snapshot import Snapshot, SnapshotSource
from bookhouse.storage.catalog import Relation
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.warehouse import Warehouse
from bookhouse.streaming import followers


def _build_from_raw(
    spark: SparkSession, source: SnapshotSource, *models: Model
) -> DataFrame:
    """Build ``models`` from the snapshot's raw bookings and return the last model's output."""
    return build_models(Snapshot.of(spark, source).branch(), models)[
        models[-1].name
    ].read()


def clean_raw_rows(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Return all raw rows with staging types and defaults applied, plus cleaning audit columns."""
    return clean_with_flags(Snapshot.of(spark, source).bookings)


def number_rows_by_key(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Assign row numbers to the raw rows within each venue, latest first."""
    return number_rows(Snapshot.of(spark, source).bookings, ["location", "name"])


def staging_build(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Build and return the staging table, which holds the latest cleaned row per booking."""
    return _build_from_raw(spark, source, STAGED_BOOKINGS)


def staging_duplicates_audit(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Publish and return the audit view of cleaned rows superseded by a later load."""
    return _build_from_raw(spark, source, SUPERSEDED_ROWS)


def mart_build(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Materialize staging from the raw layer, then build and return the mart."""
    return _build_from_raw(spark, source, STAGED_BOOKINGS, BOOKINGS_MART)


def mart_from_staging_table(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Build and return the mart, using the snapshot's staging table as is."""
    mart = Warehouse.scratch(spark).mart
    mart.replace(apply_mart_rules(Snapshot.of(spark, source).staging))
    return mart.read()


def build_all_models(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Build and then rebuild all models, and return one summary row per model."""
    warehouse = Snapshot.of(spark, source).branch()
    # Cache the view's SQL: generating it scans for hot keys, and both builds use the same raw rows.
    view = replace(SUPERSEDED_ROWS, query=cache(SUPERSEDED_ROWS.query))
    models = [view if model is SUPERSEDED_ROWS else model for model in MODELS]
    build_models(warehouse, models)
    relations = build_models(warehouse, models)
    return reduce(DataFrame.unionByName, map(_describe_model, relations.values()))


def _describe_model(relation: Relation) -> DataFrame:
    return relation.read().select(
        lit(relation.name).alias("model"),
        lit(relation.layer.name).alias("layer"),
        lit(relation.kind()).alias("kind"),
        count("*").alias("n_rows"),
        count_distinct("booking_id").alias("n_ids"),
        when(count("price") == 0, 0).otherwise(try_sum("price")).alias("total_price"),
    )


def quarantine_and_publish(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Quarantine raw rows that could fail a gate and return the mart published from the rest."""
    warehouse = Warehouse.scratch(spark)
    # The gates can still fail if no rows remain. The failure is logged and the mart stays empty.
    with suppress(GateFailed):
        refresh_mart_with_quarantine(warehouse, Snapshot.of(spark, source).bookings)
    return warehouse.mart.read()


def elt_scheduled_run(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Execute the next half-hourly run and return each step's outcome, even if a gate fails."""
    snapshot = Snapshot.of(spark, source)
    try:
        steps = run_elt(spark, snapshot.folder, snapshot.branch())
    except RunStopped as error:
        steps = error.steps
    return create_small_dataframe(spark, steps, STEP_SCHEMA)


def elt_incremental_run(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Incrementally merge the next load into staging and return the table without ``loaded_at``."""
    snapshot = Snapshot.of(spark, source)
    warehouse = snapshot.branch()
    warehouse.expect_patches()
    followers.staging(warehouse).awaitTermination()
    # Staging is updated even if a gate later stops the run. The gate logs the failure.
    with suppress(RunStopped):
        run_elt(spark, snapshot.folder, warehouse, incremental=True)
    return warehouse.staging.read().drop("loaded_at")
