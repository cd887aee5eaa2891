"""Reconciliation of the drop folder, the ledger and the warehouse layers."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    some,
    when,
)

from bookhouse.functions.lineage import ledger_path
from bookhouse.ingest.discovery import PROCESSED, files_with_status
from bookhouse.ingest.routing import route_counts, union_raw_tables
from bookhouse.maintenance.merge import get_merge_candidates
from bookhouse.plans.mart import in_mart
from bookhouse.plans.staging import clean
from bookhouse.schemas import RECORD_COLUMNS, VALID, VALUE_COLUMNS
from bookhouse.sources.deliveries import Deliveries


def reconcile_layers(raw_tables: dict[str, DataFrame], staging: DataFrame) -> DataFrame:
    """Count each file's records by outcome: rejected, superseded, excluded by type, or in the mart."""
    is_in_mart = in_mart(col("type"))
    staging_counts = staging.groupBy("source_file").agg(
        count_if(~is_in_mart).alias("n_excluded"), count_if(is_in_mart).alias("n_mart")
    )
    raw_counts = (
        union_raw_tables(raw_tables).groupBy("source_file").agg(*route_counts())
    )
    return (
        raw_counts.join(staging_counts, "source_file", "left")
        .fillna(0)
        .withColumn("n_superseded", expr("n_valid - n_excluded - n_mart"))
        .select(*raw_counts.columns, "n_superseded", "n_excluded", "n_mart")
    )


def reconcile_ledger(raw_tables: dict[str, DataFrame], ledger: DataFrame) -> DataFrame:
    """Compare the raw tables with the ledger by file path and report any mismatch in ``status``.

    A load writes at most one valid row per file and id string, so extra valid rows indicate a reload.
    """
    is_valid = col("route") == VALID
    surplus_count = count_if(is_valid) - count_distinct(
        when(is_valid, col("booking_id"))
    )
    raw_counts = (
        union_raw_tables(raw_tables)
        .groupBy(ledger_path().alias("path"))
        .agg(count("*").alias("n_rows"), surplus_count.alias("n_surplus"))
    )
    status = (
        when(col("ledger_entries") == 0, "unmarked")
        .when(col("n_rows") == 0, "no_rows")
        .when(col("n_surplus") > 0, "reloaded")
        .when(col("ledger_entries") > 1, "marked_twice")
        .otherwise("ok")
    )
    return (
        ledger.groupBy(col("filename").alias("path"))
        .agg(count("*").alias("ledger_entries"))
        .join(raw_counts, "path", "full")
        .fillna(0)
        .withColumn("status", status)
    )


def reconcile_source_files(
    folder: Deliveries, raw_tables: dict[str, DataFrame], ledger: DataFrame
) -> DataFrame:
    """Compare each processed file still in the folder with the records loaded from it.

    The ledger prevents a file from being read twice, so a later edit would otherwise go undetected.
    Distinct records are compared, so duplicates, reloads and row order do not affect the result.
    """
    processed_files = files_with_status(folder, ledger, PROCESSED)
    record_key = ["path", *RECORD_COLUMNS]
    loaded_records = processed_files.keep(
        folder.with_path(union_raw_tables(raw_tables))
    )
    is_in_file = col("present")
    is_loaded = col("loaded")
    counts = (
        folder.with_path(folder.open(processed_files).records())
        .select(*record_key, lit(True).alias("present"))
        .unionByName(loaded_records.select(*record_key, lit(False).alias("present")))
        .groupBy(*record_key)
        .agg(some(is_in_file).alias("present"), some(~is_in_file).alias("loaded"))
        .groupBy("path")
        .agg(
            count_if(is_in_file & is_loaded).alias("n_matching"),
            count_if(~is_loaded).alias("n_not_loaded"),
            count_if(~is_in_file).alias("n_gone"),
        )
    )
    return (
        processed_files.table.join(counts, "path", "left")
        .fillna(0)
        .withColumn("changed", expr("n_not_loaded > 0 OR n_gone > 0"))
    )


def compare_with_rebuild(staging: DataFrame, raw: DataFrame) -> DataFrame:
    """Find bookings that differ between an incrementally updated staging table and a full rebuild.

    The ``finding`` is the first that applies: ``missing`` from the table, ``orphaned`` (no raw
    row), ``stale`` (a newer load exists), ``ahead`` (newer than every raw row), ``edited`` (same
    load time, different content) or ``repeated`` (duplicate rows). ``differing_fields`` lists the
    value columns a rebuild would change.
    """
    stored = col("stored")
    rebuilt = col("incoming")
    load_time_differs = ~stored["loaded_at"].eqNullSafe(rebuilt["loaded_at"])
    finding = (
        when(stored.isNull(), "missing")
        .when(rebuilt.isNull(), "orphaned")
        .when(load_time_differs & (rebuilt < stored), "stale")
        .when(load_time_differs, "ahead")
        .when(stored != rebuilt, "edited")
        .when(col("n_stored") > 1, "repeated")
    )
    differing_fields = [
        when(~stored[name].eqNullSafe(rebuilt[name]), name) for name in VALUE_COLUMNS
    ]
    is_in_both = stored.isNotNull() & rebuilt.isNotNull()
    return (
        get_merge_candidates(staging, clean(raw))
        .select(
            "booking_id",
            finding.alias("finding"),
            "n_stored",
            when(is_in_both, concat_ws(",", *differing_fields)).alias(
                "differing_fields"
            ),
        )
        .where(col("finding").isNotNull())
    )
