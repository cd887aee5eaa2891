"""Ingestion jobs. Each runs on ``source``, which is a snapshot or a reference to one."""

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import col, count, count_if, lit
from bookhouse.ingest.inspection import (
    count_delivery_issues,
    profile_json_fields,
    quarantine_broken_files,
)
from bookhouse.ingest.routing import (
    NullIds,
    route_counts,
    route_records,
    union_raw_tables,
)
from bookhouse.ingest.salvage import salvage_records
from bookhouse.ingest.typed_batches import append_batch
from bookhouse.operators.lookup import Lookup
from bookhouse.schemas import VALID
from bookhouse.sources.json_deliveries import json_records
from bookhouse.sources.parquet_deliveries import to_raw_records
from bookhouse.sources.snapshot import Snapshot, SnapshotSource
from bookhouse.storage.warehouse import RAW, Warehouse


def warehouse_setup(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Describe the raw layer after running setup twice on a warehouse with only raw bookings."""
    warehouse = Warehouse.scratch(spark)
    warehouse.bookings.append(Snapshot.of(spark, source).bookings)
    warehouse.setup()
    warehouse.setup()
    return warehouse.describe(RAW)


def read_json_bookings(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Read all valid JSON files into flat string columns, with source file and position.

    Each file is a single, possibly multiline, document and is read with the declared schema.
    """
    return json_records(Snapshot.of(spark, source).folder.all_json_documents())


def read_parquet_bookings(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Read all Parquet files into the same string representation as JSON records.

    :func:`read_delivery` does this for a single file on disk, and rejects unsupported extensions.
    """
    return to_raw_records(Snapshot.of(spark, source).folder.all_parquet_rows())


def json_file_validation(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Validate every JSON file and copy the broken ones to the quarantine table."""
    documents_df = Snapshot.of(spark, source).folder.all_json_documents()
    return quarantine_broken_files(documents_df, Warehouse.scratch(spark))


def salvage_broken_json(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Recover complete records from JSON files that are truncated or incorrectly structured."""
    documents_df = Snapshot.of(spark, source).folder.all_json_documents()
    return salvage_records(documents_df, Warehouse.scratch(spark))


def json_schema_drift(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Report the observed JSON fields and types, and whether the schema declares each field."""
    return profile_json_fields(Snapshot.of(spark, source).folder.all_json_documents())


def raw_append(spark: SparkSession, source: SnapshotSource) -> DataFrame:
    """Append the typed Parquet rows and an empty batch, then count rows and nulls per file."""
    snapshot = Snapshot.of(spark, source)
    table = snapshot.branch().bookings
    batch_df = snapshot.folder.all_parquet_rows()
    append_batch(table, batch_df)
    append_batch(table, batch_df.where(lit(False)))

    null_counts = [
        count_if(col(name).isNull()).alias(f"n_null_{name}")
        for name in ("rating", "price", "loaded_at")
    ]
    return (
        table.read()
        .groupBy("source_file")
        .agg(count("*").alias("n_rows"), *null_counts)
    )
