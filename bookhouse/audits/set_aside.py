"""Audits of records rejected as duplicate or invalid during ingestion."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from bookhouse.functions.lineage import feed
from bookhouse.ingest.routing import union_raw_tables
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.sampling import sample_per_stratum
from bookhouse.schemas import BOOKING_COLUMNS, DUPLICATE, INVALID, VALID, VALUE_COLUMNS


def union_audit_tables(duplicates: DataFrame, invalid: DataFrame) -> DataFrame:
    """Union both audit tables, tagging each row with its source in ``audit_table``."""
    return duplicates.withColumn("audit_table", lit("duplicates")).unionByName(
        invalid.withColumn("audit_table", lit("invalid"))
    )


def find_duplicate_conflicts(duplicates: DataFrame, bookings: DataFrame) -> DataFrame:
    """Compare dropped duplicates with the retained record for each file and duplicated id.

    ``n_conflicting`` counts duplicates that differ from it; ``differing_fields`` lists the columns.
    """
    key_columns = ["source_file", "booking_id"]
    dropped_rows = duplicates.where(col("booking_id").isNotNull())
    retained_rows = Lookup.stored(
        dropped_rows.select(*key_columns).distinct(), key_columns
    ).keep(bookings)

    def name_if_differing(name: str) -> Column:
        # Wrap the column in a struct so that min and max do not skip nulls.
        return when(F.min(struct(name)) != F.max(struct(name)), name)

    return (
        union_raw_tables({DUPLICATE: dropped_rows, VALID: retained_rows})
        .groupBy(*key_columns, *VALUE_COLUMNS)
        .agg(
            count_if(col("route") == DUPLICATE).alias("dropped"),
            count_if(col("route") == VALID).alias("kept"),
        )
        .groupBy(*key_columns)
        .agg(
            F.sum("dropped").alias("n_dropped"),
            F.sum("kept").alias("n_kept"),
            F.sum(expr("if(kept = 0, dropped, 0)")).alias("n_conflicting"),
            concat_ws(",", *map(name_if_differing, VALUE_COLUMNS)).alias(
                "differing_fields"
            ),
        )
    )


def count_null_ids_per_feed(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Count the records with a null booking id per feed.

    The invalid table alone undercounts them: it holds one such record per file, and the rest
    are routed to the duplicates table.
    """
    is_null_id = col("booking_id").isNull()
    route = col("route")
    affected_file = when(is_null_id & (route != VALID), col("source_file"))
    return (
        union_raw_tables(raw_tables)
        .groupBy(feed().alias("feed"))
        .agg(
            count("*").alias("n_records"),
            count_if(is_null_id & (route == INVALID)).alias("n_in_invalid"),
            count_if(is_null_id & (route == DUPLICATE)).alias("n_in_duplicates"),
            count_distinct(affected_file).alias("n_files"),
        )
        .withColumn("null_share", expr("(n_in_invalid + n_in_duplicates) / n_records"))
    )


def sample_rejected_records(
    duplicates: DataFrame, invalid: DataFrame, sample_size: int = 20, seed: int = 0
) -> DataFrame:
    """Return a reproducible random sample of ``sample_size`` rows per feed and audit table."""
    rejected_rows = union_audit_tables(duplicates, invalid).withColumn("feed", feed())
    strata = ["audit_table", "feed"]
    sample = sample_per_stratum(rejected_rows, strata, sample_size, seed)
    return sample.select(*strata, "sample_no", "n_rows", *BOOKING_COLUMNS)
