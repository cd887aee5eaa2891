"""Audits of the raw table's contents and load history."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
)

from bookhouse.functions.lineage import load_date
from bookhouse.functions.numbers import parse_integer
from bookhouse.operators.lookup import Lookup
from bookhouse.storage.scratch import materialize

# 2^14 registers per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def find_id_format_variants(raw: DataFrame) -> DataFrame:
    """Find ids with multiple string formats, which ingestion treats as distinct but staging merges."""
    parsed_ids = raw.select(
        parse_integer("booking_id").alias("booking_id"),
        col("booking_id").alias("spelling"),
        "source_file",
    )
    # An id with multiple formats has at least one non-canonical format, so only check those ids.
    noncanonical_ids = (
        parsed_ids.where("spelling != string(booking_id)")
        .select("booking_id")
        .distinct()
    )
    variant_counts = materialize(
        Lookup.stored(noncanonical_ids, ["booking_id"])
        .keep(parsed_ids)
        .groupBy("booking_id", "source_file", "spelling")
        .agg(count("*").alias("n_rows"))
    )
    mixed_file_counts = (
        variant_counts.groupBy("booking_id", "source_file")
        .count()
        .groupBy("booking_id")
        .agg(count_if(col("count") > 1).alias("n_mixed_files"))
    )
    return (
        variant_counts.groupBy("booking_id")
        .agg(
            count_distinct("spelling").alias("n_spellings"),
            F.sum("n_rows").alias("n_rows"),
            F.min("spelling").alias("first_spelling"),
            F.max("spelling").alias("last_spelling"),
        )
        .where("n_spellings > 1")
        .join(mixed_file_counts, "booking_id")
    )


def estimate_distinct_bookings_by_day(raw: DataFrame) -> DataFrame:
    """Estimate daily and cumulative distinct bookings by load date using HyperLogLog.

    Only one small sketch per day is shuffled, and the cumulative count comes from their union.
    """

    def estimate_cardinality(sketch: Column) -> Column:
        # The self-union makes the estimate depend only on the registers, not on insertion order.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    # This unpartitioned window processes only one row per calendar day.
    cumulative_window = Window.orderBy("load_date").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return (
        raw.select(
            load_date().alias("load_date"), parse_integer("booking_id").alias("id")
        )
        .dropna()
        .groupBy("load_date")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("id", _SKETCH_BITS).alias("sketch"),
        )
        .select(
            "load_date",
            "n_rows",
            estimate_cardinality(col("sketch")).alias("daily_bookings"),
            estimate_cardinality(hll_union_agg("sketch").over(cumulative_window)).alias(
                "bookings_to_date"
            ),
        )
    )
