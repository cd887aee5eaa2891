"""Booking history derived from the append-only raw table."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    get,
    lead,
    sort_array,
    struct,
)

from bookhouse.functions.faults import rating_in_range
from bookhouse.functions.lineage import load_date
from bookhouse.operators.newest import (
    get_latest_per_booking,
    ranked_row,
    tie_break_order,
)
from bookhouse.operators.ordered_groups import OrderedGroups
from bookhouse.operators.skew import aggregate_in_bounded_tasks
from bookhouse.plans.mart import in_mart
from bookhouse.plans.staging import clean
from bookhouse.schemas import UNKNOWN, VALUE_COLUMNS


def build_booking_versions(raw: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per booking version, valid until the next one.

    A load starts a new version if it changes any value. Rows without a parseable id or a load
    timestamp are excluded.
    """
    cleaned = clean(raw).dropna(subset=["booking_id", "loaded_at"])
    loaded_at = col("loaded_at")
    values = struct(*VALUE_COLUMNS)
    return (
        OrderedGroups.of(cleaned, ["booking_id"], [loaded_at, *tie_break_order()])
        # Deduplicate rows that share a load timestamp, using the same tie-break as staging.
        .with_previous("earlier_load", loaded_at)
        .where(~loaded_at.eqNullSafe(col("earlier_load")))
        .with_previous("earlier", values)
        .where(~values.eqNullSafe(col("earlier")))
        .with_row_number("version")
        .with_next("valid_to", loaded_at)
        .rows()
        .withColumnRenamed("loaded_at", "valid_from")
        .select(
            "booking_id",
            "version",
            *VALUE_COLUMNS,
            "source_file",
            "valid_from",
            "valid_to",
        )
    )


def compute_daily_mart_size(raw: DataFrame) -> DataFrame:
    """Compute the mart's booking count and total price per type as of the end of each load day.

    Uses running sums of deltas to avoid rebuilding the mart for each day: a booking's end-of-day
    version is added on its load day and subtracted on the day it is superseded. Every window
    partition has at most one row per calendar day.
    """
    timestamped = raw.where(col("loaded_at").isNotNull())
    daily_latest = get_latest_per_booking(
        clean(timestamped, load_date().alias("day")), within=["day"]
    )
    deltas = (
        daily_latest.withColumn("until", lead("day").over(_window_by_day("booking_id")))
        .where(in_mart(col("type")))
        .selectExpr("type", "price", "stack(2, day, 1, until, -1) AS (day, sign)")
        .where(col("day").isNotNull())
        .groupBy("type", "day")
        .agg(
            F.sum("sign").alias("bookings"),
            F.sum((col("sign") * col("price")).cast("decimal(28, 0)")).alias("price"),
        )
    )
    running_totals = deltas.select(
        "type",
        "day",
        lead("day").over(_window_by_day("type")).alias("until"),
        F.sum("bookings").over(_window_by_day("type")).alias("n_bookings"),
        F.sum("price")
        .over(_window_by_day("type"))
        .try_cast("bigint")
        .alias("total_price"),
    )

    def is_effective_on(day: Column) -> Column:
        return (day >= col("day")) & (col("until").isNull() | (day < col("until")))

    load_days = timestamped.agg(collect_set(load_date())).scalar()
    return (
        running_totals.where("n_bookings > 0")
        .withColumn("load_days", load_days)
        .withColumn("as_of_date", explode(F.filter("load_days", is_effective_on)))
        .select("as_of_date", "type", "n_bookings", "total_price")
    )


def _window_by_day(key: str) -> WindowSpec:
    return Window.partitionBy(key).orderBy("day")


def get_latest_valid_values(raw: DataFrame) -> DataFrame:
    """Return one record per booking with the latest valid value of each field.

    ``n_recovered`` counts the fields filled from older rows. Staging loses these because they are
    missing or invalid in the latest row.
    """
    validity_checks = {
        "type": col("type") != UNKNOWN,
        "location": col("location") != UNKNOWN,
        "name": col("name").isNotNull(),
        "category": col("category").isNotNull(),
        "rating": rating_in_range(col("rating")),
        "price": col("price") > 0,
    }
    validity_flags = struct(
        *[check.alias(name) for name, check in validity_checks.items()]
    )

    def collect_candidates(df: DataFrame) -> DataFrame:
        # Only the latest row per combination of valid fields is needed: at most 64 per booking.
        return (
            df.groupBy("booking_id", validity_flags.alias("usable"))
            .agg(F.min(ranked_row()).alias("row"), count("*").alias("n_rows"))
            .groupBy("booking_id")
            .agg(
                sort_array(collect_list(struct("row", "usable"))).alias("offers"),
                F.sum("n_rows").alias("n_rows"),
            )
        )

    def latest_valid(name: str) -> Column:
        candidates = F.filter("offers", lambda candidate: candidate["usable"][name])
        return get(candidates, 0)["row"][name]

    latest = get("offers", 0)
    recovered_flags = [
        (latest_valid(name).isNotNull() & ~latest["usable"][name]).cast("int")
        for name in validity_checks
    ]
    cleaned = clean(raw).where(col("booking_id").isNotNull())
    return aggregate_in_bounded_tasks(
        cleaned, ["booking_id"], collect_candidates
    ).select(
        "booking_id",
        *[latest_valid(name).alias(name) for name in validity_checks],
        "n_rows",
        sum(recovered_flags).alias("n_recovered"),
    )
