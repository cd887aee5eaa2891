"""Reports on the mart."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrays_zip,
    avg,
    col,
    count,
    desc,
    get,
    grouping,
    inline,
    lit,
    percentile_approx,
    row_number,
    try_sum,
    when,
)

from bookhouse.analytics.delivered import ATTRACTION
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.medians import exact_medians
from bookhouse.schemas import UNKNOWN
from bookhouse.storage.scratch import materialize

# Prices are compared among bookings of the same type and category.
PEER_GROUP_KEY = ["type", "category"]


def totals_by_type_and_location(mart: DataFrame) -> DataFrame:
    """Roll up bookings, prices and ratings by type and location; ``level`` gives the row's grain."""
    level = get(
        lit(["location", "type", "all"]), grouping("type") + grouping("location")
    )
    return (
        mart.rollup("type", "location")
        .agg(
            level.alias("level"),
            count("*").alias("n_bookings"),
            try_sum("price").alias("total_price"),
            count("rating").alias("n_rated"),
            avg("rating").alias("avg_rating"),
        )
        .select(
            "level",
            "type",
            "location",
            "n_bookings",
            "total_price",
            "n_rated",
            "avg_rating",
        )
    )


def most_booked_attractions(mart: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the ``top_n`` most booked attractions per known location, breaking ties by name."""
    rank_window = Window.partitionBy("location").orderBy(desc("n_bookings"), "name")
    return (
        mart.where((col("type") == ATTRACTION) & (col("location") != UNKNOWN))
        .where(col("name").isNotNull())
        .groupBy("location", "name")
        .agg(count("*").alias("n_bookings"), avg("rating").alias("avg_rating"))
        # Spark also applies this limit before the shuffle, so no task gets all of a location's rows.
        .withColumn("place", row_number().over(rank_window))
        .where(col("place") <= top_n)
        .select("location", "place", "name", "n_bookings", "avg_rating")
    )


def find_price_outliers(mart: DataFrame, factor: float = 10.0) -> DataFrame:
    """Find positive prices at least ``factor`` times above or below their peer group's median."""
    price = col("price").cast("double")
    median = col("median")
    priced_bookings = materialize(
        mart.where("price > 0").select(
            "booking_id", *PEER_GROUP_KEY, "price", "source_file"
        )
    )
    medians = Lookup.stored(
        exact_medians(priced_bookings, PEER_GROUP_KEY, "price"), PEER_GROUP_KEY
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        medians.join(priced_bookings)
        .select(
            *priced_bookings.columns,
            median.alias("median_price"),
            direction.alias("direction")
        )
        .where(col("direction").isNotNull())
    )


def price_quantiles(
    mart: DataFrame, percentiles: Sequence[int] = (25, 50, 90, 99)
) -> DataFrame:
    """Approximate the price ``percentiles`` per peer group, with a rank error of at most 0.05%."""
    approx_prices = percentile_approx("price", [pct / 100 for pct in percentiles], 2000)
    return (
        mart.where("price > 0")
        .groupBy(*PEER_GROUP_KEY)
        .agg(count("*").alias("n_prices"), approx_prices.alias("price"))
        .withColumn("pct", lit(list(percentiles)))
        .select(*PEER_GROUP_KEY, "n_prices", inline(arrays_zip("pct", "price")))
        .select(*PEER_GROUP_KEY, "pct", "n_prices", "price")
    )
