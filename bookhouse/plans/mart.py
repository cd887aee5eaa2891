"""Mart transformations that filter and clean staged bookings for business use."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from bookhouse.functions.faults import rating_in_range
from bookhouse.plans.staging import stage
from bookhouse.schemas import UNKNOWN


def in_mart(booking_type: Column) -> Column:
    """Return whether a staged row of this booking type is included in the mart."""
    return (booking_type != UNKNOWN).eqNullSafe(True)


def mart_rating(rating: Column) -> Column:
    return when(rating_in_range(rating), rating)


def with_mart_values(staged_df: DataFrame) -> DataFrame:
    """Set out-of-range ratings to null and clamp negative prices to 0."""
    price = col("price")
    return staged_df.withColumns(
        {
            "rating": mart_rating(col("rating")),
            "price": when(price < 0, 0).otherwise(price),
        }
    )


def apply_mart_rules(staging: DataFrame) -> DataFrame:
    """Drop bookings with a null or unknown type and apply :func:`with_mart_values`.

    ``staging`` is not assumed to be clean, since it may have been patched manually.
    """
    return with_mart_values(staging.where(col("type") != UNKNOWN))


def compute_mart(raw_df: DataFrame) -> DataFrame:
    """Compute the mart from raw rows without running quality gates or persisting anything."""
    return apply_mart_rules(stage(raw_df))
