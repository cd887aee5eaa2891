"""Null-safe validation predicates for booking values. Each returns true or false, never null."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from bookhouse.schemas import KNOWN_TYPES, MAX_RATING, MIN_RATING


def rating_in_range(rating: Column) -> Column:
    """Return true if the rating is in range. Spark orders NaN above all numbers, so NaN fails."""
    return rating.between(MIN_RATING, MAX_RATING).eqNullSafe(True)


def rating_out_of_range(rating: Column) -> Column:
    """Return true if the rating is non-null and either out of range or NaN."""
    return rating.between(MIN_RATING, MAX_RATING).eqNullSafe(False)


def price_invalid(price: Column) -> Column:
    """Return true if the price is null or negative."""
    return coalesce(price < 0, lit(True))


def type_not_in(
    booking_type: Column, allowed_types: Sequence[str] = KNOWN_TYPES
) -> Column:
    """Return true if the type is null or has no exact match in ``allowed_types``."""
    return ~booking_type.isin(*allowed_types).eqNullSafe(True)
