"""Detection and repair of files with unit errors: prices in cents or ratings out of ten.

No validation rule catches these errors. The prices reach the mart 100x too high and the ratings
are set to null. A single outlier is not enough evidence, so a file is repaired only if nearly all
its values show the same error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from bookhouse.analytics.mart_reports import PEER_GROUP_KEY
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.medians import exact_medians
from bookhouse.schemas import MAX_RATING

# Minimum number of prices or ratings, and percentage of them that are suspect, to flag a file.
MIN_VALUES, MIN_PERCENT = 5, 80

# Midpoint between 1x and 100x the median price on a logarithmic scale.
CENTS_FACTOR = 10


def find_files_with_unit_errors(staging: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Return the source files flagged as ``in_cents`` or ``out_of_ten``.

    Each file is evaluated on all its ``cleaned`` raw rows, including superseded ones. Median
    prices come from ``staging``, which is deduplicated, so redelivered bookings count only once.
    """
    price, rating = col("price"), col("rating")

    def meets_thresholds(has_value: Column, is_suspect: Column) -> Column:
        n_values = count_if(has_value)
        return (n_values >= MIN_VALUES) & (
            count_if(is_suspect) * 100 >= n_values * MIN_PERCENT
        )

    medians = exact_medians(staging.where(price > 0), PEER_GROUP_KEY, "price")
    is_ten_point_rating = (rating > MAX_RATING) & (rating <= 2 * MAX_RATING)
    return (
        Lookup.stored(medians, PEER_GROUP_KEY)
        .join(cleaned, "left")
        .groupBy("source_file")
        .agg(
            meets_thresholds(price > 0, price >= col("median") * CENTS_FACTOR).alias(
                "in_cents"
            ),
            meets_thresholds(rating.isNotNull(), is_ten_point_rating).alias(
                "out_of_ten"
            ),
        )
        .where("in_cents OR out_of_ten")
    )


def repair_units(staging: DataFrame, cleaned: DataFrame) -> DataFrame:
    """Rescale stored ``staging`` rows from files flagged by :func:`find_files_with_unit_errors`.

    ``in_cents`` and ``out_of_ten`` indicate which corrections were applied to each row. Prices are
    rounded to whole units.
    """
    price, rating = col("price"), col("rating")
    rescaled_price = F.round(price.cast("decimal(19, 0)") / 100).cast("bigint")
    return (
        Lookup.stored(find_files_with_unit_errors(staging, cleaned), ["source_file"])
        .join(staging, "left")
        .fillna(False)
        .withColumn("price", when(col("in_cents"), rescaled_price).otherwise(price))
        .withColumn("rating", when(col("out_of_ten"), rating / 2).otherwise(rating))
    )
