"""Type prediction for bookings that the mart would drop or the quality gates would reject.

A naive Bayes model combines several features. The name and its title are the most predictive; the
title's last word ("Inn", "Bistro"), the category and the price bucket cover venues with no labelled
examples. Counts are kept per feature value, keyed by a 64-bit hash.

The model is one count table per feature. MLlib's implementation would instead shuffle a dense
vector from every input partition to a single task per type. The high-cardinality features all
describe the venue, so they are scored once per venue and added to the bookings in a single join.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    expr,
    greatest,
    lit,
    nvl,
    struct,
    when,
    xxhash64,
)

from bookhouse.learning.holdout import TRAIN, Predictions, role, with_text_features
from bookhouse.operators.lookup import Lookup
from bookhouse.schemas import KNOWN_TYPES
from bookhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

UNLABELLED = "unlabelled"

_FEATURES = {
    "name": "name",
    "title": "title",
    "venue": "title || '|' || location",
    "last_word": "substring_index(title, ' ', -1)",
    "category": "category",
    "price_size": "floor(log2(price))",
}
_VENUE_FEATURES = ("name", "title", "venue", "last_word")
_BOOKING_FEATURES = tuple(
    feature for feature in _FEATURES if feature not in _VENUE_FEATURES
)

# Additive smoothing pseudocount, to handle feature values never observed with a type.
_SMOOTHING = 4e-4


def predict_types(staging: DataFrame) -> Predictions:
    """Add ``predicted_type`` to every staged booking with an id, and score by accuracy."""

    def hash_feature(feature: str) -> Column:
        value = expr(_FEATURES[feature])
        return when(value.isNotNull(), xxhash64(lit(feature), value))

    bookings_df = materialize(
        with_text_features(staging).select(
            "booking_id",
            role(col("type").isin(*KNOWN_TYPES), UNLABELLED).alias("role"),
            "type",
            *[hash_feature(feature).alias(feature) for feature in _FEATURES],
        )
    )
    predicted_df = _with_predicted_type(
        bookings_df.withColumn("venue_key", xxhash64(*_VENUE_FEATURES))
    )

    result_df = predicted_df.select("booking_id", "role", "type", "predicted_type")
    predictions = Predictions.scored(
        result_df, (col("predicted_type") == col("type")).cast("int")
    )
    log.info("Accuracy on held-out types: %s", predictions.test_score)
    return predictions


def _count_feature_by_type(df: DataFrame, feature: str) -> Lookup:
    """Count how often each value of ``feature`` occurs with each type, in one column per type."""
    type_counts = [F.sum(name).alias(name) for name in KNOWN_TYPES]
    train_df = df.where(col(feature).isNotNull() & (greatest(*KNOWN_TYPES) > 0))
    return Lookup.stored(train_df.groupBy(feature).agg(*type_counts), [feature])


def _with_predicted_type(bookings_df: DataFrame) -> DataFrame:
    """Add ``predicted_type``, null without training counts. Unseen feature values are ignored."""
    label = when(col("role") == TRAIN, col("type"))
    one_hot_df = bookings_df.withColumns(
        {name: label.eqNullSafe(name).cast("int") for name in KNOWN_TYPES}
    )
    venues_df = materialize(
        one_hot_df.groupBy("venue_key").agg(
            *[F.min(feature).alias(feature) for feature in _VENUE_FEATURES],
            *[F.sum(name).alias(name) for name in KNOWN_TYPES],
        )
    )
    count_lookups = {
        feature: _count_feature_by_type(
            venues_df if feature in _VENUE_FEATURES else one_hot_df, feature
        )
        for feature in _FEATURES
    }
    all_counts_df = reduce(
        DataFrame.union, [lookup.table for lookup in count_lookups.values()]
    )
    totals_row = all_counts_df.agg(*map(F.sum, KNOWN_TYPES)).first()
    totals = {
        name: total
        for name, total in zip(KNOWN_TYPES, totals_row, strict=True)
        if total
    }

    priors = {f"{name}_odds": lit(float(n)) for name, n in totals.items()}
    updated_odds = {
        f"{name}_odds": col(f"{name}_odds")
        * nvl((col(name) + _SMOOTHING) / n, lit(1.0))
        for name, n in totals.items()
    }

    def apply_likelihoods(
        df: DataFrame, features: Sequence[str], base_df: DataFrame
    ) -> DataFrame:
        for feature in features:
            df = count_lookups[feature].join(df, "left", base_df)
            df = df.withColumns(updated_odds).drop(feature, *KNOWN_TYPES)
        return df

    venue_odds_df = apply_likelihoods(
        venues_df.drop(*KNOWN_TYPES).withColumns(priors), _VENUE_FEATURES, venues_df
    )
    scored_df = Lookup.stored(venue_odds_df, ["venue_key"]).join(
        bookings_df.drop(*_VENUE_FEATURES)
    )
    scored_df = apply_likelihoods(scored_df, _BOOKING_FEATURES, bookings_df)

    candidates = [
        struct(col(f"{name}_odds").alias("odds"), lit(name)) for name in totals
    ]
    best_candidate = array_max(
        array(*candidates).cast("array<struct<odds: double, type: string>>")
    )
    return scored_df.withColumn("predicted_type", best_candidate["type"])
