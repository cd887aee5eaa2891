"""Price imputation for bookings whose price is zero after cleaning.

Log price is modelled as an intercept plus one effect each for type, category, location, venue
title and full name. Each effect is the median residual after the previous effects, which makes it
robust to outliers such as amounts sent in cents. Effects are stored as lookup tables, so they
scale with the data like any other table.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit, percentile_approx, zeroifnull

from bookhouse.learning.holdout import TRAIN, Predictions, role, with_text_features
from bookhouse.operators.lookup import Lookup
from bookhouse.storage.scratch import materialize

log = logging.getLogger(__name__)

UNPRICED = "unpriced"

_FEATURES = ("type", "category", "location", "title", "name")
_EFFECT_KEYS = (("type",), ("type", "category"), ("location",), ("title",), ("name",))

# An effect estimated from this many bookings is shrunk halfway towards zero.
_SHRINKAGE_PRIOR_COUNT = 0.5


@dataclass(frozen=True)
class PriceModel:
    """Additive log-price model. ``level`` is the intercept, or None without training data."""

    level: float | None
    effects: tuple[Lookup, ...] = ()

    @classmethod
    def fit(cls, train_df: DataFrame) -> "PriceModel":
        # Scan the bookings once; the rest of the fit uses one row per distinct feature combination.
        offers = materialize(
            train_df.groupBy(*_FEATURES).agg(
                percentile_approx(F.log("price"), 0.5, 100).alias("observed"),
                count("*").alias("n"),
            )
        )
        model = cls(offers.agg(percentile_approx("observed", 0.5)).first()[0])
        shrinkage = F.sum("n") / (F.sum("n") + _SHRINKAGE_PRIOR_COUNT)
        effect = (
            percentile_approx(col("observed") - col("log_price"), 0.5, 1000) * shrinkage
        )
        for keys in _EFFECT_KEYS:
            effects_df = (
                model.with_log_price(offers).groupBy(*keys).agg(effect.alias("effect"))
            )
            model = cls(model.level, (*model.effects, Lookup.stored(effects_df, keys)))
        return model

    def with_log_price(self, df: DataFrame) -> DataFrame:
        """Add the estimated ``log_price``. Feature values unseen in training contribute zero."""
        estimates = df.withColumn("log_price", lit(self.level).cast("double"))
        for effect_lookup in self.effects:
            estimates = (
                effect_lookup.join(estimates, "left", base=df)
                .withColumn("log_price", col("log_price") + zeroifnull("effect"))
                .drop("effect")
            )
        return estimates


def estimate_prices(mart: DataFrame) -> Predictions:
    """Compute ``estimated_price`` for every mart booking with a non-null id.

    The test score is the mean absolute log error.
    """
    bookings = materialize(
        with_text_features(mart).select(
            "booking_id",
            role(col("price") > 0, UNPRICED).alias("role"),
            "price",
            *_FEATURES
        )
    )
    model = PriceModel.fit(bookings.where(col("role") == TRAIN))
    estimates = model.with_log_price(bookings).select(
        "booking_id", "role", "price", exp("log_price").alias("estimated_price")
    )
    abs_log_error = F.abs(F.log("estimated_price") - F.log("price"))
    predictions = Predictions.scored(estimates, abs_log_error)
    log.info("Mean absolute log error on held-out prices: %s", predictions.test_score)
    return predictions
