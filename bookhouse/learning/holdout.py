"""Feature preparation and splitting of bookings into training, test and inference sets."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, lower, trim, when

from bookhouse.functions.names import strip_description
from bookhouse.storage.scratch import materialize_with_metrics

TRAIN, TEST = "train", "test"

# Bookings whose id is divisible by this are held out, which makes the split deterministic.
HOLD_OUT_EVERY = 5


@dataclass(frozen=True)
class Predictions:
    """Predictions for all bookings, with the test score (None if the test set is empty)."""

    rows: DataFrame
    test_score: float | None

    @classmethod
    def scored(cls, df: DataFrame, row_score: Column) -> "Predictions":
        """Materialize ``df`` and average ``row_score`` over the test set in the same pass."""
        test_row_score = when(col("role") == TEST, row_score)
        df, metrics = materialize_with_metrics(df, score=avg(test_row_score))
        return cls(df, metrics["score"])


def role(is_labelled: Column, unlabelled_role: str) -> Column:
    is_holdout = col("booking_id") % HOLD_OUT_EVERY == 0
    return (
        when(is_labelled & is_holdout, TEST)
        .when(is_labelled, TRAIN)
        .otherwise(unlabelled_role)
    )


def with_text_features(bookings: DataFrame) -> DataFrame:
    """Drop bookings with a null id, then trim and lowercase the text features.

    ``name`` keeps the full text. ``title`` strips any appended description, so more rows share it.
    """
    text_features = {
        "name": trim("name"),
        "title": strip_description(col("name")),
        "location": trim("location"),
        "category": trim("category"),
    }
    return bookings.dropna(subset="booking_id").withColumns(
        {column: lower(text) for column, text in text_features.items()}
    )
