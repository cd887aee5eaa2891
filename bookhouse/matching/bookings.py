"""Content-based matching of bookings with missing or differing ids."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct, when

from bookhouse.operators.ordered_groups import OrderedGroups
from bookhouse.operators.skew import salted_join
from bookhouse.plans.staging import clean
from bookhouse.storage.scratch import materialize


def propose_ids(quarantined: DataFrame, staging: DataFrame) -> DataFrame:
    """Propose ids for quarantined rows that lack one by matching staged bookings on content.

    An id is proposed only if exactly one booking matches. Candidates are aggregated before the
    join to avoid fan-out on popular venues.
    """
    join_keys = ["type", "location", "name", "price"]
    n_candidates = count("*")
    candidates = (
        staging.dropna(subset=["booking_id", "name"])
        .groupBy(*join_keys)
        .agg(
            n_candidates.alias("n_candidates"),
            when(n_candidates == 1, F.min("booking_id")).alias("proposed_id"),
        )
    )
    rows_without_id = clean(
        quarantined.where(col("booking_id").isNull()), "audit_table"
    )
    rows_without_id = rows_without_id.select("audit_table", "source_file", *join_keys)
    return salted_join(rows_without_id, candidates, join_keys, "left").fillna(
        {"n_candidates": 0}
    )


def find_double_bookings(
    mart: DataFrame, max_gap: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find bookings that duplicate the content of another loaded at most ``max_gap`` earlier.

    Each is paired only with its immediate predecessor, so a run of ``n`` gives ``n - 1`` rows.
    """
    match_keys = ["type", "location", "name", "category", "price"]
    candidates = materialize(
        mart.dropna(subset=["booking_id", "name", "loaded_at"])
        .where("price > 0")
        .drop("rating")
    )
    return (
        OrderedGroups.of(candidates, match_keys, ["loaded_at", "booking_id"])
        .with_previous("previous", struct("booking_id", "loaded_at", "source_file"))
        .rows()
        .where(col("loaded_at") - col("previous.loaded_at") <= lit(max_gap))
        .select(
            "booking_id",
            col("previous.booking_id").alias("previous_id"),
            "name",
            "location",
            "price",
            (col("source_file") == col("previous.source_file")).alias("same_file"),
        )
    )
