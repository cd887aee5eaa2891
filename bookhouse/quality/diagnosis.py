"""Trace quality gate failures to the feeds, source files and values that caused them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit, some, when

from bookhouse.functions.faults import rating_in_range, type_not_in
from bookhouse.functions.lineage import feed
from bookhouse.operators.lookup import Lookup
from bookhouse.operators.newest import get_latest_per_booking
from bookhouse.plans.staging import clean
from bookhouse.quality.gates import ASSERTIONS, MODEL_TESTS
from bookhouse.schemas import ACCEPTED_TYPES

UNREADABLE_ID = "unreadable_id"
UNLISTED_TYPE = "unlisted_type"


def gate_blocker_conditions() -> dict[str, Column]:
    """Return the two conditions on a cleaned row that can fail a gate. Staging prevents others."""
    return {
        UNREADABLE_ID: col("booking_id").isNull(),
        UNLISTED_TYPE: type_not_in(col("type"), ACCEPTED_TYPES),
    }


def blocks_gates() -> Column:
    """Return whether a cleaned row matches either of the :func:`gate_blocker_conditions`."""
    blockers = gate_blocker_conditions()
    return blockers[UNREADABLE_ID] | blockers[UNLISTED_TYPE]


def evaluate_gates_per_feed(raw: DataFrame) -> DataFrame:
    """Stage each feed independently and report which gate it would fail, if any."""
    blockers = gate_blocker_conditions()
    outcome = (
        when(some(blockers[UNREADABLE_ID]), f"failed_{MODEL_TESTS.name}")
        .when(some(blockers[UNLISTED_TYPE]), f"failed_{ASSERTIONS.name}")
        .otherwise("passed")
    )
    staged_df = get_latest_per_booking(
        clean(raw, feed().alias("feed")), within=["feed"]
    )
    return staged_df.groupBy("feed").agg(
        count("*").alias("n_staged"),
        count_distinct(when(blockers[UNLISTED_TYPE], col("type"))).alias(
            "n_unlisted_types"
        ),
        count_if(~rating_in_range(col("rating"))).alias("n_rating_warnings"),
        outcome.alias("outcome"),
    )


def find_failure_sources(raw: DataFrame) -> DataFrame:
    """Count the rows that fail the gates by source file and cause, with an example value.

    Every row with an unparseable id is counted, because removing the staged one would only promote
    the next. A row with an unaccepted type is counted only if it survives deduplication.
    """

    def select_failures(df: DataFrame, cause: str, column: str) -> DataFrame:
        failed_df = df.where(gate_blocker_conditions()[cause])
        return failed_df.select(
            "source_file", lit(cause).alias("cause"), col(column).alias("value")
        )

    cleaned_df = clean(raw, col("booking_id").alias("raw_id"))
    # Only bookings with an unaccepted type in at least one row need to be staged.
    candidates_df = (
        cleaned_df.where(gate_blocker_conditions()[UNLISTED_TYPE])
        .select("booking_id")
        .distinct()
    )
    staged_df = get_latest_per_booking(
        Lookup.stored(candidates_df, ["booking_id"]).keep(cleaned_df)
    )
    return (
        select_failures(cleaned_df, UNREADABLE_ID, "raw_id")
        .unionByName(select_failures(staged_df, UNLISTED_TYPE, "type"))
        .groupBy("source_file", "cause")
        .agg(count("*").alias("n_rows"), F.min("value").alias("example"))
    )
