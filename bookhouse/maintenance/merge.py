"""Incremental upserts of raw rows into a stored staging table.

The latest row is chosen with the same ordering as in a full rebuild, so merges are idempotent and
the result does not depend on batch boundaries or batch order.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, least, lit, when

from bookhouse.operators.lookup import Lookup
from bookhouse.operators.newest import unpack_ranked_row, ranked_row
from bookhouse.operators.skew import aggregate_in_bounded_tasks
from bookhouse.plans.staging import clean, stage
from bookhouse.schemas import BOOKING_COLUMNS
from bookhouse.storage.scratch import cached
from bookhouse.storage.versioned import VersionedTable

INSERTED = "inserted"
UPDATED = "updated"
KEPT = "kept"


def get_merge_candidates(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return each id's latest ``stored`` and ``incoming`` :func:`ranked_row`, and ``n_stored``."""
    is_stored = col("is_stored")

    def tag_origin(df: DataFrame, from_stored: bool) -> DataFrame:
        return df.select(*BOOKING_COLUMNS, lit(from_stored).alias("is_stored"))

    def aggregate_latest(df: DataFrame) -> DataFrame:
        return df.groupBy("booking_id").agg(
            F.min(when(is_stored, ranked_row())).alias("stored"),
            F.min(when(~is_stored, ranked_row())).alias("incoming"),
            count_if(is_stored).alias("n_stored"),
        )

    return aggregate_in_bounded_tasks(
        tag_origin(stored, True).union(tag_origin(incoming, False)),
        ["booking_id"],
        aggregate_latest,
    )


def compute_staging_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the changes needed to upsert cleaned ``incoming`` rows into ``stored``.

    Each change has the booking's latest row, an ``action``, and the previous latest row as
    ``stored``. A stored row takes precedence over an identical incoming one, and is reported as
    ``kept`` only if its id had duplicates in ``stored``.
    """
    action = (
        when(col("stored").isNull(), INSERTED)
        .when(col("incoming") < col("stored"), UPDATED)
        .otherwise(KEPT)
    )
    return (
        get_merge_candidates(stored, incoming)
        .withColumns({"action": action, "winner": least("stored", "incoming")})
        .where((col("action") != KEPT) | (col("n_stored") > 1))
        .select(*unpack_ranked_row("winner"), "action", "stored")
    )


def merge_into_staging(staging: VersionedTable, raw: DataFrame) -> DataFrame:
    """Upsert ``raw`` into a staging table, however it was built, and return the applied changes.

    Scans the whole table, so ids with existing duplicates are deduplicated to their latest row.
    """
    return staging.apply_changes(
        compute_staging_changes(staging.read(), clean(raw)).drop("stored")
    )


@contextmanager
def changes_for_batch(staging: VersionedTable, raw: DataFrame) -> Iterator[DataFrame]:
    """Yield :func:`compute_staging_changes` for a small batch, limited to its booking ids."""
    if not staging.exists():
        null_row = when(lit(False), ranked_row())
        yield stage(raw).withColumns({"action": lit(INSERTED), "stored": null_row})
        return
    with cached(stage(raw)) as incoming:
        incoming_ids = Lookup.measured(incoming.select("booking_id"), ["booking_id"])
        with staging.read_part(incoming_ids.keep) as stored:
            yield compute_staging_changes(stored, incoming)
