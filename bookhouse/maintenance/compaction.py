"""Compact the raw history without changing the staging output."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, when

from bookhouse.operators.skew import aggregate_in_bounded_tasks
from bookhouse.schemas import BOOKING_COLUMNS, RECORD_COLUMNS


def deduplicate_replays(raw: DataFrame) -> DataFrame:
    """Collapse records duplicated by file reloads into one row each, counted in ``n_copies``.

    Keeps the ``loaded_at`` that takes precedence in staging: null if it is null in any duplicate,
    otherwise the latest.
    """
    loaded_at = when(count("loaded_at") == count("*"), F.max("loaded_at"))
    dedup_keys = ["source_file", *RECORD_COLUMNS]

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*dedup_keys)
            .agg(loaded_at.alias("loaded_at"), count("*").alias("n_copies"))
            .select(*BOOKING_COLUMNS, "n_copies")
        )

    return aggregate_in_bounded_tasks(
        raw.select(*BOOKING_COLUMNS), dedup_keys, aggregate_duplicates
    )
