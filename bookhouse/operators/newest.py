"""The canonical sort order for deduplicating bookings to their latest version.

Rows are ranked by ``loaded_at`` descending, with a null load time treated as the latest. Ties are
broken by source file, then by the value columns, ascending with nulls last. The ordering covers
every column, so the result is deterministic regardless of partitioning or batching.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc_nulls_first,
    expr,
    row_number,
)

from bookhouse.schemas import BOOKING_COLUMNS, VALUE_COLUMNS

_TIE_BREAKERS = ("source_file", *VALUE_COLUMNS)

LATEST_FIRST_SQL = ", ".join(
    [
        "loaded_at DESC NULLS FIRST",
        *[f"{column} NULLS LAST" for column in _TIE_BREAKERS],
    ]
)


def tie_break_order() -> list[Column]:
    """Return the sort order for cleaned rows with the same load time, preferred row first."""
    return [asc_nulls_last(column) for column in _TIE_BREAKERS]


def get_latest_per_booking(
    cleaned_df: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per booking id, or per combination of id and ``within`` columns.

    Null ids form a single group. Spark applies a window group limit before the shuffle, so each
    input partition emits one row per key, no matter how many times a booking was loaded.
    """
    window = Window.partitionBy("booking_id", *within).orderBy(
        desc_nulls_first("loaded_at"), *tie_break_order()
    )
    ranked_df = cleaned_df.withColumn("_place", row_number().over(window))
    return ranked_df.where("_place = 1").drop("_place")


def ranked_row() -> Column:
    """Pack a cleaned row, excluding its id, into a struct whose ``min`` is the latest version."""
    age = "TIMESTAMP_NTZ '1970-01-01 00:00:00' - loaded_at AS age"
    tie_breaks = ", ".join(
        f"{column} IS NULL AS no_{column}, {column}" for column in _TIE_BREAKERS
    )
    return expr(f"struct({age}, {tie_breaks}, loaded_at)")


def unpack_ranked_row(struct_col: str) -> list[Column]:
    """Return the nine booking columns from ``booking_id`` and a :func:`ranked_row` struct."""
    return [
        col("booking_id"),
        *[col(f"{struct_col}.{name}") for name in BOOKING_COLUMNS[1:]],
    ]
