"""Routing of delivered records to the valid, duplicate or invalid raw table.

Within a file, the first record for each exact id string is valid and the rest are duplicates.
Records in a file share a load time, so they are ordered by their values: ascending, nulls last.
Files are routed independently; deduplication across files happens in staging.
"""

from enum import Enum
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    get,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from bookhouse.functions.json_text import let
from bookhouse.operators.first_rows import IS_FIRST, flag_first
from bookhouse.schemas import (
    DUPLICATE,
    INVALID,
    RECEIPT,
    RECORD_COLUMNS,
    VALID,
    VALUE_COLUMNS,
)
from bookhouse.sources.deliveries import IN_LARGE_FILE, FileContents
from bookhouse.sources.json_deliveries import record_fields, with_bookings

# Maps each report count column to the route it counts.
ROUTE_COUNTS = {"n_valid": VALID, "n_duplicates": DUPLICATE, "n_invalid": INVALID}


class NullIds(str, Enum):
    """Routing policy for a file's records with a null id."""

    # Treat null as a single id: the first record is invalid and the rest are duplicates.
    FIRST_INVALID = "first_invalid"
    ALL_INVALID = "all_invalid"


def route_records(
    contents: FileContents,
    null_id_policy: NullIds = NullIds.FIRST_INVALID,
    receipts: bool = False,
) -> DataFrame:
    """Return every record in ``contents`` with its ``route``. Broken files produce no rows.

    With ``receipts``, every valid file produces at least one row, so that empty and broken files
    can be distinguished in a single pass. The added rows have the route ``receipt``.
    """
    is_first = col(IS_FIRST)
    is_null_id = col("booking_id").isNull()
    flagged_df = _flag_json_duplicates(contents.json_documents).unionByName(
        _flag_parquet_duplicates(contents.parquet_records)
    )
    if receipts:
        valid_files_df = contents.sound_parquet_files.select("source_file")
        flagged_df = flagged_df.unionByName(valid_files_df, allowMissingColumns=True)
    else:
        flagged_df = flagged_df.where(is_first.isNotNull())

    is_invalid = (
        is_null_id
        if NullIds(null_id_policy) is NullIds.ALL_INVALID
        else is_null_id & is_first
    )
    route = (
        when(is_first.isNull(), RECEIPT).when(is_invalid, INVALID).when(is_first, VALID)
    )
    return flagged_df.select(
        route.otherwise(DUPLICATE).alias("route"), *RECORD_COLUMNS, "source_file"
    )


def _flag_parquet_duplicates(records_df: DataFrame) -> DataFrame:
    """Flag the first record per file and id. Needs a shuffle, as a Parquet file may span tasks."""
    order_by = ", ".join(f"{column} NULLS LAST" for column in VALUE_COLUMNS)
    flagged_df = flag_first(
        records_df, ["source_file", "booking_id"], order_by, col(IN_LARGE_FILE)
    )
    return flagged_df.drop(IN_LARGE_FILE)


def _flag_json_duplicates(documents_df: DataFrame) -> DataFrame:
    """Flag the first record per file and id. Needs no shuffle, as one task parses each JSON file.

    A valid file with no records produces one row that is null except for ``source_file``.
    """
    return (
        with_bookings(documents_df)
        .where(col("bookings").isNotNull())
        .select("source_file", inline_outer(_flag_duplicates_in_array()))
        .select(*[f"record.{name}" for name in RECORD_COLUMNS], "source_file", IS_FIRST)
    )


@cache
def _flag_duplicates_in_array() -> Column:
    def to_sortable_struct(booking: Column) -> Column:
        fields = []
        for name, value in record_fields(booking).items():
            fields += [value.isNull().alias(f"no_{name}"), value.alias(name)]
        return struct(*fields)

    def flag_records(sorted_records: Column) -> Column:
        def flag_record(record: Column, i: Column) -> Column:
            same_id = get(sorted_records, i - 1)["booking_id"].eqNullSafe(
                record["booking_id"]
            )
            return struct(record.alias("record"), ((i == 0) | ~same_id).alias(IS_FIRST))

        return transform(sorted_records, flag_record)

    return let(sort_array(transform("bookings", to_sortable_struct)), flag_records)


def union_raw_tables(raw_tables: dict[str, DataFrame]) -> DataFrame:
    """Union the raw tables, adding a ``route`` column that identifies each row's table."""
    routed_dfs = [
        df.withColumn("route", lit(route)) for route, df in raw_tables.items()
    ]
    return reduce(DataFrame.unionByName, routed_dfs)


def route_counts() -> list[Column]:
    """Build the aggregate expressions that compute :data:`ROUTE_COUNTS` over routed rows."""
    return [
        count_if(col("route") == route).alias(name)
        for name, route in ROUTE_COUNTS.items()
    ]
