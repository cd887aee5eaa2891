import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from bookhouse.ingest.routing import union_raw_tables
from bookhouse.ingest.typed_batches import append_batch
from bookhouse.storage.frames import create_small_dataframe
from tests.support import (
    at,
)


def stored(warehouse, *columns):
    return (
        union_raw_tables(warehouse.read_raw_tables()).select(*columns or "*").collect()
    )


def test_append_batch_matches_columns_by_name_and_converts_nan_to_null(
    spark, warehouse
):
    schema = (
        "source_file string, price double, rating float, category string, name string, "
        "location string, type string, booking_id int"
    )
    batch_df = create_small_dataframe(
        spark, [("f", float("nan"), 4.1, "c", "NaN", "l", "t", 7)], schema
    )
    assert append_batch(warehouse.bookings, batch_df) == 1
    (row,) = warehouse.bookings.read().collect()
    assert row[:7] == ("7", "t", "l", "NaN", "c", "4.1", None) and row.loaded_at

    files_before = warehouse.bookings.read().inputFiles()
    assert append_batch(warehouse.bookings, batch_df.where("booking_id < 0")) == 0
    assert warehouse.bookings.read().inputFiles() == files_before
