import io
from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bookhouse import DropFolder, LiveSnapshot, read_delivery
from bookhouse.analytics.delivered import list_attractions, summarise_booking_types
from bookhouse.ingest.queries import read_json_bookings, read_parquet_bookings
from bookhouse.ingest.routing import route_records
from bookhouse.sources import direct_access
from bookhouse.sources.deliveries import materialize_file_list
from tests.support import (
    assert_same_rows,
    booking,
    write_json_delivery,
    write_parquet_delivery,
)

EDGE_CASE_FILE_NAMES = [
    "plain",
    "with space",
    "a+b%41#",
    "Köln",
    "k=v",
    "_under",
    "10:30",
    "[1]*{a,b}?\\",
]


def open_all_files(folder):
    return folder.open(materialize_file_list(folder.listing()))


def test_any_file_name_is_read_and_kept_as_lineage(spark, tmp_path):
    drop = tmp_path / "odd place%20"
    for name in EDGE_CASE_FILE_NAMES:
        write_json_delivery(drop / f"{name}.json", booking(1))
        write_parquet_delivery(drop / f"{name}.parquet", 2)
    folder = DropFolder(spark, str(drop))
    assert_same_rows(
        open_all_files(folder).records().select("booking_id", "source_file"),
        [("1", f"file://{drop}/{name}.json") for name in EDGE_CASE_FILE_NAMES]
        + [("2", f"file://{drop}/{name}.parquet") for name in EDGE_CASE_FILE_NAMES],
    )


def test_a_folder_of_parts_is_one_parquet_delivery(drop, folder):
    write_parquet_delivery(drop / "a.parquet" / "part-0.parquet", 1)
    write_parquet_delivery(drop / "a.parquet" / "part-1.parquet", 2)
    records = open_all_files(folder).records().select("booking_id", "source_file")
    assert_same_rows(records, [(id_, "file:///drop/a.parquet") for id_ in "12"])


def test_narrow_missing_and_extra_parquet_columns(spark, drop):
    columns = {
        "price": pa.array([200], pa.float32()),
        "booking_id": pa.array([7], pa.int32()),
    }
    pq.write_table(pa.table({**columns, "extra": ["x"]}), drop / "a.parquet")
    records = read_delivery(spark, f"{drop}/a.parquet")
    assert_same_rows(records, [("7", *[None] * 5, "200.0", f"file://{drop}/a.parquet")])


@pytest.mark.parametrize("prefix", ["", "_"])
def test_each_parquet_file_is_read_in_its_own_types(drop, folder, prefix):
    prices = {
        "4.1": pa.array([4.1], pa.float32()),
        "200": pa.array([200], pa.int64()),
        "30": pa.array([30], pa.int16()),
        "9.50": pa.array([Decimal("9.50")]),
        "free": pa.array(["free"]).dictionary_encode(),
        "false": pa.array([False]),
        None: pa.array([None]),
        "3.355445E7": pa.array([33554448.0], pa.float32()),
        "4000000000": pa.array([4_000_000_000], pa.uint32()),
        "18446744073709551615": pa.array([2**64 - 1], pa.uint64()),
        "Ås": pa.array(["Ås".encode()]),
        "2025-05-04": pa.array([date(2025, 5, 4)]),
        "2025-05-04 00:00:10": pa.array(
            [datetime(2025, 5, 4, 0, 0, 10)], pa.timestamp("ms")
        ),
        "1970-01-01 00:00:00.00000012": pa.array([120], pa.timestamp("ns", "+09:00")),
    }
    for number, price in enumerate(prices.values()):
        columns = {"Booking_ID": [number], "price": price, "tags": [["extra"]]}
        pq.write_table(pa.table(columns), drop / f"{prefix}{number}.parquet")
    records = open_all_files(folder).records().selectExpr("int(booking_id)", "price")
    assert_same_rows(records, enumerate(prices))


def test_parquet_without_one_flat_layout_is_broken(drop, folder):
    for name in [
        "sound.parquet",
        "mixed.parquet/a.parquet",
        "unfinished.parquet/_temporary/a",
    ]:
        write_parquet_delivery(drop / name, 1)
    pq.write_table(pa.table({"price": ["free"]}), drop / "mixed.parquet" / "b.parquet")
    pq.write_table(pa.table({"price": [{"amount": 1}]}), drop / "nested.parquet")
    pq.write_table(pa.table({"price": [1], "Price": [2]}), drop / "twice.parquet")
    routed = route_records(open_all_files(folder), receipts=True)
    read = routed.select("source_file").distinct()
    assert_same_rows(read, [("file:///drop/sound.parquet",)])


def test_other_endings_and_missing_files_are_refused(spark, drop):
    with pytest.raises(ValueError, match=r"a\.csv.*\.json or \.parquet"):
        read_delivery(spark, f"{drop}/a.csv")
    with pytest.raises(FileNotFoundError, match=r"a\.parquet"):
        read_delivery(spark, f"{drop}/a.parquet")


def test_summary_takes_the_json_files_as_delivered(drop, folder):
    write_json_delivery(
        drop / "a.json", booking(1, "attraction"), booking(1, "ATTRACTION"), None
    )
    write_json_delivery(drop / ".hidden.json", booking(None, "attraction", name=None))
    write_json_delivery(drop / "sub" / "b.json", booking(2, "attraction"))
    write_parquet_delivery(drop / "c.parquet", 3)
    expected = [("attraction", 2, 2), ("ATTRACTION", 1, 2), (None, 1, 2)]
    assert_same_rows(summarise_booking_types(folder), expected)
    assert_same_rows(
        list_attractions(folder), [("Blue Inn", "Northport"), (None, "Northport")]
    )


def test_the_reading_jobs_take_real_files_and_pass_over_broken_ones(
    spark, drop, folder, warehouse
):
    write_json_delivery(drop / "a.json", booking(1))
    write_parquet_delivery(drop / "b.parquet", 2)
    for name in ("blank.json", "blank.parquet"):
        (drop / name).write_text("")
    live = LiveSnapshot(warehouse, folder)
    assert_same_rows(read_json_bookings(spark, live).select("price"), [("100",)])
    assert_same_rows(read_parquet_bookings(spark, live).select("price"), [("200.0",)])


def test_a_large_folder_is_listed_and_opened_in_bounded_shares(
    spark, drop, monkeypatch
):
    for number in range(3):
        write_json_delivery(drop / f"{number}.json", booking(number))
        write_parquet_delivery(drop / f"{number}.parquet", number)
    folder = DropFolder(spark, str(drop), files_per_load=4)
    handled = []
    for method in (folder.named, folder.open_names):

        def counted(names, *others, method=method):
            handled.append(len(names))
            return method(names, *others)

        monkeypatch.setattr(folder, method.__name__, counted)
    assert_same_rows(open_all_files(folder).records().select("booking_id"), "001122")
    assert max(handled) == 4


@pytest.mark.parametrize("failing", ["open", "read"])
def test_a_fault_of_the_file_system_is_not_taken_for_a_broken_file(drop, failing):
    write_parquet_delivery(drop / "a.parquet", 1)

    class Flaky(io.FileIO):
        @classmethod
        def open_input_file(cls, path):
            return cls(path).read() if failing == "open" else cls(path)

        def read(self, *_):
            raise OSError("connection reset")

    with pytest.raises(direct_access.StorageFault, match="connection reset"):
        with direct_access.parquet_file(Flaky, str(drop / "a.parquet")) as file:
            file.read()
    assert not issubclass(direct_access.StorageFault, direct_access.CORRUPT_FILE_ERRORS)
