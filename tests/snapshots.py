"""A small synthetic test snapshot dominated by ties, nulls and invalid values."""

import json
import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from bookhouse.sources.snapshot import SNAPSHOT_TABLES
from tests.support import arrow_schema

NAN, INFINITY = float("nan"), float("inf")

IDS = [
    "7",
    "7",
    "7",
    "007",
    "7.0",
    " 7 ",
    "+8",
    "8",
    "-3",
    "0",
    "",
    "BK-7",
    "null",
    "1e40",
    "７",
]
TYPES = ["hotel", "hotel", "HOTEL", "attraction", "attraction", "flight"]
TYPES += ["Unknown", "HÔTEL", "", None]
LOCATIONS = [
    "Northport",
    "Northport",
    "northport ",
    "Nortport",
    "Ås",
    "unknown",
    "",
    " ",
    None,
]
NAMES = [
    "Blue Inn",
    "Blue Inn",
    "BLUE INN",
    'The "Jet"\n🌴',
    "ｚ",
    "",
    "x" * 3000,
    None,
]
CATEGORIES = ["budget", "budget", "Budget", "", None]
RATINGS = [
    "4.5",
    "4.5",
    "0",
    "5",
    "5.1",
    "-0.1",
    "NaN",
    "-inf",
    "4.5f",
    "45e-1",
    "",
    None,
]
PRICES = [
    "100",
    "100",
    "100.0",
    "99.5",
    "1",
    "10000",
    "0",
    "-0.4",
    "-0.5",
    "-20",
    "free",
    None,
]
NUMBERS = [4.5, 200.0, 0.0, -1.5, 5e-4, 1.25e7, NAN, INFINITY, None]
TIMES = [
    datetime(1969, 12, 31, 23, 59, 59),
    datetime(2025, 3, 8, 2, 30),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 3, 0),
    datetime(2025, 4, 6, 23, 59, 59, 999999),
    datetime(2025, 4, 7),
    datetime(2025, 4, 7),
    datetime(2025, 4, 8),
    datetime(2025, 4, 14),
    datetime(2025, 4, 15),
    datetime(2099, 1, 1),
    None,
]
JSON_PATHS = [
    "/drop/north_1.json",
    "/drop/north_2.json",
    "/drop/south 3+%41.json",
    "/drop/_under.json",
    "/drop/.hidden.json",
    "/drop/sub/north_1.json",
    "/dropped/north_4.json",
    "/drop/north_5.JSON",
]
PARQUET_PATHS = [
    "/drop/east_1.parquet",
    "/drop/east_2.parquet",
    "/drop/a:[b].parquet",
    "/x.parquet",
]
SOURCES = [f"file://{path}" for path in JSON_PATHS[:3] + PARQUET_PATHS[:2]] + [
    "",
    "/drop/plain",
]
UNUSABLE_TEXTS = [
    None,
    "",
    "[]",
    '{"bookings":null}',
    '{"bookings":[]}',
    '{"bookings":[{"boo',
]


def build_edge_case_tables() -> dict[str, list[tuple]]:
    choice = random.Random(1).choice

    def random_id() -> str:
        return choice([choice(IDS), str(choice(range(10, 300)))])

    def random_text_fields() -> list:
        return [choice(values) for values in (TYPES, LOCATIONS, NAMES, CATEGORIES)]

    def make_raw_row(booking_id: str | None) -> tuple:
        values = choice(
            [[*random_text_fields(), choice(RATINGS), choice(PRICES)]] * 3
            + [["hotel", *"abc", "4", "9"]]
        )
        return booking_id, *values, choice(TIMES), choice(SOURCES)

    def make_json_booking() -> object:
        booking_type, location, name, category = random_text_fields()
        rating = choice([4.5, 7, *RATINGS])
        price = choice([200, -1.5, False, {"a": 1}, *PRICES])
        metadata = {
            "name": name,
            "category": category,
            "rating": rating,
            "price": price,
        }
        record = {
            choice(["booking_id"] * 9 + ["Booking_ID"]): choice(
                [7, 8, None, random_id()]
            ),
            "type": booking_type,
            "location": location,
            "metadata": choice([metadata] * 20 + [None, "none", {"tags": []}]),
        }
        return choice([record] * 20 + [None, 5])

    def make_parquet_row(index: int) -> tuple:
        booking_id = choice([7, None, -(2**40), index])
        paths = [*PARQUET_PATHS, "/drop/unlisted.parquet", JSON_PATHS[1]]
        return (
            booking_id,
            *random_text_fields(),
            choice(NUMBERS),
            choice(NUMBERS),
            choice(paths),
        )

    def make_duplicate_row() -> tuple:
        return make_raw_row(choice([random_id(), None]))

    def make_staging_row() -> tuple:
        booking_id = choice([7, None, choice(range(200, 400))])
        price = choice([100, 0, -5, None])
        source = choice([*SOURCES, None])
        return (
            booking_id,
            *random_text_fields(),
            choice(NUMBERS),
            price,
            choice(TIMES),
            source,
        )

    file_contents = {
        **{
            path: json.dumps(
                {"bookings": [make_json_booking() for _ in range(30)]},
                separators=(",", ":"),
            )
            for path in JSON_PATHS
        },
        **{f"/drop/west_{i}.json": text for i, text in enumerate(UNUSABLE_TEXTS)},
        **dict.fromkeys([*PARQUET_PATHS, "/drop/no_rows.parquet"]),
    }
    processed_paths = [JSON_PATHS[0], JSON_PATHS[0], PARQUET_PATHS[0]]
    processed_paths += ["/drop/west_1.json", "/old/east_2.parquet"]
    bookings = [make_raw_row(random_id()) for _ in range(900)]
    return {
        "drop_files": [
            (path, choice(TIMES[:-1]), 1, text) for path, text in file_contents.items()
        ],
        "drop_parquet_rows": [make_parquet_row(index) for index in range(200)],
        "processed_files": [(path,) for path in processed_paths],
        "raw_bookings": bookings + bookings[:100] + bookings[:1] * 200,
        "raw_bookings_duplicates": bookings[:30]
        + [make_duplicate_row() for _ in range(200)],
        "raw_bookings_invalid": [
            make_raw_row(choice([None, None, "9"])) for _ in range(40)
        ],
        "staging_snapshot": [make_staging_row() for _ in range(200)],
    }


def write(directory: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a snapshot as Parquet files. Tables missing from ``tables`` are written empty."""
    for name, ddl in SNAPSHOT_TABLES.items():
        schema = arrow_schema(ddl)
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), directory / f"{name}.parquet"
        )
    return str(directory)
