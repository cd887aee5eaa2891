"""Check reports against hand-computed results on a small synthetic warehouse."""

import json
from datetime import date

import pytest

from bookhouse.jobs import JOBS
from tests import snapshots
from tests.support import assert_same_rows, at, booking, raw_row

N1, N2, S1, W1 = (f"file:///drop/{name}.json" for name in ("n_1", "n_2", "s_1", "w_1"))
FIRST_NORTH_LOAD = {"source_file": N1, "loaded_at": at(1, 0, 10)}
SECOND_NORTH_LOAD = {"source_file": N2, "loaded_at": at(2, 0, 10)}
SOUTH_LOAD = {"source_file": S1, "loaded_at": at(1, 5)}
WEST_LOAD = {"source_file": W1, "loaded_at": None}
ZOO = {"type": "attraction", "name": "Zoo", "category": None}

# Staging contains ids 1 and 2 (from the second file), 3-7 and the null id. The mart excludes id 2.
TABLES = {
    "raw_bookings": [
        raw_row(1, **FIRST_NORTH_LOAD),
        raw_row(2, type="HOTEL", **FIRST_NORTH_LOAD),
        raw_row(3, price="20", rating="4", **ZOO, **FIRST_NORTH_LOAD),
        raw_row("01", location=None, rating="9", price="-5", **SECOND_NORTH_LOAD),
        raw_row(2, type=None, rating="good", price="free", **SECOND_NORTH_LOAD),
        raw_row(4, price="20", rating="5", **ZOO, **SECOND_NORTH_LOAD),
        raw_row(
            5, price="200", rating=None, **ZOO | {"name": "Arch"}, **SECOND_NORTH_LOAD
        ),
        raw_row(6, type="cruise", price=None, **SOUTH_LOAD),
        raw_row(6, type="cruise", price=None, **SOUTH_LOAD),
        raw_row(7, name=" ", price="5", **WEST_LOAD),
        raw_row("x", **WEST_LOAD),
    ],
    "raw_bookings_duplicates": [
        raw_row(1, **FIRST_NORTH_LOAD),
        raw_row(1, name=None, price="90", **FIRST_NORTH_LOAD),
        raw_row(None, price="20", **ZOO, **FIRST_NORTH_LOAD),
        raw_row(9, **SOUTH_LOAD),
    ],
    "raw_bookings_invalid": [
        raw_row(None, price="199.5", **ZOO | {"name": "Arch"}, **FIRST_NORTH_LOAD),
        raw_row(None, **SECOND_NORTH_LOAD),
    ],
    "processed_files": [
        (f"/drop/{name}.json",) for name in ("n_1", "n_2", "n_2", "s_1", "e_1")
    ],
    "drop_files": [
        (
            "/drop/s_1.json",
            at(3),
            1,
            json.dumps({"bookings": list(map(booking, [9, 9, 8]))}),
        ),
        ("/drop/e_1.json", at(3), 1, json.dumps({"bookings": []})),
    ],
}

DAY_1, DAY_2 = date(2025, 4, 1), date(2025, 4, 2)
RULE_COUNTS = dict.fromkeys(
    "id_unreadable id_respelled type_filled type_lowered location_filled rating_unreadable "
    "rating_out_of_range price_unreadable price_negative".split(),
    1,
) | {"price_filled": 2}
VALUE_COUNTS = {
    "booking_id": {
        "1": 1,
        "01": 1,
        "2": 2,
        "3": 1,
        "4": 1,
        "5": 1,
        "6": 2,
        "7": 1,
        "x": 1,
    },
    "location": {"Northport": 10},
    "name": {"Blue Inn": 7, "Zoo": 2, "Arch": 1, " ": 1},
    "source_file": {N1: 3, N2: 4, S1: 2, W1: 2},
}

EXPECTED = {
    "gate_by_feed": [
        ("n", 5, 0, 3, "passed"),
        ("s", 1, 1, 0, "failed_assertions"),
        ("w", 2, 0, 0, "failed_model_tests"),
    ],
    "cleaning_impact": [(rule, n, n / 11) for rule, n in RULE_COUNTS.items()],
    "raw_column_profile": [
        ("booking_id", 0, 0, 9, 2, "2", 2),
        ("type", 1, 0, 4, 10, "hotel", 4),
        ("location", 1, 0, 1, 9, "Northport", 10),
        ("name", 0, 1, 4, 8, "Blue Inn", 7),
        ("category", 3, 0, 1, 6, "budget", 8),
        ("rating", 1, 0, 5, 4, "4.5", 6),
        ("price", 2, 0, 6, 4, "100", 3),
    ],
    "approx_frequent_values": [
        (column, *item)
        for column, counts in VALUE_COUNTS.items()
        for item in counts.items()
    ],
    "feed_quality_trend": [
        ("n", DAY_1, 3, 0, 0.0, None),
        ("n", DAY_2, 4, 3, 0.75, 0.0),
        ("s", DAY_1, 2, 2, 1.0, None),
    ],
    "mart_daily_backfill": [
        (DAY_1, "hotel", 2, 200),
        (DAY_1, "attraction", 1, 20),
        (DAY_1, "cruise", 1, 0),
        (DAY_2, "hotel", 1, 0),
        (DAY_2, "attraction", 3, 240),
        (DAY_2, "cruise", 1, 0),
    ],
    "booking_best_known_values": [
        (1, "hotel", "Northport", "Blue Inn", "budget", 4.5, 100, 2, 3),
        (2, "hotel", "Northport", "Blue Inn", "budget", 4.5, 100, 2, 3),
        (3, "attraction", "Northport", "Zoo", None, 4.0, 20, 1, 0),
        (4, "attraction", "Northport", "Zoo", None, 5.0, 20, 1, 0),
        (5, "attraction", "Northport", "Arch", None, None, 200, 1, 0),
        (6, "cruise", "Northport", "Blue Inn", "budget", 4.5, None, 2, 0),
        (7, "hotel", "Northport", " ", "budget", 4.5, 5, 1, 0),
    ],
    "layer_reconciliation": [
        (N1, 3, 3, 1, 2, 0, 1),
        (N2, 4, 0, 1, 0, 1, 3),
        (S1, 2, 1, 0, 1, 0, 1),
        (W1, 2, 0, 0, 0, 0, 2),
    ],
    "ledger_reconciliation": [
        ("/drop/n_1.json", 1, 7, 0, "ok"),
        ("/drop/n_2.json", 2, 5, 0, "marked_twice"),
        ("/drop/s_1.json", 1, 3, 1, "reloaded"),
        ("/drop/w_1.json", 0, 2, 0, "unmarked"),
        ("/drop/e_1.json", 1, 0, 0, "no_rows"),
    ],
    "changed_after_load": [
        ("/drop/s_1.json", 1, 1, 1, True),
        ("/drop/e_1.json", 0, 0, 0, False),
    ],
    "duplicate_conflicts": [(N1, "1", 2, 1, 1, "name,price"), (S1, "9", 1, 0, 1, "")],
    "null_id_audit": [
        ("n", 12, 2, 1, 2, 0.25),
        ("s", 3, 0, 0, 0, 0.0),
        ("w", 2, 0, 0, 0, 0.0),
    ],
    "id_spelling_collisions": [(1, 2, 2, "01", "1", 0)],
    "load_gaps": [("n", at(1, 0, 30), at(2), 47)],
    "mart_rollup": [
        ("location", "hotel", "unknown", 1, 0, 0, None),
        ("location", "hotel", "Northport", 2, 105, 2, 4.5),
        ("location", "attraction", "Northport", 3, 240, 2, 4.5),
        ("location", "cruise", "Northport", 1, 0, 1, 4.5),
        ("type", "hotel", None, 3, 105, 2, 4.5),
        ("type", "attraction", None, 3, 240, 2, 4.5),
        ("type", "cruise", None, 1, 0, 1, 4.5),
        ("all", None, None, 7, 345, 5, 4.5),
    ],
    "top_attractions": [
        ("Northport", 1, "Zoo", 2, 4.5),
        ("Northport", 2, "Arch", 1, None),
    ],
    "price_outliers": [
        (5, "attraction", None, 200, N2, 20.0, "high"),
        (7, "hotel", "budget", 5, W1, 52.5, "low"),
    ],
    "invalid_row_recovery": [
        ("duplicates", N1, "attraction", "Northport", "Zoo", 20, 2, None),
        ("invalid", N1, "attraction", "Northport", "Arch", 200, 1, 5),
        ("invalid", N2, "hotel", "Northport", "Blue Inn", 100, 0, None),
    ],
    "suspected_double_bookings": [(4, 3, "Zoo", "Northport", 20, False)],
}


@pytest.fixture(scope="module")
def tiny_snapshot(spark, tmp_path_factory) -> str:
    return snapshots.write(tmp_path_factory.mktemp("tiny"), TABLES)


@pytest.mark.parametrize("job", EXPECTED)
def test_report_matches_hand_computed_result(spark, tiny_snapshot, job):
    assert_same_rows(JOBS[job](spark, tiny_snapshot), EXPECTED[job])
