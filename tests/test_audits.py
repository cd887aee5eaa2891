from bookhouse.audits.reconciliation import compare_with_rebuild
from bookhouse.audits.senders import compute_feed_freshness, count_cross_feed_overwrites
from bookhouse.ingest.routing import union_raw_tables
from bookhouse.maintenance.preview import preview_load
from bookhouse.schemas import DUPLICATE, VALID
from tests.support import (
    assert_same_rows,
    at,
    make_raw_df,
    raw_row,
    make_typed_df,
    typed_row,
)


def test_ingestion_lag_is_measured_from_filename_timestamp_to_first_load(spark):
    loads = [
        ("north_20250401T0000_1.json", at(1, 1)),
        ("north_20250401T0000_1.json", at(2)),
        ("north_20250401T0030_2.json", at(1, 2, 30)),
        ("north_20250231T0000_3.json", at(1)),
        ("south_1.json", at(1, 22, 59)),
        ("west_20250401T0000_1.json", None),
    ]
    rows = [
        raw_row(1, source_file=f"file:///drop/{name}", loaded_at=loaded_at)
        for name, loaded_at in loads
    ]
    assert_same_rows(
        compute_feed_freshness(make_raw_df(spark, *rows)),
        [
            ("north", 3, 2, 1, 90.0, 120.0, at(2), 0),
            ("south", 1, 0, 0, None, None, at(1, 22, 59), 3),
            ("west", 1, 0, 0, None, None, None, None),
        ],
    )


def test_cross_feed_overwrites_count_only_latest_row_from_other_feed(spark):
    latest_rows = [
        raw_row(id_, name=None, loaded_at=at(3), source_file="a_1")
        for id_ in (1, 2, "x")
    ]
    superseded_rows = [raw_row(id_, source_file="b_1") for id_ in (1, "02", "x")]
    matching_row = raw_row(1, name=None, loaded_at=at(2), source_file="b_2")
    raw_df = make_raw_df(
        spark,
        *latest_rows,
        *superseded_rows,
        matching_row,
        raw_row(1, source_file="a_2"),
    )
    assert_same_rows(count_cross_feed_overwrites(raw_df), [("a", "b", 2, 1)])


def test_reconciliation_detects_each_staging_mismatch_type(spark):
    raw_df = make_raw_df(
        spark, *map(raw_row, [0, 1, 4, 5, 6]), raw_row(3, loaded_at=None, price="7")
    )
    modified_rows = [
        typed_row(4, loaded_at=at(2)),
        typed_row(5, type="Hotel", name=None),
    ]
    staging_df = make_typed_df(spark, *map(typed_row, [0, 2, 3, 6, 6]), *modified_rows)
    assert_same_rows(
        compare_with_rebuild(staging_df, raw_df),
        [
            (1, "missing", 0, None),
            (2, "orphaned", 1, None),
            (3, "stale", 1, "price"),
            (4, "ahead", 1, ""),
            (5, "edited", 1, "type,name"),
            (6, "repeated", 2, ""),
        ],
    )


def test_load_preview_counts_changes_visible_in_mart(spark):
    existing_rows = [
        typed_row(1),
        typed_row(2),
        typed_row(3, rating=8.0),
        typed_row(4, loaded_at=None),
    ]
    pending_rows = [
        raw_row(1, price="7"),
        raw_row(2, type=None),
        raw_row(3, rating="9"),
        raw_row(4),
    ]
    routed_df = union_raw_tables(
        {
            VALID: make_raw_df(
                spark, *pending_rows, raw_row(5, type="cruise", source_file="new")
            ),
            DUPLICATE: make_raw_df(spark, raw_row(6)),
        }
    )
    assert_same_rows(
        preview_load(routed_df, make_typed_df(spark, *existing_rows)),
        [("file:///drop/north_1.json", 3, 0, 1, 1, 0), ("new", 1, 1, 0, 0, 1)],
    )
