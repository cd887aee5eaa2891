import pytest

from bookhouse import Snapshot
from bookhouse.maintenance.change_feed import apply_mart_changes, sync_copy
from bookhouse.maintenance.compaction import deduplicate_replays
from bookhouse.maintenance.history import build_booking_versions
from bookhouse.maintenance.merge import merge_into_staging
from bookhouse.maintenance.rollback import roll_back_loads
from bookhouse.maintenance.units import repair_units
from bookhouse.plans.staging import clean, stage
from bookhouse.schemas import RECORD_COLUMNS
from bookhouse.storage.files import Location
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    make_raw_df,
    raw_row,
    inject_failure_once,
    make_typed_df,
    typed_row,
)


def test_batched_merge_is_idempotent_and_matches_full_rebuild(
    spark, warehouse, odd_snapshot
):
    raw_df = Snapshot.of(spark, odd_snapshot).bookings
    for batch_df in raw_df.randomSplit([1.0, 1.0, 1.0], seed=1):
        merge_into_staging(warehouse.staging, batch_df)
    versions = warehouse.staging.versions()
    assert merge_into_staging(warehouse.staging, raw_df).isEmpty()
    assert warehouse.staging.versions() == versions
    assert_same_rows(warehouse.staging.read(), stage(raw_df))


def test_interrupted_merge_preserves_data_and_can_be_retried(
    spark, warehouse, monkeypatch
):
    existing_rows = [typed_row(1), typed_row(2), typed_row(2)]
    warehouse.staging.replace(make_typed_df(spark, *existing_rows))
    updates_df = make_raw_df(spark, raw_row(1, loaded_at=at(2)))
    inject_failure_once(monkeypatch, Location, "make_empty_file")
    with pytest.raises(Stopped):
        merge_into_staging(warehouse.staging, updates_df)
    assert_same_rows(warehouse.staging.read(), existing_rows)

    merge_into_staging(warehouse.staging, updates_df)
    assert_same_rows(
        warehouse.staging.read(), [typed_row(1, loaded_at=at(2)), typed_row(2)]
    )


def test_change_feed_syncs_replica_with_mart(spark, warehouse):
    old_mart_df = make_typed_df(spark, typed_row(1), typed_row(2), typed_row(None))
    reloaded_row = typed_row(2, loaded_at=at(2))
    new_mart_df = make_typed_df(
        spark, reloaded_row, typed_row(None, name=None), typed_row(3)
    )
    replica = warehouse.table("downstream", "bookings", ["booking_id"])
    replica.replace(old_mart_df.select(*RECORD_COLUMNS))
    changes_df = sync_copy(warehouse, new_mart_df, replica)
    expected = [(1, "delete"), (None, "update"), (3, "insert")]
    assert_same_rows(changes_df.select("booking_id", "change_type"), expected)
    assert_same_rows(replica.read(), new_mart_df.select(*RECORD_COLUMNS))

    apply_mart_changes(replica, changes_df)
    assert sync_copy(warehouse, new_mart_df, replica).isEmpty()


def test_rollback_matches_staging_rebuilt_without_rolled_back_loads(spark, warehouse):
    retained_rows = [
        raw_row(1),
        raw_row(3, loaded_at=at(14)),
        raw_row(4, loaded_at=None),
    ]
    raw_df = make_raw_df(
        spark,
        *retained_rows,
        *[raw_row(id_, loaded_at=at(7)) for id_ in (1, 2, 3, 4, "x")]
    )
    warehouse.staging.replace(stage(raw_df))
    actions_df = roll_back_loads(warehouse.staging, raw_df, at(7), at(14)).select(
        "booking_id", "action"
    )
    assert_same_rows(actions_df, [(1, "restored"), (2, "removed"), (None, "removed")])
    assert_same_rows(
        warehouse.staging.read(), stage(make_raw_df(spark, *retained_rows))
    )


def test_compaction_does_not_change_staging(spark, odd_snapshot):
    raw_df = Snapshot.of(spark, odd_snapshot).bookings
    assert_same_rows(stage(deduplicate_replays(raw_df)), stage(raw_df))


def test_history_creates_versions_only_on_changes_including_reverts(spark):
    prices = enumerate(["5", "5.0", "6", "5"], start=1)
    rows = [
        raw_row(1, name=None, rating="NaN", price=price, loaded_at=at(day))
        for day, price in prices
    ]
    versions_df = build_booking_versions(make_raw_df(spark, *rows))
    assert_same_rows(
        versions_df.select("version", "price", "valid_from", "valid_to"),
        [(1, 5, at(1), at(3)), (2, 6, at(3), at(4)), (3, 5, at(4), None)],
    )


def test_rescales_only_files_with_nearly_all_values_in_wrong_unit(spark, either_plan):
    def make_file_rows(name, n_rows, rating=4.5, price=100):
        return [(name, rating, price)] * n_rows

    unchanged_rows = (
        make_file_rows("usual", 40)
        + make_file_rows("one_suite", 4)
        + make_file_rows("one_suite", 1, 9.0, 9000)
    )
    unchanged_rows += make_file_rows("too_few", 4, 9.0, 9000)
    wrong_unit_rows = make_file_rows("cents", 5, price=9950) + make_file_rows(
        "cents", 1, price=0
    )
    wrong_unit_rows += (
        make_file_rows("ten", 4, 9.0)
        + make_file_rows("ten", 1, 4.0)
        + make_file_rows("ten", 1, None)
    )
    repaired_rows = make_file_rows("cents", 5) + make_file_rows("cents", 1, price=0)
    repaired_rows += (
        make_file_rows("ten", 4)
        + make_file_rows("ten", 1, 2.0)
        + make_file_rows("ten", 1, None)
    )
    rows = [
        typed_row(id_, source_file=name, rating=rating, price=price, category=None)
        for id_, (name, rating, price) in enumerate(unchanged_rows + wrong_unit_rows)
    ]
    staging_df = make_typed_df(spark, *rows)
    actual_df = repair_units(staging_df, staging_df).select(
        "source_file", "rating", "price"
    )
    assert_same_rows(actual_df, unchanged_rows + repaired_rows)


def test_file_in_cents_is_repaired_even_when_most_rows_are_superseded(spark):
    cents_rows = [raw_row(id_, price="9900", source_file="cents") for id_ in range(200)]
    newer_rows = [raw_row(id_, loaded_at=at(2)) for id_ in range(2, 200)]
    raw_df = make_raw_df(spark, *cents_rows, *newer_rows)
    repaired_df = repair_units(stage(raw_df), clean(raw_df)).where("in_cents")
    assert_same_rows(repaired_df.select("booking_id", "price"), [(0, 99), (1, 99)])
