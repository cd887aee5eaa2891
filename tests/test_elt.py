from datetime import datetime

import pytest
from pyspark.sql.functions import col

from bookhouse import GateFailed, RunStopped, run_elt
from bookhouse.plans.mart import apply_mart_rules
from bookhouse.plans.publishing import (
    QUARANTINED_ROWS_TABLE,
    publish_mart,
    refresh_mart,
    refresh_mart_with_quarantine,
)
from bookhouse.storage.warehouse import QUARANTINE
from tests.support import (
    assert_same_rows,
    at,
    booking,
    write_json_delivery,
    write_parquet_delivery,
    make_raw_df,
    raw_row,
    make_typed_df,
    typed_row,
)


def test_elt_builds_sql_queryable_mart_end_to_end(spark, drop, tmp_path):
    def run_and_get_row_counts():
        return [
            step.n for step in run_elt(spark, str(drop), str(tmp_path / "warehouse"))
        ]

    write_json_delivery(
        drop / "a.json", booking(1, rating=9), booking(1, rating=9), booking(2, None)
    )
    assert run_and_get_row_counts() == [None, 3, 2, 0, 0, 1]
    mart_query = "SELECT booking_id, rating, price FROM marts.marts_bookings"
    assert_same_rows(spark.sql(mart_query), [(1, None, 100)])

    write_parquet_delivery(drop / "b.parquet", 1, 3)
    assert run_and_get_row_counts() == [None, 2, 3, 0, 0, 2]
    assert run_and_get_row_counts() == [None, 0, 3, 0, 0, 2]
    assert_same_rows(spark.sql(mart_query), [(1, 4.0, 200), (3, 4.0, 200)])
    assert spark.table("staging.stg_bookings_duplicates").count() == 1


@pytest.mark.parametrize(
    "bad, check, statuses",
    [
        (booking("BK-2"), "not_null_booking_id", ["failed", "skipped", "skipped"]),
        (booking(2, "cruise"), "valid_type_values", ["ok", "failed", "skipped"]),
    ],
)
def test_failed_gate_leaves_mart_unchanged(
    spark, drop, folder, warehouse, bad, check, statuses
):
    warehouse.mart.replace(make_typed_df(spark, typed_row(9)))
    write_json_delivery(drop / "a.json", booking(1), bad)
    with pytest.raises(RunStopped, match=check) as exc_info:
        run_elt(spark, folder, warehouse)
    assert [step.status for step in exc_info.value.steps] == ["ok"] * 3 + statuses
    assert warehouse.staging.read().count() == 2
    assert_same_rows(warehouse.mart.read(), [typed_row(9)])


def test_new_load_supersedes_rows_with_future_timestamps(
    spark, drop, folder, warehouse
):
    warehouse.bookings.append(
        make_raw_df(spark, raw_row(1, loaded_at=datetime(2199, 1, 1)))
    )
    write_parquet_delivery(drop / "z.parquet", 1)
    run_elt(spark, folder, warehouse)
    assert_same_rows(warehouse.mart.read().select("type"), [("flight",)])


def test_refresh_replaces_staging_but_not_mart_when_gate_fails(spark, warehouse):
    refresh_mart(warehouse, make_raw_df(spark, raw_row(1)))
    with pytest.raises(GateFailed, match="staging_has_data"):
        refresh_mart(warehouse, make_raw_df(spark))
    assert warehouse.staging.read().isEmpty()
    assert_same_rows(warehouse.mart.read(), [typed_row(1)])


def test_staging_changes_are_applied_to_mart_incrementally(spark, warehouse):
    staging, mart = warehouse.staging, warehouse.mart
    warehouse.expect_patches()

    def publish_and_get_version_types():
        publish_mart(warehouse)
        assert_same_rows(spark.table(mart.sql_name), apply_mart_rules(staging.read()))
        return [version.partition("-")[2] for version in mart.versions()]

    staging.replace(make_typed_df(spark, *map(typed_row, range(20_000))))
    assert publish_and_get_version_types() == ["full"]

    # Accumulate two change sets, as happens while a failed gate blocks publishing.
    staging.apply_changes(
        make_typed_df(spark, typed_row(1, type="unknown"), typed_row(2, price=1))
    )
    second_changes_df = make_typed_df(
        spark, typed_row(2, rating=9.0), typed_row(3), typed_row(-1)
    )
    staging.apply_changes(second_changes_df, delete=col("booking_id") == 3)
    assert (
        publish_and_get_version_types()
        == publish_and_get_version_types()
        == ["full", "changes"]
    )

    mart.apply_changes(make_typed_df(spark, typed_row(4, name="edited by hand")))
    assert publish_and_get_version_types() == ["full"]


def test_mart_falls_back_to_older_valid_row_when_latest_is_quarantined(
    spark, warehouse
):
    invalid_type_row = raw_row(1, type="Cruise", loaded_at=at(2))
    invalid_id_row = raw_row("x", type="ferry")
    refresh_mart_with_quarantine(
        warehouse, make_raw_df(spark, raw_row(1), invalid_type_row, invalid_id_row)
    )
    assert_same_rows(warehouse.mart.read(), [typed_row(1)])
    assert_same_rows(
        warehouse.table(QUARANTINE, QUARANTINED_ROWS_TABLE).read(),
        [(*invalid_type_row, "unlisted_type"), (*invalid_id_row, "unreadable_id")],
    )
