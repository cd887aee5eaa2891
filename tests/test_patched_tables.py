"""Tests for reading and upserting into a table with pending change sets."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, spark_partition_id, udf

from bookhouse.operators.lookup import Lookup
from bookhouse.plans.mart import compute_mart
from bookhouse.plans.staging import stage
from bookhouse.settings import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, session_settings
from bookhouse.storage.versioned import DELETED
from bookhouse.streaming.staging import MartTotals, upsert_batch
from tests.support import (
    Stopped,
    assert_same_rows,
    at,
    get_physical_plan,
    make_raw_df,
    raw_row,
    count_shuffled_rows,
    inject_failure_once,
    make_typed_df,
    typed_row,
)
from tests.test_warehouse import assert_table_rows


@pytest.fixture
def patched(spark, warehouse):
    """Staging with a 1,003-row full version (duplicate and null ids) and two 3-row change sets."""
    staging = warehouse.staging
    staging.expect_patches()
    staging.replace(
        make_typed_df(spark, *map(typed_row, [None, None, 4, *range(1000)]))
    )
    for prices in ({None: 5, 1: 5, 2: -1}, {1: -1, 2: 6, 3: 6}):
        changes_df = make_typed_df(
            spark, *[typed_row(id_, price=price) for id_, price in prices.items()]
        )
        staging.apply_changes(changes_df.coalesce(1), delete=col("price") < 0)
    assert len(staging.versions()) == 3
    return staging


def make_patched_rows(below: int) -> list[tuple]:
    changed_rows = [
        typed_row(None, price=5),
        typed_row(2, price=6),
        typed_row(3, price=6),
    ]
    return [*changed_rows, *map(typed_row, [0, 4, *range(4, below)])]


def test_upsert_lookup_scans_each_version_once(spark, patched, monkeypatch):
    n_scanned = spark.sparkContext.accumulator(0)
    original_keep = Lookup.keep
    count_udf = udf(lambda: n_scanned.add(1) or True, "boolean").asNondeterministic()
    monkeypatch.setattr(
        Lookup, "keep", lambda self, df: original_keep(self, df.where(count_udf()))
    )
    upsert_batch(patched, make_raw_df(spark, raw_row(2, loaded_at=at(2))))
    assert n_scanned.value == 1003 + 3 + 3


def test_read_uses_single_anti_join_for_changed_keys(patched, either_plan):
    assert get_physical_plan(patched.read()).count("LeftAnti") == 1
    assert_table_rows(patched, make_patched_rows(below=1000))


def test_view_references_each_path_once(spark, patched):
    (view_ddl,) = spark.sql(f"SHOW CREATE TABLE {patched.sql_name}").first()
    assert view_ddl.count("parquet.`") == 2


def test_read_part_returns_current_rows(patched, either_plan):
    with patched.read_part(
        lambda df: df.where("booking_id < 6 OR booking_id IS NULL")
    ) as subset_df:
        assert_same_rows(subset_df, make_patched_rows(below=6))


def test_read_part_keeps_hot_key_spread_across_partitions(spark, warehouse):
    table = warehouse.table("marts", "numbers", ["id"])
    table.expect_patches()
    table.replace(
        spark.range(6000, numPartitions=6).selectExpr("if(id < 9, id, NULL) AS id")
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 0, HOT_KEY_ROWS: 100}):
        table.apply_changes(spark.range(1))
        with table.read_part(lambda df: df) as subset_df:
            counts_df = (
                subset_df.select(spark_partition_id().alias("task"))
                .groupBy("task")
                .count()
            )
            partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 6000 and max(partition_sizes) <= 3000


def test_delete_flag_in_full_version_is_ignored(spark, warehouse):
    staging = warehouse.staging
    staging.apply_changes(
        make_typed_df(spark, typed_row(1)).withColumn(DELETED, lit(True))
    )
    staging.apply_changes(make_typed_df(spark, typed_row(2)))
    assert_table_rows(staging, [typed_row(1), typed_row(2)])


def test_totals_handle_nulls_duplicates_late_rows_and_empty_batches(
    spark, warehouse, either_plan
):
    totals = MartTotals(warehouse)
    replayed_batch = [
        raw_row(id_, type="flight", loaded_at=at(3))
        for id_ in (1, 1, "n/a", 1000, 1001)
    ]
    batches = [
        [raw_row(None, name=None), *map(raw_row, range(1000))],
        replayed_batch,
        [],
        replayed_batch,
        [
            raw_row("01", loaded_at=at(2)),
            raw_row(1000, type=None, loaded_at=None),
            raw_row(None),
        ],
    ]
    for batch_id, batch in enumerate(batches):
        totals.add_batch(make_raw_df(spark, *batch), f"batch-{batch_id}")
    raw_df = make_raw_df(spark, *[row for batch in batches for row in batch])
    assert_table_rows(totals.counted, stage(raw_df).collect())
    expected = (
        compute_mart(raw_df)
        .groupBy("type")
        .agg(count("*"), F.sum("price"), avg("rating"))
    )
    assert_same_rows(totals.read(), expected)


@pytest.mark.parametrize("n_updated, most_shuffled", [(10, 0), (700, 1500)])
def test_inserted_keys_are_excluded_from_anti_join(
    spark, warehouse, n_updated, most_shuffled
):
    staging = warehouse.staging
    staging.expect_patches()
    staging.replace(make_typed_df(spark, *map(typed_row, range(20_000))))
    broadcast_conf = {
        MAX_BROADCAST_BYTES: 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, broadcast_conf):
        for ids in (range(-2000, -1000), range(-1000, n_updated)):
            upsert_batch(
                staging,
                make_raw_df(spark, *[raw_row(id_, loaded_at=at(2)) for id_ in ids]),
            )
        assert len(staging.versions()) == 3
        assert count_shuffled_rows(staging.read()) <= most_shuffled
        changed_rows = [
            typed_row(id_, loaded_at=at(2)) for id_ in range(-2000, n_updated)
        ]
        assert_table_rows(
            staging, [*changed_rows, *map(typed_row, range(n_updated, 20_000))]
        )


def test_retried_upsert_reinserts_deleted_booking_once(spark, patched, monkeypatch):
    batch_df = make_raw_df(spark, raw_row(1, price="7"))
    inject_failure_once(monkeypatch, patched, "publish")
    with pytest.raises(Stopped):
        upsert_batch(patched, batch_df)
    upsert_batch(patched, batch_df)
    assert_table_rows(patched, [typed_row(1, price=7), *make_patched_rows(below=1000)])
    changes_df = patched.net_changes(patched.versions()[1:]).where("booking_id = 1")
    assert_same_rows(changes_df, [(*typed_row(1, price=7), False)])


def test_change_sets_without_new_key_flag_still_replace_rows(
    spark, warehouse, either_plan
):
    staging = warehouse.staging
    staging.apply_changes(make_typed_df(spark, *map(typed_row, [None, *range(1000)])))
    unflagged_df = make_typed_df(spark, typed_row(None, price=5)).coalesce(1)
    changes_dir = staging.location / "00000002-changes"
    unflagged_df.selectExpr("*", f"false AS {DELETED}", "2 AS _version").write.parquet(
        changes_dir.uri
    )
    (changes_dir / "_key_bytes").write_number(16)
    (staging.location / "00000002-changes.done").make_empty_file()
    upsert_batch(staging, make_raw_df(spark, raw_row(1000)))
    assert len(staging.versions()) == 3
    assert_table_rows(staging, [typed_row(None, price=5), *map(typed_row, range(1001))])
