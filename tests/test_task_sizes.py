"""Full-row aggregations must not buffer an entire input partition or hot key in a single task."""

import re

import pytest
from pyspark.sql.functions import spark_partition_id

from bookhouse.audits.reconciliation import compare_with_rebuild
from bookhouse.maintenance.compaction import deduplicate_replays
from bookhouse.maintenance.history import get_latest_valid_values
from bookhouse.maintenance.merge import compute_staging_changes
from bookhouse.operators.skew import aggregate_in_bounded_tasks
from bookhouse.plans.staging import clean
from bookhouse.settings import HOT_KEY_ROWS, ROWS_PER_TASK, session_settings
from bookhouse.storage.scratch import materialize
from tests.support import (
    assert_same_rows,
    at,
    get_physical_plan,
    make_raw_df,
    raw_row,
    make_typed_df,
    typed_row,
)


@pytest.fixture(scope="module")
def raw(spark):
    """A single file of raw bookings with a replayed record, a hot key and many unparseable ids."""
    rows = [
        raw_row(n % 1500, price=str(n % 7), loaded_at=at(1 + n % 9))
        for n in range(2000)
    ]
    rows += [raw_row(7, loaded_at=at(1 + n % 20) if n else None) for n in range(300)]
    rows += [
        raw_row("n/a" if n % 2 else 8, name=None, rating=str(n % 9)) for n in range(600)
    ]
    return materialize(make_raw_df(spark, *rows).coalesce(1))


@pytest.fixture(scope="module")
def stored(spark):
    ids = [None, None, 7, 8, 8, *range(1000, 2000), *range(1400, 1600)]
    rows = [typed_row(id_, loaded_at=at(1 + n % 11)) for n, id_ in enumerate(ids)]
    return materialize(make_typed_df(spark, *rows).coalesce(1))


def assert_same_in_small_tasks(spark, build_df):
    expected = build_df().collect()
    with session_settings(spark, {ROWS_PER_TASK: 100, HOT_KEY_ROWS: 50}):
        result_df = build_df()
        assert_same_rows(result_df, expected)
        counts_df = (
            result_df.select(spark_partition_id().alias("task")).groupBy("task").count()
        )
        assert max(size for _, size in counts_df.collect()) <= 100
        for stage in get_physical_plan(build_df()).split("Exchange")[1:]:
            map_side_plan, scan, _ = stage.partition("FileScan")
            assert not scan or "Aggregate" not in map_side_plan


def test_replay_deduplication_uses_bounded_tasks(spark, raw):
    assert_same_in_small_tasks(spark, lambda: deduplicate_replays(raw))


def test_staging_changes_use_bounded_tasks(spark, stored, raw):
    assert_same_in_small_tasks(
        spark, lambda: compute_staging_changes(stored, clean(raw))
    )


def test_rebuild_comparison_uses_bounded_tasks(spark, stored, raw):
    assert_same_in_small_tasks(spark, lambda: compare_with_rebuild(stored, raw))


def test_latest_valid_values_use_bounded_tasks(spark, raw):
    assert_same_in_small_tasks(spark, lambda: get_latest_valid_values(raw))


def max_shuffle_partitions(df) -> int:
    return max(
        map(int, re.findall(r"hashpartitioning\([^)]*, (\d+)\)", get_physical_plan(df)))
    )


def test_shuffle_partition_count_is_capped_for_large_input_partitions(
    spark, stored, raw
):
    expected = compare_with_rebuild(stored, raw).collect()
    with session_settings(spark, {ROWS_PER_TASK: 10, HOT_KEY_ROWS: 50}):
        assert max_shuffle_partitions(compare_with_rebuild(stored, raw)) == 200
        assert_same_rows(compare_with_rebuild(stored, raw), expected)


def test_shuffle_partition_count_scales_with_rows_for_small_input_partitions(spark):
    input_df = spark.range(0, 3000, numPartitions=250).selectExpr("id % 1000 AS key")
    with session_settings(spark, {ROWS_PER_TASK: 10}):
        counts_df = aggregate_in_bounded_tasks(
            input_df, ["key"], lambda df: df.groupBy("key").count()
        )
        assert max_shuffle_partitions(counts_df) == 300
