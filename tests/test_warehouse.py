import pytest
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id

from bookhouse import LiveSnapshot, Warehouse
from bookhouse.settings import (
    HOT_KEY_ROWS,
    MAX_BROADCAST_BYTES,
    session_settings,
    clone_session,
)
from bookhouse.storage import scratch, versioned
from bookhouse.storage.append_only import Load
from bookhouse.storage.files import Location
from bookhouse.storage.frames import create_small_dataframe
from tests.support import (
    Stopped,
    assert_same_rows,
    get_physical_plan,
    make_raw_df,
    raw_row,
    count_shuffled_rows,
    inject_failure_once,
    make_typed_df,
    typed_row,
)


def assert_table_rows(table, expected):
    """Assert that both ``table.read()`` and the SQL catalog return exactly ``expected``."""
    assert_same_rows(table.read(), expected)
    assert_same_rows(table.spark.table(table.sql_name), expected)


def test_setup_registers_tables_from_previous_session(spark, warehouse):
    warehouse.bookings.append(make_raw_df(spark, raw_row(1)))
    warehouse.mart.replace(make_typed_df(spark, typed_row(2)))
    reopened = Warehouse(spark, warehouse.location.uri, f"{warehouse.prefix}later_")
    reopened.setup()
    reopened.setup()
    assert_table_rows(reopened.bookings, [raw_row(1)])
    assert_table_rows(reopened.mart, [typed_row(2)])
    assert_table_rows(reopened.ledger, [])
    assert spark.catalog.databaseExists(f"{reopened.prefix}staging")


def test_branch_is_zero_copy_and_leaves_source_warehouse_unchanged(spark, warehouse):
    warehouse.setup()
    warehouse.bookings.append(make_raw_df(spark, raw_row(1)))
    branch = LiveSnapshot(warehouse).branch()
    branch.setup()
    assert branch.bookings.read().inputFiles() == warehouse.bookings.read().inputFiles()
    assert_table_rows(branch.bookings, [raw_row(1)])

    branch.bookings.append(make_raw_df(spark, raw_row(2)))
    assert_table_rows(branch.bookings, [raw_row(1), raw_row(2)])
    assert_table_rows(warehouse.bookings, [raw_row(1)])


def test_two_warehouses_cannot_share_catalog_names(spark, warehouse, tmp_path):
    warehouse.setup()
    with pytest.raises(ValueError, match="prefix"):
        Warehouse(spark, str(tmp_path), warehouse.prefix).setup()


def test_retried_load_publishes_first_completed_attempt_once(
    spark, warehouse, monkeypatch
):
    table = warehouse.bookings
    load = Load(id="batch-1", repeatable=True)
    table.append(make_raw_df(spark, raw_row(1)))
    for failing_method, row in (
        ("make_empty_file", raw_row(2)),
        ("merge_into", raw_row(3)),
    ):
        inject_failure_once(monkeypatch, Location, failing_method)
        with pytest.raises(Stopped):
            table.append(make_raw_df(spark, row), load)
        assert_table_rows(table, [raw_row(1)])
    table.append(make_raw_df(spark, raw_row(4)), load)
    committed_files = set(table.read().inputFiles())
    table.append(make_raw_df(spark, raw_row(5)), load)
    assert_table_rows(table, [raw_row(1), raw_row(3)])
    assert set(table.read().inputFiles()) == committed_files


def test_readers_see_last_committed_version_when_write_fails(spark, warehouse):
    table = warehouse.table("marts", "numbers")
    table.replace(spark.range(2))
    first_version_df = table.read()
    with pytest.raises(PySparkException):
        table.replace(spark.range(9).where("assert_true(id < 8) IS NULL"))
    assert_table_rows(table, [(0,), (1,)])

    table.replace(table.read().selectExpr("id + 5 AS id", "'new' AS note"))
    assert_table_rows(table, [(5, "new"), (6, "new")])
    assert_same_rows(first_version_df, [(0,), (1,)])
    superseded_names = [path.rpartition("/")[2] for path in table.superseded()]
    assert superseded_names == ["00000001-full", "00000001-full.done", "00000002-full"]


def test_small_changes_are_merged_on_read_then_compacted(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "MAX_CHANGE_SETS", 3)
    table = Warehouse(spark, f"{tmp_path}/it's here", "overlay_").table(
        "marts", "numbers", ["id"]
    )
    table.expect_patches()
    table.replace(spark.range(5000).selectExpr("id", "id AS n"))
    base_files = set(table.read().inputFiles())
    unchanged_rows = [(id_, id_) for id_ in range(2, 5000)]

    def apply_changes(*rows):
        table.apply_changes(
            create_small_dataframe(spark, rows, "id bigint, n bigint"),
            delete=col("n") < 0,
        )

    apply_changes((0, -1), (1, 10), (None, None), (9999, -1))
    assert_table_rows(table, [(1, 10), (None, None), *unchanged_rows])
    apply_changes((0, 20), (1, -1), (None, 30))
    assert_table_rows(table, [(0, 20), (None, 30), *unchanged_rows])
    assert table.kind() == "view" and base_files <= set(table.read().inputFiles())

    apply_changes((0, 20), (1, -1), (None, 30))
    assert_table_rows(table, [(0, 20), (None, 30), *unchanged_rows])
    assert table.kind() == "view" and not base_files & set(table.read().inputFiles())


@pytest.mark.parametrize("kind", ["table", "view"])
def test_publishing_never_drops_catalog_entry(spark, warehouse, monkeypatch, kind):
    if kind == "view":
        warehouse.expect_patches()
    original_sql = spark.sql

    def fail_on_drop(statement, **kwargs):
        assert not statement.startswith("DROP")
        return original_sql(statement, **kwargs)

    monkeypatch.setattr(spark, "sql", fail_on_drop)
    for _ in range(2):
        warehouse.mart.replace(make_typed_df(spark, typed_row(1)))
        warehouse.mart.apply_changes(make_typed_df(spark, typed_row(2)))
        assert warehouse.mart.kind() == kind
        assert_table_rows(warehouse.mart, [typed_row(1), typed_row(2)])


def test_broadcast_limit_uses_uncompressed_size_and_hot_key_is_not_shuffled(
    spark, warehouse
):
    table = warehouse.table("marts", "texts", ["key"])
    table.expect_patches()
    table.replace(
        spark.range(6000, numPartitions=6).selectExpr(
            "if(id < 9, string(id), NULL) key"
        )
    )
    with session_settings(spark, {MAX_BROADCAST_BYTES: 500_000, HOT_KEY_ROWS: 100}):
        table.apply_changes(
            spark.range(1, numPartitions=1).selectExpr("repeat('x', 999999) key")
        )
        assert table.location.size_bytes() < 500_000 and not table.has_few_changes()
        counts_df = (
            table.read()
            .select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        partition_sizes = [row["count"] for row in counts_df.collect()]
    assert sum(partition_sizes) == 6001 and max(partition_sizes) <= 3000


@pytest.mark.parametrize(
    "limit, join", [(2**20, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_changes_are_broadcast_only_within_the_limit(spark, warehouse, limit, join):
    warehouse.expect_patches()
    warehouse.staging.replace(make_typed_df(spark, typed_row(1), typed_row(2)))
    with session_settings(spark, {MAX_BROADCAST_BYTES: limit}):
        warehouse.staging.apply_changes(make_typed_df(spark, typed_row(2, price=5)))
        for df in (warehouse.staging.read(), spark.table(warehouse.staging.sql_name)):
            assert join in get_physical_plan(df)
            assert_same_rows(df, [typed_row(1), typed_row(2, price=5)])


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    file, *_ = scratch.materialize(spark.range(1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cloned_session_inherits_parent_checkpoint_dir(spark, tmp_path):
    parent_conf = {scratch.CHECKPOINT_DIR: str(tmp_path)}
    parent = SparkSession(
        spark.sparkContext, spark._jsparkSession.newSession(), parent_conf
    )
    clone = clone_session(parent, {MAX_BROADCAST_BYTES: 1})
    assert scratch.scratch_path(clone, "rows").startswith(str(tmp_path))
    assert parent.conf.get(MAX_BROADCAST_BYTES, None) is None


def test_cluster_requires_shared_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(scratch, "CHECKPOINT_DIR", "spark.bookhouse.neverSet")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "local-cluster[2,1,1024]")
    with pytest.raises(RuntimeError, match="all executors"):
        scratch.scratch_path(spark, "rows")


def test_changes_over_broadcast_limit_leave_most_base_rows_unshuffled(spark, warehouse):
    staging = warehouse.staging
    staging.expect_patches()
    staging.replace(make_typed_df(spark, *map(typed_row, [None, 1, *range(20_000)])))
    changed_rows = [typed_row(id_, price=5) for id_ in [None, *range(-500, 500)]]
    broadcast_conf = {
        MAX_BROADCAST_BYTES: 10_000,
        "spark.sql.autoBroadcastJoinThreshold": -1,
    }
    with session_settings(spark, broadcast_conf):
        staging.apply_changes(make_typed_df(spark, *changed_rows))
        assert 1000 <= count_shuffled_rows(staging.read()) < 3000
        assert_table_rows(staging, [*changed_rows, *map(typed_row, range(500, 20_000))])
        staging.apply_changes(
            make_typed_df(spark, typed_row(None), typed_row(500)), lit(True)
        )
        assert_table_rows(
            staging, [*changed_rows[1:], *map(typed_row, range(501, 20_000))]
        )
