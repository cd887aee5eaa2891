from contextlib import nullcontext

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from bookhouse import Snapshot
from bookhouse.ingest.routing import route_records, union_raw_tables
from bookhouse.plans.mart import compute_mart
from bookhouse.plans.staging import stage
from bookhouse.schemas import DUPLICATE, INVALID, RECORD_COLUMNS, VALID
from bookhouse.sources import direct_access
from bookhouse.sources.deliveries import materialize_file_list
from bookhouse.streaming import followers, running
from bookhouse.streaming.ingest import watch_folder
from bookhouse.streaming.monitors import LoadWindows, QualityAlerts
from bookhouse.streaming.replays import DistinctRecords
from bookhouse.streaming.staging import MartTotals, stream_staging_upserts
from tests.support import (
    assert_same_rows,
    at,
    booking,
    write_json_delivery,
    write_parquet_delivery,
    make_raw_df,
    raw_row,
    inject_failure_once,
)


@pytest.fixture
def arrive(spark, warehouse):
    warehouse.setup()
    return lambda *rows, route=VALID: warehouse.raw_tables[route].append(
        make_raw_df(spark, *rows)
    )


def fail_and_resume(start_query):
    """Run a streaming query until its injected failure, then restart it to replay the batch."""
    with pytest.raises(StreamingQueryException, match="Stopped"):
        start_query().awaitTermination()
    start_query().awaitTermination()


def wait_until(query, condition):
    for _ in range(600):
        if condition() or query.awaitTermination(0.2):
            break


def assert_each_file_loaded_once(folder, warehouse):
    eligible_files_df = folder.listing().where(folder.is_eligible())
    actual = union_raw_tables(warehouse.read_raw_tables()).dropna(subset="loaded_at")
    expected = route_records(folder.open(materialize_file_list(eligible_files_df)))
    assert_same_rows(actual.select(*expected.columns), expected)


@pytest.mark.parametrize("name", ["a.parquet", "_a.parquet"])
@pytest.mark.parametrize("marked", [False, True])
def test_batch_replay_is_idempotent(drop, folder, warehouse, monkeypatch, marked, name):
    write_parquet_delivery(drop / name, 1, 1, None)
    inject_failure_once(monkeypatch, warehouse, "mark_processed", after=marked)
    fail_and_resume(lambda: watch_folder(folder, warehouse))
    assert_each_file_loaded_once(folder, warehouse)
    assert_same_rows(warehouse.ledger.read(), [(f"/drop/{name}",)])


def test_monitors_do_not_double_count_replayed_batch(
    drop, folder, warehouse, monkeypatch
):
    write_json_delivery(drop / "a.json", *[booking(id_, None) for id_ in range(10)])
    inject_failure_once(monkeypatch, warehouse, "mark_processed")
    for expectation in (
        pytest.raises(StreamingQueryException, match="Stopped"),
        nullcontext(),
    ):
        with expectation:
            watch_folder(folder, warehouse).awaitTermination()
        followers.load_windows(warehouse).awaitTermination()
        followers.quality_alerts(warehouse).awaitTermination()
    assert warehouse.bookings.read().count() == 10
    assert_same_rows(LoadWindows(warehouse).read().select("n_valid"), [(10,)])
    expected_alert = ("file:///drop/a.json", "null_type", 10, 10)
    assert_same_rows(QualityAlerts(warehouse).read(), [expected_alert])


def test_file_is_loaded_after_transient_storage_error(
    drop, folder, warehouse, monkeypatch
):
    class UnreachableFileSystem:
        def get_file_info(self, _):
            raise OSError("connection reset")

    write_parquet_delivery(drop / "a.parquet", 1)
    with monkeypatch.context() as patch:
        patch.setattr(
            direct_access,
            "arrow_file_system",
            lambda uri: (UnreachableFileSystem(), uri),
        )
        with pytest.raises(StreamingQueryException, match="connection reset"):
            watch_folder(folder, warehouse).awaitTermination()
    watch_folder(folder, warehouse).awaitTermination()
    assert_same_rows(warehouse.bookings.read().select("booking_id"), "1")


def test_polling_loads_single_file_ignored_by_file_source(
    drop, folder, warehouse, monkeypatch
):
    monkeypatch.setattr(running, "POLL_INTERVAL", "1 second")
    query = watch_folder(folder, warehouse, poll=True)
    try:
        wait_until(query, lambda: query.lastProgress)
        write_json_delivery(drop / "_a.tmp", booking(1))
        (drop / "_a.tmp").rename(drop / "_a.json")
        wait_until(query, lambda: not warehouse.ledger.read().isEmpty())
    finally:
        query.stop()
    assert_same_rows(warehouse.bookings.read().select("booking_id"), "1")


def test_polling_query_loads_immediately_and_stays_active(arrive, warehouse):
    arrive(raw_row(1))
    query = stream_staging_upserts(
        warehouse.bookings.read_stream(), warehouse, poll=True
    )
    try:
        wait_until(query, lambda: query.lastProgress)
        assert query.isActive and warehouse.staging.read().count() == 1
    finally:
        query.stop()


def test_staging_and_totals_match_rebuild_for_out_of_order_input(
    spark, warehouse, odd_snapshot
):
    raw_df = Snapshot.of(spark, odd_snapshot).bookings
    totals = MartTotals(warehouse)
    for split_df in raw_df.randomSplit([3.0, 1.0], seed=1):
        warehouse.bookings.append(split_df.repartition(2))
        stream = warehouse.bookings.read_stream(files_per_batch=1)
        query = stream_staging_upserts(stream, warehouse)
        query.awaitTermination()
        assert (
            sum(progress.numInputRows for progress in query.recentProgress)
            == split_df.count()
        )
        totals.follow(stream).awaitTermination()
    assert_same_rows(warehouse.staging.read(), stage(raw_df))
    expected = (
        compute_mart(raw_df)
        .groupBy("type")
        .agg(count("*"), F.sum("price"), avg("rating"))
    )
    assert_same_rows(totals.read(), expected)


@pytest.mark.parametrize("after", [False, True])
def test_totals_retract_superseded_rows_exactly_once(
    arrive, warehouse, monkeypatch, after
):
    totals = MartTotals(warehouse)
    arrive(raw_row(1), raw_row(2), raw_row(3, type="attraction"))
    totals.follow(warehouse.bookings.read_stream()).awaitTermination()
    assert_same_rows(
        totals.read(), [("hotel", 2, 200, 4.5), ("attraction", 1, 100, 4.5)]
    )

    updated_row = raw_row(1, type="flight", rating="9", price="7", loaded_at=at(2))
    arrive(updated_row, raw_row(3, type=None, loaded_at=at(2)))
    inject_failure_once(monkeypatch, totals.counted, "apply_changes", after)
    fail_and_resume(lambda: totals.follow(warehouse.bookings.read_stream()))
    assert_same_rows(totals.read(), [("hotel", 1, 100, 4.5), ("flight", 1, 7, None)])


def test_windows_count_late_rows_once(arrive, warehouse, monkeypatch):
    windows = LoadWindows(warehouse)
    streams = {
        route: table.read_stream() for route, table in warehouse.raw_tables.items()
    }
    arrive(*[raw_row(1, loaded_at=ts) for ts in (at(1, 0, 29), at(30, 0, 30), None)])
    windows.follow(streams).awaitTermination()

    arrive(raw_row(1), raw_row(1), route=DUPLICATE)
    arrive(raw_row(None), route=INVALID)
    inject_failure_once(monkeypatch, windows.table, "apply_changes", after=True)
    fail_and_resume(lambda: windows.follow(streams))
    assert_same_rows(
        windows.read(),
        [
            (at(1), at(1, 0, 30), 1, 2, 1, 0.75),
            (at(30, 0, 30), at(30, 1), 1, 0, 0, 0.0),
        ],
    )


def test_alerts_are_raised_and_cleared_as_rows_arrive(arrive, warehouse, monkeypatch):
    alerts = QualityAlerts(warehouse)
    arrive(*[raw_row(1, type=None, source_file="a")] * 10)
    arrive(*[raw_row(1, price="free", source_file="b")] * 6)
    alerts.follow(warehouse.bookings.read_stream()).awaitTermination()
    assert_same_rows(alerts.read(), [("a", "null_type", 10, 10)])

    arrive(*[raw_row(1, source_file="a")] * 10, *[raw_row(1, source_file="b")] * 4)
    inject_failure_once(monkeypatch, alerts.table, "apply_changes", after=True)
    fail_and_resume(lambda: alerts.follow(warehouse.bookings.read_stream()))
    assert_same_rows(alerts.read(), [("b", "bad_price", 10, 6)])


@pytest.mark.parametrize("after", [False, True])
def test_records_are_deduplicated_across_restarts(
    arrive, warehouse, monkeypatch, after
):
    records = DistinctRecords(warehouse)
    arrive(raw_row(1, name=None), raw_row(1, name=None))
    records.follow(warehouse.bookings.read_stream()).awaitTermination()

    arrive(
        raw_row(1, name=None, loaded_at=at(30), source_file="later"),
        raw_row("01", name=None),
    )
    inject_failure_once(monkeypatch, records.table, "append", after)
    fail_and_resume(lambda: records.follow(warehouse.bookings.read_stream()))
    expected = [raw_row(id_, name=None)[: len(RECORD_COLUMNS)] for id_ in ("1", "01")]
    assert_same_rows(records.read(), expected)
