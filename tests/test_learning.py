import math
import random
import statistics

import pytest

from bookhouse import Snapshot
from bookhouse.functions.duckdb_sql import FEED
from bookhouse.ingest.duckdb_sql import ALL_RAW_ROWS
from bookhouse.learning.booking_types import predict_types
from bookhouse.learning.deliveries import score_deliveries
from bookhouse.learning.prices import estimate_prices
from bookhouse.learning.queries import (
    estimate_missing_price,
    predict_missing_type,
    delivery_anomalies,
)
from bookhouse.operators.lookup import Lookup
from bookhouse.plans.duckdb_sql import MART_BOOKINGS, STAGED_BOOKINGS
from bookhouse.plans.mart import compute_mart
from bookhouse.plans.staging import stage
from bookhouse.schemas import KNOWN_TYPES, VALID
from bookhouse.settings import MAX_BROADCAST_BYTES, session_settings
from tests.support import (
    assert_same_rows,
    make_raw_df,
    raw_row,
    get_sample_snapshot_path,
    fetch_sql_rows,
    make_typed_df,
    typed_row,
)


def assign_expected_splits(
    snapshot_dir, source_sql, label_column, is_labelled, unlabelled_split
):
    sql = f"SELECT booking_id, {label_column} FROM ({source_sql}) WHERE booking_id IS NOT NULL"
    return [
        (
            id_,
            (
                ("train" if id_ % 5 else "test")
                if is_labelled(label)
                else unlabelled_split
            ),
            label,
        )
        for id_, label in fetch_sql_rows(snapshot_dir, sql)
    ]


def test_predicts_known_type_for_every_staged_booking(spark, snapshot_dir):
    rows = predict_missing_type(spark, snapshot_dir).collect()
    is_known_type = KNOWN_TYPES.__contains__
    expected = assign_expected_splits(
        snapshot_dir, STAGED_BOOKINGS, "type", is_known_type, "unlabelled"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(is_known_type(row.predicted_type) for row in rows)


def test_estimates_positive_price_for_every_mart_booking(spark, snapshot_dir):
    rows = estimate_missing_price(spark, snapshot_dir).collect()
    expected = assign_expected_splits(
        snapshot_dir, MART_BOOKINGS, "price", bool, "unpriced"
    )
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 < row.estimated_price < math.inf for row in rows)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_type_classifier_has_high_accuracy_on_test_set(spark, size):
    predictions = predict_types(
        stage(Snapshot.of(spark, get_sample_snapshot_path(size)).bookings)
    )
    test_rows = predictions.rows.where("role = 'test'").collect()
    accuracy = statistics.fmean(row.type == row.predicted_type for row in test_rows)
    assert accuracy > 0.95 and predictions.test_score == pytest.approx(accuracy)


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_price_model_outperforms_median_baseline_on_test_set(spark, size):
    predictions = estimate_prices(
        compute_mart(Snapshot.of(spark, get_sample_snapshot_path(size)).bookings)
    )
    rows = predictions.rows.collect()
    median = statistics.median(row.price for row in rows if row.role == "train")
    test_rows = [row for row in rows if row.role == "test"]
    log_mae = statistics.fmean(
        abs(math.log(row.estimated_price / row.price)) for row in test_rows
    )
    assert log_mae < 0.4 * statistics.fmean(
        abs(math.log(median / row.price)) for row in test_rows
    )
    assert predictions.test_score == pytest.approx(log_mae)


def test_holdout_rows_do_not_leak_into_training(spark):
    test_rows = [typed_row(5 * i, type="flight", price=9000) for i in range(9)]
    bookings_df = make_typed_df(spark, typed_row(1), *test_rows)
    assert_same_rows(
        predict_types(bookings_df).rows.select("predicted_type"), [("hotel",)] * 10
    )
    assert_same_rows(
        estimate_prices(bookings_df).rows.select("estimated_price"), [(100.0,)] * 10
    )


@pytest.mark.parametrize("model", [predict_types, estimate_prices])
def test_empty_training_set_yields_null_prediction_and_score(spark, model):
    predictions = model(make_typed_df(spark, typed_row(5)))
    assert predictions.rows.first()[-1] is None and predictions.test_score is None


def test_both_models_use_name_tokens_after_line_break(spark):
    examples = [("Blue\nrooms", "hotel", 400), ("Blue\nmeals", "restaurant", 20)] * 40
    rows = [
        typed_row(i, name=name, type=type_, price=price)
        for i, (name, type_, price) in enumerate(examples)
    ]
    assert predict_types(make_typed_df(spark, *rows)).test_score == 1
    assert estimate_prices(make_typed_df(spark, *rows)).test_score < 0.05


def test_every_file_is_listed_and_scored_unless_feed_has_too_few_files(
    spark, snapshot_dir
):
    scored_df = delivery_anomalies(spark, snapshot_dir)
    sql = f"""
        SELECT source_file, count(*), count(*) OVER (PARTITION BY {FEED}) < 5
        FROM ({ALL_RAW_ROWS}) GROUP BY source_file
    """
    actual_df = scored_df.selectExpr("source_file", "n_records", "unusual IS NULL")
    assert_same_rows(actual_df, fetch_sql_rows(snapshot_dir, sql))


def test_flags_only_files_that_are_outliers_within_their_feed(spark):
    rng = random.Random(0)

    def make_file_rows(name, size=40, price_unit=1, **overrides):
        def make_row():
            price = str(price_unit * rng.lognormvariate(4.5, 0.7))
            defaults = {
                "type": rng.choice(KNOWN_TYPES),
                "rating": str(rng.uniform(3, 5)),
            }
            return raw_row(
                rng.randrange(10**9),
                price=price,
                source_file=name,
                **defaults | overrides,
            )

        return [make_row() for _ in range(round(size * rng.uniform(0.8, 1.2)))]

    files = [make_file_rows(f"north_{i}") for i in range(20)]
    files += [make_file_rows(f"yen_{i}", price_unit=100) for i in range(6)]
    files += [make_file_rows(f"api_{i}", size=2) for i in range(30)]
    files += [
        make_file_rows("api_one_bad_record", size=1, location=None),
        make_file_rows("newcomer_1", price_unit=100),
        make_file_rows("north_cents", price_unit=100),
        make_file_rows("north_huge", size=2000),
        make_file_rows("north_flights", type="flight"),
        make_file_rows("north_unplaced", location=None),
    ]
    scored_df = score_deliveries(
        {VALID: make_raw_df(spark, *[row for rows in files for row in rows])}
    )
    assert_same_rows(
        scored_df.where("unusual").select("source_file", "top_measure", "passes_gates"),
        [
            ("north_cents", "price_level", True),
            ("north_huge", "size", True),
            ("north_flights", "flight_share", True),
            ("north_unplaced", "no_location_share", True),
        ],
    )


def test_minority_type_in_single_row_files_is_not_flagged(spark):
    types = ["flight", "flight", "hotel"]
    single_row_files = [
        raw_row(i, type=types[i % 3], source_file=f"api_{i}") for i in range(30)
    ]
    large_file_rows = [
        raw_row(i, type=types[i % 3], source_file="api_larger") for i in range(30)
    ]
    scored_df = score_deliveries(
        {VALID: make_raw_df(spark, *single_row_files, *large_file_rows)}
    )
    flagged_df = scored_df.where("unusual").select("source_file", "reasons")
    assert_same_rows(flagged_df, [("api_larger", "size")])


def test_bookings_use_one_shuffle_join_when_venues_exceed_broadcast_limit(
    spark, monkeypatch
):
    rows = [
        typed_row(i, name=f"House {i % 204}", type=KNOWN_TYPES[i % 4])
        for i in range(2040)
    ]
    rows += [typed_row(-1, type=None, name=None, location=None, category=None, price=0)]
    staging_df = make_typed_df(spark, *rows)
    broadcast_limit = 2000
    shuffled_row_counts = []
    original_join = Lookup.join
    expected_df = predict_types(staging_df).rows

    def spy_on_join(lookup, df, *args):
        if lookup.n_bytes > broadcast_limit:
            shuffled_row_counts.append(df.count())
        return original_join(lookup, df, *args)

    monkeypatch.setattr(Lookup, "join", spy_on_join)
    with session_settings(spark, {MAX_BROADCAST_BYTES: broadcast_limit}):
        predictions = predict_types(staging_df)
    assert shuffled_row_counts.count(len(rows)) == 1
    assert predictions.test_score == 1 and predictions.rows.count() == len(rows)
    assert_same_rows(predictions.rows, expected_df)
