import pytest

from bookhouse.quality.checks import (
    WARN,
    AcceptedValues,
    RowCheck,
    Unique,
    count_failures,
    not_null,
)
from bookhouse.quality.gates import (
    ASSERTIONS,
    MODEL_TESTS,
    Gate,
    GateFailed,
    evaluate_gates,
)
from bookhouse.storage.frames import create_small_dataframe
from bookhouse.storage.scratch import materialize
from tests.support import assert_same_rows, get_physical_plan, make_typed_df, typed_row


def get_failed_checks(gate, df):
    try:
        gate.enforce(df)
    except GateFailed as exc:
        assert all(name in str(exc) for name in [gate.name, *exc.failed])
        return exc.failed
    return {}


@pytest.mark.parametrize(
    "rows, model_tests, assertions",
    [
        ([typed_row(1, rating=None), typed_row(2, rating=9.0, type="unknown")], {}, {}),
        ([], {}, {"staging_has_data": 1}),
        ([typed_row(1)] * 3, {"unique_booking_id": 1}, {"no_duplicates": 1}),
        (
            [typed_row(None)] * 2,
            {"not_null_booking_id": 2},
            {"no_duplicates": 1, "no_null_booking_id": 2},
        ),
        (
            [typed_row(1, type="Hotel", price=-1)],
            {},
            {"valid_type_values": 1, "price_not_negative": 1},
        ),
    ],
)
def test_each_gate_reports_expected_failures(spark, rows, model_tests, assertions):
    staging_df = make_typed_df(spark, *rows)
    assert get_failed_checks(MODEL_TESTS, staging_df) == model_tests
    assert get_failed_checks(ASSERTIONS, staging_df) == assertions


def test_gates_evaluated_together_share_one_shuffle_and_apply_their_own_checks(spark):
    staging_df = materialize(make_typed_df(spark, *[typed_row(None)] * 2))
    results = evaluate_gates(staging_df, [MODEL_TESTS, ASSERTIONS])
    assert results["model_tests"].failures["unique_booking_id"] == 0
    assert results["assertions"].failures["no_duplicates"] == 1
    plan = get_physical_plan(
        count_failures(staging_df, [*MODEL_TESTS.checks, *ASSERTIONS.checks])
    )
    assert plan.count("hashpartitioning(booking_id") == 1


def test_gate_error_shows_one_example_per_check_and_exposes_all_offending_values(spark):
    rows = [typed_row(7, type="cruise", price=-20)]
    rows += [typed_row(7, price=-5), typed_row(None, price=-5)]
    with pytest.raises(GateFailed) as exc_info:
        ASSERTIONS.enforce(make_typed_df(spark, *rows))
    assert str(exc_info.value) == (
        "Gate assertions failed: no_duplicates (1, such as '7'), no_null_booking_id (1), "
        "price_not_negative (3, such as '-20'), valid_type_values (1, such as 'cruise')"
    )
    assert_same_rows(
        exc_info.value.offending_values().drop("gate"),
        [
            ("no_duplicates", "7", 2),
            ("no_null_booking_id", None, 1),
            ("price_not_negative", "-20", 1),
            ("price_not_negative", "-5", 2),
            ("valid_type_values", "cruise", 1),
        ],
    )


def test_warnings_are_logged(spark, caplog):
    MODEL_TESTS.enforce(make_typed_df(spark, typed_row(1, rating=float("nan"))))
    assert "rating_range" in caplog.text and "not_null_rating" not in caplog.text


def test_checks_can_be_declared_for_any_table(spark):
    rooms_df = create_small_dataframe(
        spark, [(1, "single"), (1, "attic"), (None, None)], "no int, kind string"
    )
    checks = [
        not_null("no", WARN),
        Unique("unique_no", "no", WARN),
        AcceptedValues("kinds", "kind", ["single", "attic"]),
        RowCheck("positive", "no <= 0"),
    ]
    assert_same_rows(
        Gate("rooms", checks).report(rooms_df),
        [
            ("not_null_no", "warn", 1, "warn", True),
            ("unique_no", "warn", 1, "warn", True),
            ("kinds", "error", 0, "pass", True),
            ("positive", "error", 0, "pass", True),
        ],
    )
