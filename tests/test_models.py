import re
from unittest.mock import Mock

import pytest

from bookhouse import build_models
from bookhouse.plans import staging as staging_plans
from bookhouse.plans.duckdb_sql import BUILT_MODELS
from bookhouse.plans.mart import apply_mart_rules, compute_mart
from bookhouse.plans.models import MODELS, TableModel, ViewModel
from bookhouse.plans.queries import build_all_models
from bookhouse.plans.staging import stage
from bookhouse.storage.scratch import materialize
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    at,
    get_physical_plan,
    make_raw_df,
    raw_row,
    make_typed_df,
    typed_row,
)


def test_cleaning_fills_nulls_and_lowercases_without_trimming(spark):
    raw_df = make_raw_df(
        spark,
        raw_row(1, type=None, location=None, rating="7", price="free"),
        raw_row(2, type=" HÔTEL", location="", rating="4.5f", price="-20"),
    )
    assert_same_rows(
        stage(raw_df),
        [
            typed_row(1, type="unknown", location="unknown", rating=7.0, price=0),
            typed_row(2, type=" hôtel", location="", rating=None, price=0),
        ],
    )


def test_deduplicates_on_parsed_id_and_groups_unparseable_ids_as_null(spark):
    raw_df = make_raw_df(spark, *map(raw_row, ["1", "01", "1.0", "BK-1", "n/a"]))
    assert_same_rows(stage(raw_df), [typed_row(1), typed_row(None)])


@pytest.mark.parametrize(
    "winner, loser",
    [
        ({"loaded_at": at(2), "source_file": "b"}, {"source_file": "a"}),
        ({"loaded_at": None}, {"loaded_at": at(30)}),
        ({"source_file": "a", "type": "z"}, {"source_file": "b", "type": "a"}),
        ({"type": "a"}, {"type": "B"}),
        ({"name": "ｚ"}, {"name": "🌴"}),
        ({"name": "z"}, {"name": None}),
        ({"rating": "inf"}, {"rating": "NaN"}),
        ({"rating": "NaN"}, {"rating": None}),
        ({"price": "9"}, {"price": "10"}),
    ],
)
def test_deduplication_keeps_highest_precedence_row(spark, winner, loser):
    duplicates_df = make_raw_df(spark, raw_row(1, **loser), raw_row(1, **winner))
    assert_same_rows(
        stage(duplicates_df), stage(make_raw_df(spark, raw_row(1, **winner)))
    )


def test_mart_excludes_booking_when_latest_type_is_unknown(spark):
    raw_df = make_raw_df(spark, raw_row(1), raw_row(1, type="Unknown", loaded_at=at(2)))
    assert compute_mart(raw_df).isEmpty()


def test_mart_rules_handle_uncleaned_staging_and_are_idempotent(spark):
    expected_ratings = {
        float("nan"): None,
        5.1: None,
        -0.1: None,
        None: None,
        0.0: 0.0,
        5.0: 5.0,
    }
    staging_df = make_typed_df(
        spark,
        *[typed_row(1, rating=rating, price=-1) for rating in expected_ratings],
        *[
            typed_row(None, type=type_, price=None)
            for type_ in ("unknown", None, "Unknown")
        ],
    )
    expected = [
        typed_row(1, rating=rating, price=0) for rating in expected_ratings.values()
    ]
    expected.append(typed_row(None, type="Unknown", price=None))
    assert_same_rows(apply_mart_rules(staging_df), expected)
    assert_same_rows(apply_mart_rules(apply_mart_rules(staging_df)), expected)


def test_mart_deduplicates_within_partitions_before_single_shuffle(spark):
    plan = get_physical_plan(compute_mart(materialize(make_raw_df(spark, raw_row(1)))))
    _, pre_shuffle_plan = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* 1, Partial", pre_shuffle_plan)


def test_duplicates_view_reflects_raw_appends_and_keeps_negative_prices(
    spark, warehouse
):
    warehouse.bookings.append(make_raw_df(spark, raw_row(1, price="-20")))
    relations = build_models(warehouse, layer="staging")
    view = relations["stg_bookings_duplicates"]
    assert view.read().isEmpty() and not warehouse.mart.exists()

    warehouse.bookings.append(make_raw_df(spark, raw_row(1, loaded_at=at(2))))
    assert_same_rows(view.read(), [typed_row(1, price=-20)])
    assert_same_rows(warehouse.staging.read(), [typed_row(1, price=0)])


def test_custom_models_are_built_in_dependency_order_in_configured_layers(
    spark, warehouse
):
    warehouse.bookings.append(make_raw_df(spark, raw_row(1), raw_row(2)))
    custom_models = [
        ViewModel("largest", ("types",), "SELECT max(count) AS n FROM {}".format),
        TableModel(
            "types",
            ("marts_bookings",),
            lambda df: df.groupBy("type").count(),
            " reports ",
        ),
    ]
    relations = build_models(
        warehouse, [*custom_models, *reversed(MODELS)], default_layer="sandbox"
    )
    assert [
        (relation.layer.name, relation.name, relation.kind())
        for relation in relations.values()
    ][-3:] == [
        ("marts", "marts_bookings", "table"),
        ("reports", "types", "table"),
        ("sandbox", "largest", "view"),
    ]
    assert_same_rows(relations["largest"].read(), [(2,)])


def test_rebuild_replaces_every_model_without_rescanning_for_hot_keys(
    spark, snapshot_dir, monkeypatch
):
    find_hot_keys_spy = Mock(wraps=staging_plans.find_hot_keys)
    built_names = []
    monkeypatch.setattr(staging_plans, "find_hot_keys", find_hot_keys_spy)

    def record_builds(build):
        return lambda model, *args: built_names.append(model.name) or build(
            model, *args
        )

    for model_class in (TableModel, ViewModel):
        monkeypatch.setattr(model_class, "build", record_builds(model_class.build))
    assert_matches_sql(
        build_all_models(spark, snapshot_dir), snapshot_dir, BUILT_MODELS
    )
    assert sorted(built_names) == sorted(2 * [model.name for model in MODELS])
    assert find_hot_keys_spy.call_count == 1


def test_unknown_dependency_or_layer_is_named_in_error(warehouse):
    with pytest.raises(ValueError, match="nowhere"):
        build_models(warehouse, [TableModel("copy", ("nowhere",), lambda df: df)])
    with pytest.raises(ValueError, match="stageing"):
        build_models(warehouse, layer="stageing")
