"""Declarative table and view models, built in dependency order."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame

from bookhouse.plans.mart import apply_mart_rules
from bookhouse.plans.staging import stage, superseded_rows_sql
from bookhouse.storage.catalog import Relation, View
from bookhouse.storage.versioned import VersionedTable
from bookhouse.storage.warehouse import (
    MART_TABLE,
    MARTS,
    STAGING,
    STAGING_TABLE,
    Warehouse,
)

DEFAULT_LAYER = "main"


@dataclass(frozen=True)
class TableModel:
    """A table that is fully refreshed by applying ``transform`` to the inputs in ``reads``."""

    name: str
    reads: tuple[str, ...]
    transform: Callable[..., DataFrame]
    layer: str | None = None

    def relation(self, warehouse: Warehouse, layer: str) -> VersionedTable:
        return warehouse.table(layer, self.name)

    def build(self, target: VersionedTable, inputs: Sequence[Relation]) -> None:
        target.replace(self.transform(*[relation.read() for relation in inputs]))


@dataclass(frozen=True)
class ViewModel:
    """A view whose SQL is built by calling ``query`` with the relations in ``reads``.

    Each relation renders as its name when interpolated into the SQL.
    """

    name: str
    reads: tuple[str, ...]
    query: Callable[..., str]
    layer: str | None = None

    def relation(self, warehouse: Warehouse, layer: str) -> View:
        return View(warehouse.layer(layer), self.name)

    def build(self, target: View, inputs: Sequence[Relation]) -> None:
        for relation in inputs:
            relation.publish()
        target.define(self.query(*inputs))


Model = TableModel | ViewModel

STAGED_BOOKINGS = TableModel(STAGING_TABLE, ("bookings",), stage, STAGING)
SUPERSEDED_ROWS = ViewModel(
    "stg_bookings_duplicates", ("bookings",), superseded_rows_sql, STAGING
)
BOOKINGS_MART = TableModel(MART_TABLE, (STAGING_TABLE,), apply_mart_rules, MARTS)
MODELS = (STAGED_BOOKINGS, SUPERSEDED_ROWS, BOOKINGS_MART)


def build_models(
    warehouse: Warehouse,
    models: Sequence[Model] = MODELS,
    layer: str | None = None,
    sources: Sequence[Relation] | None = None,
    default_layer: str = DEFAULT_LAYER,
) -> Mapping[str, Relation]:
    """Build all ``models``, or only those in ``layer``, in dependency order.

    Models that do not specify a layer are built in ``default_layer``. A model may depend on other
    models and on ``sources``, which default to the raw tables. No quality gates are run. Returns
    the built relations keyed by name, in build order.
    """
    sources = warehouse.raw_tables.values() if sources is None else sources
    models_by_name = {model.name: model for model in models}
    relations = {source.name: source for source in sources}
    for model in models:
        model_layer = (model.layer or "").strip()
        relations[model.name] = model.relation(warehouse, model_layer or default_layer)

    missing_deps = {name for model in models for name in model.reads} - relations.keys()
    if missing_deps:
        raise ValueError(
            f"Neither a source nor a model: {', '.join(sorted(missing_deps))}."
        )
    selected = [
        name for name in models_by_name if layer in (None, relations[name].layer.name)
    ]
    if not selected:
        raise ValueError(f"No model belongs to the layer {layer!r}.")

    build_order = TopologicalSorter(
        {model.name: model.reads for model in models}
    ).static_order()
    targets = {name: relations[name] for name in build_order if name in selected}
    for name, target in targets.items():
        models_by_name[name].build(
            target, [relations[dep] for dep in models_by_name[name].reads]
        )
    return targets
