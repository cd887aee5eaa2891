"""The half-hourly ELT job that ingests delivered files and publishes the mart."""

import logging
from collections.abc import Callable
from dataclasses import replace
from functools import cache, partial
from typing import NamedTuple

from pyspark.sql import SparkSession

from bookhouse.ingest.loader import load_new_files
from bookhouse.ingest.routing import NullIds
from bookhouse.plans.models import SUPERSEDED_ROWS, build_models
from bookhouse.plans.publishing import publish_mart
from bookhouse.quality.gates import STAGING_GATES, GateFailed, Verdict, evaluate_gates
from bookhouse.sources.deliveries import Deliveries
from bookhouse.sources.drop_folder import DropFolder
from bookhouse.storage.warehouse import STAGING, Warehouse
from bookhouse.streaming import followers

log = logging.getLogger(__name__)

OK, FAILED, SKIPPED = "ok", "failed", "skipped"
STEP_SCHEMA = "step_no int, step string, status string, n bigint"


class Step(NamedTuple):
    """A pipeline step's result. ``n`` counts stored rows or, for a quality gate, failed checks."""

    step_no: int
    step: str
    status: str
    n: int | None


class RunStopped(GateFailed):
    """Raised when a quality gate fails before the mart is built. ``steps`` has the step results."""

    def __init__(self, failure: GateFailed, steps: list[Step]):
        super().__init__(failure.verdict)
        self.steps = steps


def run_elt(
    spark: SparkSession,
    folder: str | Deliveries,
    warehouse: str | Warehouse,
    null_ids: NullIds = NullIds.FIRST_INVALID,
    incremental: bool = False,
) -> list[Step]:
    """Set up the warehouse, load new files, rebuild staging, run both gates and publish the mart.

    Works on either an empty location or an existing warehouse. Warnings, malformed files and an
    empty folder do not stop the run. A failed quality gate raises :class:`RunStopped` and leaves
    the published mart unchanged.

    An ``incremental`` run produces the same rows, but reads only the raw files that no earlier
    incremental run has processed, and upserts only the changed bookings into staging. Use it once
    the raw history is too large to rebuild every half hour. On a warehouse with earlier full runs,
    call :meth:`~Warehouse.expect_patches` first, or each patch is merged into a new full version.
    """
    source = folder if isinstance(folder, Deliveries) else DropFolder(spark, folder)
    target = (
        warehouse if isinstance(warehouse, Warehouse) else Warehouse(spark, warehouse)
    )

    def ingest() -> int:
        report = load_new_files(source, target, null_ids, target.next_load_time())
        return report.selectExpr(
            "coalesce(sum(n_valid + n_duplicates + n_invalid), 0)"
        ).first()[0]

    def build_staging() -> int:
        if incremental:
            if not target.staging.exists() and not target.mart.exists():
                target.expect_patches()
            followers.staging(target).awaitTermination()
            _ensure_superseded_rows_view(target)
        else:
            build_models(target, layer=STAGING)
        return target.staging.read().count()

    @cache
    def get_gate_results() -> dict[str, Verdict]:
        return evaluate_gates(target.staging.read(), STAGING_GATES)

    def enforce_gate(name: str) -> int:
        get_gate_results()[name].enforce()
        return 0

    def build_mart() -> int:
        publish_mart(target)
        return target.mart.read().count()

    return _run_steps(
        {
            "setup": target.setup,
            "ingest": ingest,
            "staging": build_staging,
            **{gate.name: partial(enforce_gate, gate.name) for gate in STAGING_GATES},
            "mart": build_mart,
        }
    )


def _ensure_superseded_rows_view(warehouse: Warehouse) -> None:
    """Create the view if it does not exist, without scanning the raw history for hot ids."""
    if SUPERSEDED_ROWS.relation(warehouse, STAGING).kind() is None:
        query = partial(SUPERSEDED_ROWS.query, find_hot_ids=False)
        build_models(warehouse, [replace(SUPERSEDED_ROWS, query=query)])


def _run_steps(actions: dict[str, Callable[[], int | None]]) -> list[Step]:
    steps, failure = [], None
    for step_no, (name, action) in enumerate(actions.items(), start=1):
        try:
            status, count = (SKIPPED, None) if failure else (OK, action())
        except GateFailed as error:
            status, count, failure = FAILED, len(error.failed), error
        steps.append(Step(step_no, name, status, count))
        log.info("Step %d, %s: %s (%s)", *steps[-1])
    if failure:
        raise RunStopped(failure, steps) from failure
    return steps
