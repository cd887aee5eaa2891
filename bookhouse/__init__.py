"""Apache Spark pipeline that loads booking files and publishes a quality-gated data mart."""

from bookhouse.ingest.routing import NullIds
from bookhouse.plans.elt import RunStopped, run_elt
from bookhouse.plans.models import build_models
from bookhouse.quality.gates import GateFailed
from bookhouse.sources.drop_folder import DropFolder, read_delivery
from bookhouse.sources.snapshot import ExportedSnapshot, LiveSnapshot, Snapshot
from bookhouse.storage.warehouse import Warehouse

__all__ = [
    "DropFolder",
    "ExportedSnapshot",
    "GateFailed",
    "LiveSnapshot",
    "NullIds",
    "RunStopped",
    "Snapshot",
    "Warehouse",
    "build_models",
    "read_delivery",
    "run_elt",
]
