"""Registry of jobs that can be run by name. A job's first docstring line is its description."""

import inspect
from collections.abc import Callable
from types import ModuleType

from bookhouse.analytics import queries as analytics
from bookhouse.audits import queries as audits
from bookhouse.ingest import queries as ingest
from bookhouse.learning import queries as learning
from bookhouse.maintenance import queries as maintenance
from bookhouse.matching import queries as matching
from bookhouse.plans import queries as plans
from bookhouse.quality import queries as quality
from bookhouse.streaming import followers


def _collect_public_functions(*modules: ModuleType) -> dict[str, Callable]:
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


# Batch jobs take a SparkSession and a snapshot, and return a DataFrame.
JOBS = _collect_public_functions(
    ingest, plans, quality, maintenance, audits, analytics, matching, learning
)

# Streaming jobs take a warehouse and a flag to keep polling, and return the started query.
STREAMS = _collect_public_functions(followers)


def get_job_description(job: Callable) -> str:
    return inspect.getdoc(job).partition("\n")[0]
