"""Job discovery based on the ``run_<job>`` function naming convention."""

import importlib
import pkgutil
from collections.abc import Callable
from importlib import resources
from types import ModuleType

from pyspark.sql import DataFrame

from sendscope import plans, streaming

# A job takes a SparkSession and a dataset directory; some accept additional optional arguments.
Job = Callable[..., DataFrame]
_PREFIX = "run_"


def get_all_jobs() -> dict[str, Job]:
    """Return all batch and streaming jobs, keyed by name."""
    return discover_jobs(plans, streaming)


def discover_jobs(*packages: ModuleType) -> dict[str, Job]:
    """Return the jobs defined in the given packages, keyed by name."""
    jobs = {}
    for package in packages:
        for module_info in pkgutil.walk_packages(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if name.startswith(_PREFIX) and member.__module__ == module_info.name:
                    jobs[name.removeprefix(_PREFIX)] = member
    return dict(sorted(jobs.items()))


def load_reference_sql(job: Job) -> str | None:
    """Load the DuckDB reference query next to the job's module, or return None if it is missing."""
    sql_file = (
        resources.files(job.__module__) / f"{job.__name__.removeprefix(_PREFIX)}.sql"
    )
    return sql_file.read_text(encoding="utf-8") if sql_file.is_file() else None
