"""Job discovery and lookup of each job's equivalent SQL query."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

from tillcast.plans import (
    baselines,
    chains,
    comparisons,
    deliveries,
    diagnostics,
    direct,
    exploration,
    features,
    maintenance,
    monitoring,
    panels,
    records,
    scenarios,
    statistical,
    trees,
    windows,
)
from tillcast.streaming import reports, requests

Job = Callable[..., DataFrame]

JOB_MODULES = (
    deliveries,
    exploration,
    diagnostics,
    features,
    windows,
    baselines,
    statistical,
    trees,
    direct,
    comparisons,
    chains,
    scenarios,
    panels,
    monitoring,
    records,
    maintenance,
    reports,
    requests,
)


def discover_jobs() -> dict[str, Job]:
    """Return the public functions in `JOB_MODULES` whose first parameters are `spark` and `input_dir`, by name."""
    return {
        name: member
        for module in JOB_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "input_dir"]
    }


def get_equivalent_sql(job: Job) -> str | None:
    """Return the DuckDB query over the input tables that reproduces `job` with default settings, if one exists."""
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None
