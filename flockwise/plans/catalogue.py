"""Registry for looking up the predefined jobs by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from flockwise.plans import (
    charts,
    distances,
    evaluation,
    files,
    fitting,
    labelling,
    monitoring,
    preparation,
    seeding,
    segments,
    selection,
    stored,
    streams,
    variants,
)

JOB_MODULES = (
    files,
    preparation,
    seeding,
    fitting,
    selection,
    variants,
    segments,
    labelling,
    distances,
    evaluation,
    monitoring,
    charts,
    stored,
    streams,
)


def get_all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the job modules, keyed by name."""
    return {
        name: job
        for module in JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }
