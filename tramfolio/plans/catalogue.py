"""Registry of all jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from tramfolio.plans.papers import corpus, indexing, live, lookups
from tramfolio.plans.papers import steps as paper_steps
from tramfolio.plans.transit import (
    loads,
    models,
    network,
    operations,
    quality,
    questions,
    streams,
)
from tramfolio.plans.transit import steps as transit_steps

Job = Callable[..., DataFrame]

_TRANSIT_MODULES = (
    loads,
    quality,
    transit_steps,
    questions,
    operations,
    network,
    models,
    streams,
)
_PAPER_MODULES = (indexing, paper_steps, lookups, corpus, live)

JOBS: dict[str, Job] = {
    name: member
    for module in (*_TRANSIT_MODULES, *_PAPER_MODULES)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}
