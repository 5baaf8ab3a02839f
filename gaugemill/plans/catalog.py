"""Look up plans by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from gaugemill.plans import (
    archive,
    estate,
    index,
    ingest,
    learning,
    live,
    rollups,
    series,
    summaries,
)

_PLAN_MODULES = (
    summaries,
    ingest,
    rollups,
    archive,
    index,
    estate,
    series,
    live,
    learning,
)


def all_plans() -> dict[str, Callable[..., DataFrame]]:
    """Return all plans, keyed by function name."""
    return {
        name: plan
        for module in _PLAN_MODULES
        for name, plan in inspect.getmembers(module, inspect.isfunction)
        if plan.__module__ == module.__name__ and not name.startswith("_")
    }
