"""Registry of plans by name, used by the CLI and the tests."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gramloom.plans import (
    approximate,
    builds,
    heldout,
    learned,
    models,
    serving,
    steps,
    streams,
    text,
    upkeep,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    builds,
    steps,
    text,
    upkeep,
    models,
    serving,
    heldout,
    streams,
    approximate,
    learned,
)

PLANS: dict[str, Plan] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def equivalent_sql(name: str) -> str | None:
    """Return the DuckDB query equivalent to the named plan, or None if it has none."""
    return getattr(inspect.getmodule(PLANS[name]), f"{name.upper()}_SQL", None)
