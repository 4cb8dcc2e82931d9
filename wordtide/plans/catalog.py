"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from wordtide.plans import (
    audits,
    counting,
    delivery,
    estimates,
    routing,
    stored_tables,
    text,
    user_functions,
    vocabulary,
    windows,
)

Plan = Callable[[SparkSession, str], DataFrame]

PLAN_MODULES = (
    audits,
    counting,
    delivery,
    estimates,
    routing,
    stored_tables,
    text,
    user_functions,
    vocabulary,
    windows,
)


def get_all_plans() -> dict[str, Plan]:
    """Return all plans that run on a capture, keyed by name."""
    return discover_plans(*PLAN_MODULES)


def discover_plans(*modules: ModuleType) -> dict[str, Plan]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(plan: Plan) -> str | None:
    """Return the plan's DuckDB reference query, or ``None`` if it has no SQL equivalent."""
    return getattr(inspect.getmodule(plan), f"{plan.__name__.upper()}_SQL", None)
