"""Registry of built-in queries, keyed by name for the CLI."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from shelfspark.queries import (
    assortment,
    baskets,
    delisting,
    intake,
    learning,
    ledger,
    pricing,
    promotions,
    runs,
    structure,
)


def discover_queries(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = discover_queries(
    intake,
    structure,
    assortment,
    delisting,
    pricing,
    promotions,
    baskets,
    runs,
    ledger,
    learning,
)
