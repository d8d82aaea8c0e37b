"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from heatledger.plans import (
    comfort,
    estimates,
    heat_use,
    intake,
    live,
    publishing,
    quality,
    savings,
    silo,
    steps,
)

_MODULES = (
    savings,
    silo,
    comfort,
    heat_use,
    quality,
    intake,
    publishing,
    live,
    estimates,
    steps,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in _MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
