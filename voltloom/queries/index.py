"""Registry of all ready-to-run queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from voltloom.queries import (
    asked,
    bills,
    by_name,
    dashboard,
    interruptions,
    layers,
    learned,
    live,
    loading,
    metering,
    quality,
)

MODULES = (
    layers,
    by_name,
    dashboard,
    bills,
    interruptions,
    loading,
    metering,
    quality,
    live,
    learned,
    asked,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
