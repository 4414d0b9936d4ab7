"""Query discovery by name."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from sitecast import plans

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in each subpackage's ``queries`` module, keyed by name."""
    subpackages = (
        module_info.name
        for module_info in pkgutil.iter_modules(plans.__path__)
        if module_info.ispkg
    )
    modules = (
        import_module(f"{plans.__name__}.{subpackage}.queries")
        for subpackage in subpackages
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
