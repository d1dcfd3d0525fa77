"""Registry of built-in queries and jobs."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tillroll import plans


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in the ``plans`` modules, keyed by name and ordered by module."""
    registry = {}
    for module_info in pkgutil.iter_modules(plans.__path__, f"{plans.__name__}."):
        for name, member in vars(import_module(module_info.name)).items():
            if (
                inspect.isfunction(member)
                and member.__module__ == module_info.name
                and name[0] != "_"
            ):
                registry[name] = member
    return registry


def get_query_summary(query: Callable[..., DataFrame]) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(query).splitlines()[0]
