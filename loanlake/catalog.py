"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

PACKAGES = (
    "operators",
    "plans",
    "analytics",
    "quality",
    "networks",
    "models",
    "streaming",
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of every package's ``queries`` module, keyed by name.

    Each function takes ``(spark, data_dir)``.
    """
    modules = (import_module(f"loanlake.{package}.queries") for package in PACKAGES)
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
