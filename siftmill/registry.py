"""The ready-made queries by name. Each takes a session and a folder of extracts."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

AREAS = (
    "plans",
    "sources",
    "quality",
    "governance",
    "profiling",
    "analytics",
    "learning",
)


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every area's ``queries`` module."""
    modules = [import_module(f"siftmill.{area}.queries") for area in AREAS]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
