"""Discover queries: public functions that take ``(spark, folder)`` and return a DataFrame."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable, Iterator
from functools import cache
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from windrow import jobs, models, plans, streaming

Query = Callable[[SparkSession, str], DataFrame]


@cache
def queries() -> dict[str, Query]:
    """Return all queries keyed by name, in package order."""
    return {
        name: function
        for module in _import_modules(streaming, jobs, plans, models)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and _is_query(function)
    }


def _import_modules(*packages: ModuleType) -> Iterator[ModuleType]:
    for package in packages:
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            yield importlib.import_module(module.name)


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "folder"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_query_params and signature.return_annotation is DataFrame
