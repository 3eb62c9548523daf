"""Query registry. Each query takes a SparkSession and a directory of ``<table>.parquet`` tables."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = ("plans", "quality", "analytics", "streaming", "models")


def discover_queries(package: str) -> dict[str, Query]:
    """Return the public functions of a package's ``queries`` module, in definition order."""
    module = import_module(f"tillhouse.{package}.queries")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


QUERIES = {
    name: query
    for package in PACKAGES
    for name, query in discover_queries(package).items()
}
