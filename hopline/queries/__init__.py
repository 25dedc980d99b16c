"""Predefined queries over a directory of Parquet tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write files use a
new directory under ``spark.checkpoint.dir`` and log its path. To choose the output location, call
the corresponding job in ``hopline.plans`` directly.

Each module has a companion ``*_sql`` module with equivalent DuckDB queries for the results that can
be expressed in SQL. The tests compare the two implementations.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return all queries by name: the public functions in this package's modules annotated to return a DataFrame."""
    modules = [
        importlib.import_module(module_info.name)
        for module_info in pkgutil.iter_modules(__path__, f"{__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is DataFrame
    }
