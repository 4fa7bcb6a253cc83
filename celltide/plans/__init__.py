"""Predefined queries over a dataset folder. Each takes ``(spark, folder)`` and returns a DataFrame.

The queries apply the operators, streams and jobs to the tables of
:class:`celltide.sources.dataset.Dataset`. The dataset folder is never modified. Anything a query
writes goes to a new subfolder of the cluster's shared folder.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from celltide.plans import behavior, delivery, readings

Query = Callable[[SparkSession, str], DataFrame]


def catalog() -> dict[str, Query]:
    """Return all query functions, keyed by name."""
    return {
        name: function
        for module in (behavior, delivery, readings)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }
