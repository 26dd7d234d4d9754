"""Predefined queries that run the jobs and reports on a dataset of recorded traffic.

Every query takes a SparkSession and the dataset directory, and returns a DataFrame. The dataset
is never modified. Queries that load or rewrite a table do so in an isolated workspace.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from driftline.queries import (
    comparing,
    flattening,
    ingestion,
    monitoring,
    profiling,
    records,
    recovery,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return the public functions of this package's query modules, keyed by name."""
    modules = (
        ingestion,
        recovery,
        monitoring,
        records,
        flattening,
        profiling,
        comparing,
        upkeep,
    )
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
