"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfrank.queries import (
    audits,
    collaborative,
    features,
    holdouts,
    ingestion,
    lists,
    models,
    quality,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingestion,
        collaborative,
        holdouts,
        features,
        models,
        lists,
        quality,
        upkeep,
        audits,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
