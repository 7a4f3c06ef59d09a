"""All queries by name, for the command line."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from asset_triage.queries import (
    estimates,
    fieldwork,
    files,
    quality,
    ranking,
    stages,
    streams,
    upkeep,
    what_if,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ranking,
        files,
        upkeep,
        streams,
        quality,
        what_if,
        fieldwork,
        estimates,
        stages,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
