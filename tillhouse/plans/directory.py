"""Registry of predefined queries, keyed by name, for the CLI."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans import (
    analytics,
    files,
    listings,
    models,
    quality,
    reports,
    streams,
    writes,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: query
    for module in (
        reports,
        analytics,
        quality,
        writes,
        listings,
        files,
        streams,
        models,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}
