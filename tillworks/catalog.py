"""Registry of built-in queries by name. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillworks.analytics import queries as analytics
from tillworks.generation import queries as generation
from tillworks.maintenance import queries as maintenance
from tillworks.mining import queries as mining
from tillworks.models import queries as models
from tillworks.plans import queries as plans
from tillworks.quality import queries as quality
from tillworks.streaming import queries as streaming

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        analytics,
        generation,
        maintenance,
        mining,
        models,
        plans,
        quality,
        streaming,
    )
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def describe_queries() -> str:
    """Return the name and description of each query, one per line."""
    width = max(map(len, QUERIES))
    return "\n".join(
        f"{name:{width}}  {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )
