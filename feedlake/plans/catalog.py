"""Query discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from feedlake.plans import (
    activity,
    audits,
    combat,
    compaction,
    feed,
    health,
    ingest,
    live,
    predictions,
    territory,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOBS = (ingest, compaction, upkeep, live)
_ANALYSES = (feed, health, audits, activity, combat, territory, predictions)


def named_queries() -> dict[str, Query]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: query
        for module in (*_JOBS, *_ANALYSES)
        for name, query in inspect.getmembers(module, inspect.isfunction)
        if query.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for a query, or None if it is not defined."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
