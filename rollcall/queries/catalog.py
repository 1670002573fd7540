"""Registry of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollcall.queries import (
    agenda,
    clubs,
    crawl,
    files,
    members,
    models,
    networks,
    pages,
    quality,
    report,
    streams,
    tables,
    upkeep,
)

_TABLE_AREAS = (pages, crawl, files, tables, upkeep, streams)
_ANALYSIS_AREAS = (quality, report, members, clubs, networks, agenda, models)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (*_TABLE_AREAS, *_ANALYSIS_AREAS)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(name: str) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
