"""Registry for looking up the predefined queries by name."""

from collections.abc import Callable
from inspect import isfunction

from pyspark.sql import DataFrame, SparkSession

from ledgerfold.queries import (
    analysis,
    audits,
    changes,
    detail,
    estimates,
    files,
    reports,
    streams,
    totals,
    uploads,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    reports,
    files,
    uploads,
    detail,
    totals,
    audits,
    analysis,
    changes,
    streams,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: query
        for module in QUERY_MODULES
        for name, query in vars(module).items()
        if isfunction(query)
        and query.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return query.__globals__.get(f"{query.__name__.upper()}_SQL")
