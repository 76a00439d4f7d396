"""Look up predefined queries and their DuckDB reference SQL by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from closebell.queries import (
    features,
    indicators,
    ingest,
    lake,
    market,
    models,
    quality,
    relations,
    reports,
    signal_studies,
    sketches,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

DAILY_JOB_MODULES = (ingest, indicators, features, reports, lake, streams)
ANALYSIS_MODULES = (quality, market, signal_studies, relations, sketches, models)


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*DAILY_JOB_MODULES, *ANALYSIS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_reference_sql(query: Query) -> str | None:
    """Return the DuckDB reference SQL for ``query``, or ``None`` if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
