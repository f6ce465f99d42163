"""Named queries: each takes a SparkSession and a folder of input tables and returns a DataFrame.

Queries that write data do so in a new folder under ``spark.checkpoint.dir`` and return the data
read back from it; inputs are never modified. Streaming queries process all available input and
then stop. ``python -m roomtide`` runs the same jobs against a persistent warehouse.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from roomtide.queries import (
    alerts,
    calendar,
    ingest,
    learning,
    live,
    master_data,
    predictions,
    profiles,
    readings,
)

_QUERY_MODULES = (
    ingest,
    readings,
    alerts,
    predictions,
    live,
    calendar,
    master_data,
    learning,
    profiles,
)


def get_named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
