"""Every job and report as a function of `(spark, data_dir)`, for ad hoc use on a directory of Parquet tables.

The input directory is never modified. Jobs that write tables use a scratch store in the shared checkpoint
directory and return what they wrote. Each `*_sql` module implements the matching module's queries in plain
DuckDB SQL, which the tests use as a reference.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from postingflow.queries import (
    alerts,
    dashboard,
    employers,
    enrichment,
    feeds,
    history,
    ingestion,
    market,
    postings,
    stored,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feeds,
    postings,
    ingestion,
    stored,
    alerts,
    dashboard,
    employers,
    market,
    history,
    enrichment,
    streams,
)


def catalog() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
