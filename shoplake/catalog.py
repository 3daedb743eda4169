"""Registry of built-in queries. Each takes a SparkSession and a snapshot directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from shoplake.analytics import queries as analytics
from shoplake.ingestion import queries as ingestion
from shoplake.learning import queries as learning
from shoplake.models import queries as models
from shoplake.plans import queries as plans
from shoplake.quality import queries as quality
from shoplake.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

# Every public function defined in a package's `queries` module is registered as a query.
QUERIES: dict[str, Query] = {
    name: function
    for module in (ingestion, models, plans, quality, streaming, analytics, learning)
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_summary(name: str) -> str:
    """Return the first line of the query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_time_parameter(name: str) -> str | None:
    """Return the name of the query's split, cutoff or as-of time parameter, or None if it has none."""
    parameters = inspect.signature(QUERIES[name]).parameters.values()
    return next(
        (
            parameter.name
            for parameter in parameters
            if parameter.annotation is datetime
        ),
        None,
    )
