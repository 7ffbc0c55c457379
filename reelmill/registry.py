"""Registry of named queries: functions that take a SparkSession and a data directory and return a DataFrame."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from reelmill.plans.catalog import queries as catalog
from reelmill.plans.deliveries import queries as deliveries
from reelmill.plans.loadtests import queries as loadtests
from reelmill.plans.models import queries as models
from reelmill.plans.text import queries as text
from reelmill.plans.traffic import queries as traffic
from reelmill.streaming import queries as streaming

Query = Callable[..., DataFrame]


def _discover_queries(*modules: ModuleType) -> dict[str, Query]:
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


QUERIES = _discover_queries(
    catalog, deliveries, models, text, traffic, loadtests, streaming
)
STREAM_QUERIES = _discover_queries(streaming)
# Queries that write tables and take the output directory as a third argument.
JOBS = {
    name: query
    for name, query in QUERIES.items()
    if "folder" in inspect.signature(query).parameters
}
