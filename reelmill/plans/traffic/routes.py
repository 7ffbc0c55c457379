"""Column expressions for parsing the request log. Rows with the same ``request_id`` are duplicates."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, substr, when

# Requests take effect in this order, regardless of when they were logged.
REQUEST_ORDER = ("ts", "request_id")

# Service routes.
_PING_PATH = "/api/ping"
_COUNT_PATH = "/api/count"
_KEY_PREFIX = "/api/kv/"


def is_key_path() -> Column:
    """Return whether the path matches the key-value route with a non-empty key that contains no slash."""
    return (
        col("path").startswith(_KEY_PREFIX)
        & (requested_key() != "")
        & ~requested_key().contains("/")
    )


def requested_key() -> Column:
    """Extract the key from a path that satisfies ``is_key_path``."""
    return substr("path", lit(len(_KEY_PREFIX) + 1))


def endpoint() -> Column:
    """Classify the request as 'ping', 'count', 'kv' or 'other' by its exact path, regardless of HTTP method."""
    path = col("path")
    known_endpoint = (
        when(path == _PING_PATH, "ping")
        .when(path == _COUNT_PATH, "count")
        .when(is_key_path(), "kv")
    )
    return known_endpoint.otherwise("other")


def is_visit() -> Column:
    """Return whether the request increments the visit counter."""
    return (col("method") == "GET") & (col("path") == _COUNT_PATH)
