"""Helpers for logging small tables and job metrics."""

import logging
from collections.abc import Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, Observation


def log_rows(
    log: logging.Logger, title: str, df: DataFrame, limit: int = 10_000
) -> None:
    """Log a table at level INFO. If it has more than ``limit`` rows, the title says that the others are left out."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        title += f" (the first {limit} rows; the others are left out)"
    _log_table(log, title, rows[:limit], df.columns)


class ObservedMetrics:
    """Aggregate metrics collected during the first action on a DataFrame, avoiding an extra scan."""

    def __init__(self) -> None:
        self._observations: dict[str, Observation] = {}

    def watch(
        self, df: DataFrame, title: str, aggregates: Sequence[Column]
    ) -> DataFrame:
        """Return ``df`` with an observation attached for the given aggregates."""
        self._observations[title] = Observation()
        return df.observe(self._observations[title], *aggregates)

    def report(self, log: logging.Logger) -> None:
        """Log all metrics at INFO level. An action must already have run on each observed DataFrame."""
        for title, observation in self._observations.items():
            metrics = observation.get
            _log_table(log, title, [tuple(metrics.values())], list(metrics))


def _log_table(
    log: logging.Logger, title: str, rows: Sequence[tuple], columns: Sequence[str]
) -> None:
    table = pd.DataFrame(rows, columns=columns, dtype=object)
    log.info("%s\n%s", title, table.to_string(index=False, max_colwidth=200))
