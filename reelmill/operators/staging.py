"""Helpers for materializing intermediate results and improving parallelism.

Materialized results are stored in the shared folder, so they survive executor loss.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, explode

from reelmill.sources.files import new_work_folder, get_shared_folder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Options for ``written`` that trade a little CPU time for smaller files.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def written(rows: DataFrame, options: Mapping[str, str] | None = None) -> DataFrame:
    """Materialize the DataFrame as Parquet with the given write ``options`` and read it back.

    Use this for iterative self-joins. A checkpoint inherits its plan's size estimate, and multiplying those
    estimates on every iteration soon makes planning slower than execution.
    """
    path = new_work_folder(rows.sparkSession, "stage")
    rows.write.options(**(options or {})).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Temporarily configure the session to delete each action's shuffle files as soon as it finishes.

    By default they remain until the driver runs garbage collection, so they accumulate in multi-step jobs.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def with_column_evaluated_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column without re-evaluating it in downstream filters.

    The optimizer inlines a regular column's expression into every filter on it, but does not inline generators.
    """
    return rows.withColumn(name, explode(array(value)))


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition a freshly read input evenly across all cores before expensive per-row work.

    A small input has few row groups, so most of its partitions may be empty. Large inputs are not shuffled.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(num_cores)
        if rows.rdd.getNumPartitions() < 2 * num_cores
        else rows
    )


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Run a Spark action on a few items concurrently, one thread each, so stragglers do not leave cores idle."""
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
