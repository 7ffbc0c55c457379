"""Approximate aggregates using Spark's mergeable sketches, whose size does not grow with the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)

# 2^14 registers give a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# A quantile's rank error is at most 1/10000 of the group size.
_QUANTILE_ACCURACY = 10_000
# A frequent-items sketch that tracks k items overcounts by less than 4/k of the input.
_OVERCOUNT_FACTOR = 4
_MERGE_BUCKETS = 256


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch.

    Values are hashed first because the sketch would otherwise ignore empty strings.
    """
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION)


def approx_quantiles(value: Column, probabilities: Sequence[float]) -> Column:
    """Aggregate to an array of approximate quantiles, each an actual input value, or null if there are no values."""
    return percentile_approx(value, list(probabilities), _QUANTILE_ACCURACY)


def find_frequent_items(df: DataFrame, column: str, inverse_support: int) -> DataFrame:
    """Find every value that accounts for at least ``1 / inverse_support`` of a column's non-null values.

    Returns the value, ``estimated_count`` and the exact ``total_count``. Estimates never undercount, and they
    overcount by less than half the threshold, so values just below the threshold may also be returned. The
    input is scanned once and only sketches are shuffled. They are merged in two stages, so no single task
    receives a sketch from every partition.
    """
    max_items_tracked = lit(2 * _OVERCOUNT_FACTOR * inverse_support)
    bucket_sketches = (
        df.where(col(column).isNotNull())
        .withColumn("lane", spark_partition_id() % _MERGE_BUCKETS)
        .groupBy("lane")
        .agg(
            call_function(
                "approx_top_k_accumulate", col(column), max_items_tracked
            ).alias("sketch"),
            count("*").alias("values"),
        )
    )
    # Merging zero sketches fails, so group by a constant: unlike a global aggregate, it yields no row on empty input.
    merged = bucket_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_items_tracked).alias(
            "sketch"
        ),
        F.sum("values").alias("total_count"),
    )
    estimates = call_function(
        "approx_top_k_estimate", col("sketch"), lit(2 * inverse_support)
    )
    return merged.select(
        inline(estimates).alias(column, "estimated_count"), "total_count"
    ).where(col("estimated_count") * inverse_support >= col("total_count"))
