"""Top-N selection, deduplication by key and global row numbering."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    max_by,
    monotonically_increasing_id,
    shiftright,
    struct,
)

from reelmill.operators.staging import checkpointed

SortOrder = Sequence[Column | str]

# monotonically_increasing_id stores the row index in the lower 33 bits and the partition id in the upper bits.
_PARTITION_SHIFT = 33


def get_top_n(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, numbered from 1 in ``rank_col``, without sorting the full input."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_by)))
    )


def get_top_n_per_group(
    df: DataFrame,
    group_key: str | list[str],
    order_by: SortOrder,
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit in each task before the shuffle, so a hot key shuffles at most ``n`` rows per task.
    This applies for ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default).
    """
    row_number = F.row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, /, **aggregates: Column
) -> DataFrame:
    """Return the latest row for each key by ``order_by`` (nulls sort lowest), plus any per-key ``aggregates``.

    Uses an aggregation instead of a window, so each task shuffles only one row per key. An aggregate with the
    same name as an input column replaces that column.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    latest = max_by(struct(*value_cols), struct(*order_by)).alias("_latest")
    agg_cols = [expr.alias(name) for name, expr in aggregates.items()]
    return (
        df.groupBy(*keys).agg(latest, *agg_cols).select(*keys, "_latest.*", *aggregates)
    )


def with_global_row_number(
    df: DataFrame,
    order_by: SortOrder,
    row_number_col: str,
    keep: Callable[[DataFrame], DataFrame] = checkpointed,
) -> DataFrame:
    """Sort all rows and number them consecutively from 1 in ``row_number_col``.

    After a distributed sort, each partition numbers its own rows, offset by the sizes of the preceding partitions.
    Only one count per partition is collected. ``keep`` materializes the sorted rows so they are computed once.
    """
    sorted_df = keep(
        df.orderBy(*order_by).withColumn("_serial", monotonically_increasing_id())
    )
    partition_id = shiftright("_serial", _PARTITION_SHIFT).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(index, 0)
            for index in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    offset = F.expr(f"array({', '.join(map(str, offsets))})")[partition_id]
    index_in_partition = col("_serial") % (1 << _PARTITION_SHIFT)
    return sorted_df.withColumn(row_number_col, offset + index_in_partition).drop(
        "_serial"
    )
