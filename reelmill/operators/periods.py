"""Trailing aggregates over a time series that has one row per period and may have gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, first, lit, sequence, struct, when


def with_trailing_sums(
    df: DataFrame, period_col: str, step: Column, num_periods: int, **sums: str
) -> DataFrame:
    """Add sums over the ``num_periods`` periods preceding each row, given as ``new_column="source_column"``.

    ``step`` is the interval between periods. A sum is null if none of those periods has a row, or if the row's
    period is null. Each row is exploded to the periods it contributes to, which avoids a global sort.
    """
    value_cols = [name for name in df.columns if name != period_col]
    is_current = col("_distance") == 0
    return (
        df.withColumn("_distance", explode(sequence(lit(0), lit(num_periods))))
        .where(is_current | col(period_col).isNotNull())
        .groupBy((col(period_col) + step * col("_distance")).alias(period_col))
        .agg(
            first(when(is_current, struct(*value_cols)), ignorenulls=True).alias(
                "_own"
            ),
            *[
                F.sum(when(~is_current, col(source_col))).alias(name)
                for name, source_col in sums.items()
            ],
        )
        .where(col("_own").isNotNull())
        .select(period_col, "_own.*", *sums)
    )
