"""Daily history of the genre summary, updated incrementally without rereading earlier deliveries."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    col,
    count,
    first,
    greatest,
    lit,
    sqrt,
    try_divide,
    var_pop,
)

from reelmill.functions.numbers import round_half_up
from reelmill.plans.catalog.cleaning import standardize_and_clean, explode_genres
from reelmill.sources.store import Table, TableStore


def _pooled(moments: DataFrame) -> DataFrame:
    """Merge moments into one row per genre and day, centered on that row's mean for numerical stability."""
    row_count = col("size")
    daily_window = Window.partitionBy("genre", "crawl_day")
    delta = col("mean") - col("pooled_mean")
    return (
        moments.withColumn(
            "pooled_mean",
            F.sum(row_count * col("mean")).over(daily_window)
            / F.sum(row_count).over(daily_window),
        )
        .groupBy("genre", "crawl_day")
        .agg(
            F.sum(row_count).alias("size"),
            first("pooled_mean").alias("mean"),
            F.sum(col("squared_deviations") + row_count * delta * delta).alias(
                "squared_deviations"
            ),
        )
    )


DAILY_MOMENTS_TABLE = Table(
    "daily_moments",
    "genre string, crawl_day date, size bigint, mean double, squared_deviations double",
    _pooled,
)
HISTORY_TABLE = Table(
    "genre_history",
    "genre string, crawl_day date, new_rows bigint, movie_count bigint, avg_rating double, std_rating double",
)


def apply_delivery(store: TableStore, delivery_id: str, raw_movies: DataFrame) -> bool:
    """Clean the raw rows and merge them into the stored history. Requires a ``crawled_at`` column.

    Idempotent: returns False and makes no changes if ``delivery_id`` has already been applied.
    """
    source = f"delivery/{delivery_id}"
    if store.has_applied(source):
        return False
    moments = (
        explode_genres(standardize_and_clean(raw_movies, keep=["crawled_at"]))
        .groupBy("genre", col("crawled_at").try_cast("date").alias("crawl_day"))
        .agg(
            count("*").alias("size"),
            avg("rating").alias("mean"),
            (var_pop("rating") * count("*")).alias("squared_deviations"),
        )
    )
    store.add(DAILY_MOMENTS_TABLE, moments)
    store.replace(
        HISTORY_TABLE, _compute_cumulative_stats(store.read(DAILY_MOMENTS_TABLE))
    )
    store.commit(source)
    return True


def read_history(store: TableStore) -> DataFrame:
    """Read the new row count and cumulative statistics for each genre and crawl day.

    Rows without a crawl timestamp are treated as older than all others.
    """
    return store.read(HISTORY_TABLE)


def _compute_cumulative_stats(moments: DataFrame) -> DataFrame:
    """Compute cumulative rating statistics per genre. The window has one row per day, regardless of genre size."""
    cumulative_window = Window.partitionBy("genre").orderBy(
        asc_nulls_first("crawl_day")
    )
    row_count = col("size")
    delta = col("mean") - col("first_mean")
    total_count = F.sum(row_count).over(cumulative_window)
    delta_sum = F.sum(row_count * delta).over(cumulative_window)
    sum_squares = F.sum(col("squared_deviations") + row_count * delta * delta).over(
        cumulative_window
    )
    variance = try_divide(
        greatest(sum_squares - delta_sum * delta_sum / total_count, lit(0.0)),
        total_count - 1,
    )
    return (
        moments.withColumn("first_mean", first("mean").over(cumulative_window))
        .select(
            "genre",
            "crawl_day",
            row_count.alias("new_rows"),
            total_count.alias("movie_count"),
            round_half_up(col("first_mean") + delta_sum / total_count).alias(
                "avg_rating"
            ),
            round_half_up(sqrt(variance)).alias("std_rating"),
        )
        .where(col("crawl_day").isNotNull())
    )
