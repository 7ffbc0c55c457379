"""Latest records and rating history across crawls. Requires cleaned movies with ``row_id`` and ``crawled_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by

from reelmill.operators.ordered_groups import (
    OrderedGroups,
    group_sum,
    last_before,
    next_value,
    running_sum,
)
from reelmill.operators.ranking import get_latest_per_key
from reelmill.plans.catalog.cleaning import has_usable_id
from reelmill.plans.catalog.mapping import FIELDS

CRAWL_COLUMNS = ("crawled_at", "row_id")


def get_latest_records(
    movies: DataFrame, keep: Sequence[str] = (), fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Return the most recently crawled record per movie id, with its ``keep`` columns and a record count.

    All ``fields`` are shuffled, even if the caller drops them later; they must include ``movie_id``.
    """
    records = movies.where(has_usable_id()).select(*fields, *CRAWL_COLUMNS, *keep)
    # The ordering columns are shuffled anyway. Aggregating them separately keeps them out of the record
    # and lets Spark prune the unused ones.
    max_aggs = {name: F.max(name) for name in CRAWL_COLUMNS}
    latest = get_latest_per_key(
        records, ["movie_id"], CRAWL_COLUMNS, **max_aggs, record_count=count("*")
    )
    return latest.select(
        "movie_id", *records.drop("movie_id", "row_id").columns, "record_count"
    )


def build_rating_history(movies: DataFrame) -> DataFrame:
    """Build an SCD Type 2 rating history per movie. Reverting to an earlier rating starts a new period.

    Records of a movie with the same ``crawled_at`` are deduplicated to the last ingested (highest ``row_id``).
    """
    observations = (
        movies.where(has_usable_id() & col("crawled_at").isNotNull())
        .groupBy("movie_id", "crawled_at")
        .agg(max_by("rating", "row_id").alias("rating"))
    )
    one = lit(1)
    position = col("position")
    crawled_at = col("crawled_at")
    period_starts = (
        OrderedGroups.of(observations, "movie_id", ["crawled_at"])
        .with_measures(
            position=running_sum(one),
            total=group_sum(one),
            previous=last_before(col("rating")),
        )
        .where(~col("rating").eqNullSafe(col("previous")))
        .with_measures(
            period_no=running_sum(one),
            valid_to=next_value(crawled_at),
            next_start=next_value(position),
        )
    )
    return period_starts.rows.select(
        "movie_id",
        col("period_no").cast("int"),
        "rating",
        crawled_at.alias("valid_from"),
        "valid_to",
        (coalesce("next_start", col("total") + 1) - position).alias("observations"),
    )
