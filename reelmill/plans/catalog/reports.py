"""Standard reports on the cleaned movies."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    asc_nulls_last,
    avg,
    coalesce,
    col,
    desc,
    first,
    lit,
    monotonically_increasing_id,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from reelmill.functions.numbers import round_half_up
from reelmill.operators.lookup import LookupTable
from reelmill.operators.ranking import get_top_n_per_group
from reelmill.operators.sketches import approx_quantiles
from reelmill.plans.catalog.cleaning import explode_genres, has_release_year

TIE_BREAKERS = ("movie_id", "title", "year", "genres", "votes")


def ranking_order(*tie_breakers: str) -> list[Column]:
    """Return the shared sort order: rating and votes descending, then ``tie_breakers`` ascending with nulls last."""
    return [
        desc("rating"),
        coalesce("votes", lit(0)).desc(),
        *map(asc_nulls_last, tie_breakers),
    ]


def compute_genre_averages(movies: DataFrame) -> DataFrame:
    """Compute the row count and unrounded mean rating per genre, highest mean first."""
    return (
        explode_genres(movies)
        .groupBy("genre")
        .agg(F.count("*").alias("movie_count"), avg("rating").alias("avg_rating"))
        .orderBy(desc("avg_rating"), "genre")
    )


def genre_summary(movies: DataFrame, min_count: int = 1) -> DataFrame:
    """Compute the row count, mean rating and sample standard deviation per genre, highest mean first."""
    return (
        explode_genres(movies)
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            round_half_up(avg("rating")).alias("avg_rating"),
            round_half_up(stddev_samp("rating")).alias("std_rating"),
        )
        .where(col("movie_count") >= min_count)
        .orderBy(desc("avg_rating"), desc("movie_count"), "genre")
    )


def summarize_histogram(histogram: DataFrame) -> DataFrame:
    """Compute the ``genre_summary`` metrics from a histogram of ``genre``, ``rating`` and ``count``."""
    count = col("count")
    deviation = col("rating") - col("mean")
    genre_means = histogram.groupBy("genre").agg(
        (F.sum(count * col("rating")) / F.sum(count)).alias("mean")
    )
    variance = try_divide(F.sum(count * deviation * deviation), F.sum(count) - 1)
    return (
        LookupTable(genre_means, ["genre"])
        .join_onto(histogram)
        .groupBy("genre")
        .agg(
            F.sum(count).alias("movie_count"),
            round_half_up(first("mean")).alias("avg_rating"),
            round_half_up(sqrt(variance)).alias("std_rating"),
        )
    )


def top_movies(movies: DataFrame, count: int = 10) -> DataFrame:
    """Return the highest-rated movies, breaking ties by vote count."""
    top_rated = movies.orderBy(*ranking_order(*TIE_BREAKERS)).limit(count)
    return top_rated.select("movie_id", "title", "rating", "year", "genres", "votes")


def year_trend(movies: DataFrame) -> DataFrame:
    """Compute the movie count and the mean and lower median rating per release year.

    The median uses a quantile sketch and is exact for years with fewer than 5000 movies.
    """
    return (
        movies.where(has_release_year())
        .groupBy("year")
        .agg(
            F.count("*").alias("movie_count"),
            round_half_up(avg("rating")).alias("avg_rating"),
            round_half_up(approx_quantiles(col("rating"), [0.5])[0]).alias(
                "median_rating"
            ),
        )
        .orderBy("year")
    )


def genre_leaders(movies: DataFrame, count: int = 3) -> DataFrame:
    """Return the top ``count`` movies per genre, with the genre's movie count and mean rating.

    The genre aggregation also computes a lower bound on the top ratings, used to prune rows before sorting.
    Each genre is split into ``count`` buckets, and at least ``count`` rows reach the smallest bucket maximum.
    If a bucket is empty, the genre is not pruned.
    """
    movie_genres = explode_genres(movies)
    bucket_maxima = [
        F.max(when(col("lane") == bucket, col("rating")).otherwise(-math.inf))
        for bucket in range(count)
    ]
    genre_stats = (
        movie_genres.withColumn("lane", monotonically_increasing_id() % count)
        .groupBy("genre")
        .agg(
            F.count("*").alias("genre_movie_count"),
            round_half_up(avg("rating")).alias("genre_avg_rating"),
            array_min(array(*bucket_maxima)).alias("qualifying_rating"),
        )
    )
    candidates = (
        LookupTable(genre_stats, ["genre"])
        .join_onto(movie_genres)
        .where(col("rating") >= col("qualifying_rating"))
    )
    return (
        get_top_n_per_group(
            candidates,
            "genre",
            ranking_order("movie_id", "title", "year"),
            count,
            "rank_in_genre",
        )
        .select(
            "genre",
            "rank_in_genre",
            "title",
            "rating",
            "year",
            "genre_movie_count",
            "genre_avg_rating",
        )
        .orderBy("genre", "rank_in_genre")
    )
