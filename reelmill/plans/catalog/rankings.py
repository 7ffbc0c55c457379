"""Global and per-genre movie rankings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, desc, explode, lit, when

from reelmill.operators.lookup import LookupTable
from reelmill.operators.ordered_groups import OrderedGroups, group_sum, running_sum
from reelmill.operators.ranking import get_top_n, with_global_row_number
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.cleaning import explode_distinct_genres
from reelmill.plans.catalog.decades import genre_and_decade_factors, split_factor
from reelmill.plans.catalog.reports import TIE_BREAKERS, ranking_order


def get_top_by_weighted_rating(
    movies: DataFrame, count: int = 100, prior_votes: int = 1000
) -> DataFrame:
    """Return the top movies by Bayesian average, using the global mean as a prior with weight ``prior_votes``."""
    votes = coalesce("votes", lit(0))
    weight = votes.cast("double")
    mean_rating = movies.agg(avg("rating")).scalar()
    weighted_rating = (weight * col("rating") + prior_votes * mean_rating) / (
        weight + prior_votes
    )
    scored = movies.select(
        "movie_id",
        "title",
        "rating",
        "year",
        "votes",
        weighted_rating.alias("weighted_rating"),
    )
    top_rated = get_top_n(
        scored,
        [desc("weighted_rating"), votes.desc(), "movie_id"],
        count,
        "overall_rank",
    )
    return top_rated.select("overall_rank", *scored.columns)


def rank_all_movies(movies: DataFrame) -> DataFrame:
    """Assign each movie a consecutive ``overall_rank`` in ``top_movies`` order. Requires a ``row_id`` column."""
    ranked = with_global_row_number(
        movies, ranking_order(*TIE_BREAKERS, "row_id"), "overall_rank"
    )
    return ranked.select(
        "overall_rank", "row_id", "movie_id", "title", "rating", "votes"
    )


def rank_within_genres(movies: DataFrame) -> DataFrame:
    """Compute the rank, percentile and genre mean for each movie and genre. Requires a ``row_id`` column.

    All three metrics depend only on genre and rating, so they are computed on a (genre, rating) histogram
    and joined back. This avoids sorting the movies of a large genre.
    """
    movie_genres = explode_distinct_genres(movies).select("row_id", "genre", "rating")
    count = col("count")
    histogram = OrderedGroups.of(
        movie_genres.groupBy("genre", "rating").count(), "genre", ["rating"]
    ).with_measures(
        at_or_below=running_sum(count),
        size=group_sum(count),
        rating_sum=group_sum(count * col("rating")),
    )
    genre_ranks = histogram.rows.selectExpr(
        "genre",
        "rating",
        "size - at_or_below + 1 AS rank_in_genre",
        "at_or_below / size AS share_at_or_below",
        "rating_sum / size AS genre_avg_rating",
    )
    return (
        LookupTable(genre_ranks, ["genre", "rating"])
        .join_onto(movie_genres)
        .select("row_id", *genre_ranks.columns)
    )


def compute_top_rated_concentration(
    movies: DataFrame, num_quantiles: int = 100
) -> DataFrame:
    """Compute the lift of each genre and decade among the top ``1 / num_quantiles`` of movies by rating.

    The rating threshold is exact and includes ties. Rating histograms per genre and per decade are built
    in a single pass; the decade histograms count each movie exactly once.
    """
    histogram = checkpointed(
        movies.withColumn("factor", explode(genre_and_decade_factors()))
        .groupBy("factor", "rating")
        .count()
        .select(*split_factor(col("factor")), "rating", "count")
    )
    count = col("count")
    rating_counts = (
        histogram.where(col("dimension") == "decade")
        .groupBy("dimension", "rating")
        .agg(F.sum(count).alias("count"))
        .withColumn("descending", -col("rating"))
    )
    threshold = (
        OrderedGroups.of(rating_counts, "dimension", ["descending"])
        .with_measures(at_or_above=running_sum(count), size=group_sum(count))
        .rows.where(col("at_or_above") * num_quantiles >= col("size"))
        .agg(
            F.max("rating").alias("rating"),
            F.min(col("at_or_above") / col("size")).alias("share"),
        )
        .first()
    )
    top_count = F.sum(when(col("rating") >= threshold.rating, count).otherwise(0))
    return histogram.groupBy("dimension", "label").agg(
        F.sum(count).alias("movie_count"),
        top_count.alias("top_count"),
        (top_count / F.sum(count) / threshold.share).alias("lift"),
    )
