"""Per-genre distribution statistics for ratings and votes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    inline,
    lit,
    log1p,
    posexplode,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from reelmill.functions.genres import distinct_genres
from reelmill.operators.lookup import LookupTable
from reelmill.operators.ordered_groups import OrderedGroups, group_sum, running_sum
from reelmill.operators.sketches import approx_quantiles
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.cleaning import explode_distinct_genres, explode_genres

_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p99": 0.99}


def compute_rating_confidence_intervals(
    movies: DataFrame, z_score: float = 1.96, min_movies: int = 30
) -> DataFrame:
    """Compute a confidence interval for each genre's mean rating and compare it with the catalog mean."""
    # Count each movie towards the catalog mean under its first genre only, which avoids a second pass.
    first_genre_rating = when(col("position") == 0, col("rating"))
    genre_stats = checkpointed(
        movies.select(
            "rating",
            posexplode(distinct_genres(col("genres"))).alias("position", "genre"),
        )
        .groupBy("genre")
        .agg(
            F.count("*").alias("movie_count"),
            avg("rating").alias("avg_rating"),
            (z_score * stddev_samp("rating") / sqrt(F.count("*"))).alias("margin"),
            F.count(first_genre_rating).alias("own_movies"),
            F.sum(first_genre_rating).alias("own_ratings"),
        )
    )
    catalog_mean = genre_stats.agg(F.sum("own_ratings") / F.sum("own_movies")).scalar()
    ci_low = col("avg_rating") - col("margin")
    ci_high = col("avg_rating") + col("margin")
    verdict = (
        when(col("movie_count") < min_movies, "small_sample")
        .when(ci_low > catalog_mean, "above")
        .when(ci_high < catalog_mean, "below")
        .otherwise("unclear")
    )
    return genre_stats.select(
        "genre",
        "movie_count",
        "avg_rating",
        ci_low.alias("ci_low"),
        ci_high.alias("ci_high"),
        verdict.alias("verdict"),
    )


def compute_genre_quantiles(movies: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the 99th percentile of ratings and votes, one row per genre and measure."""

    def summarize_measure(measure: str) -> Column:
        quantiles = approx_quantiles(
            col(measure).cast("double"), list(_QUANTILES.values())
        )
        return struct(
            lit(measure).alias("measure"),
            F.count(measure).alias("value_count"),
            quantiles.alias("values"),
        )

    return (
        explode_genres(movies)
        .groupBy("genre")
        .agg(
            array(summarize_measure("rating"), summarize_measure("votes")).alias(
                "measures"
            )
        )
        .select("genre", inline("measures"))
        .withColumns(
            {name: col("values")[index] for index, name in enumerate(_QUANTILES)}
        )
        .drop("values")
    )


def compute_votes_rating_correlation(movies: DataFrame) -> DataFrame:
    """Compute the Pearson (rating vs. log votes) and Spearman (rating vs. votes) correlations per genre.

    Movies are pre-aggregated to counts per genre, rating and votes. Exact ranks come from running sums over
    the rating and vote histograms, which avoids sorting the individual movies of a large genre.
    """
    genre_rows = explode_distinct_genres(movies.where(col("votes").isNotNull()))
    joint_counts = checkpointed(genre_rows.groupBy("genre", "rating", "votes").count())
    count = col("count")
    value = col("centred_value")
    rank = col("centred_rank")

    rating_histogram = joint_counts.groupBy("genre", "rating").agg(
        F.sum(count).alias("count")
    )
    rating_lookup = LookupTable(
        _with_centred_value_and_rank(rating_histogram, "rating", col("rating")).drop(
            "count"
        ),
        ["genre", "rating"],
    )
    votes_histogram = (
        rating_lookup.join_onto(joint_counts)
        .groupBy("genre", "votes")
        .agg(
            F.sum(count).alias("count"),
            F.sum(count * value).alias("value_sum"),
            F.sum(count * value * value).alias("value_squares"),
            F.sum(count * rank).alias("rank_sum"),
            F.sum(count * rank * rank).alias("rank_squares"),
        )
    )

    def compute_correlation(
        centred_votes: Column, rating_sum_col: str, rating_squares_col: str
    ) -> Column:
        denominator = sqrt(F.sum(rating_squares_col)) * sqrt(
            F.sum(count * centred_votes * centred_votes)
        )
        return F.round(
            try_divide(F.sum(centred_votes * col(rating_sum_col)), denominator), 9
        )

    # Centred ranks are exact, so the Spearman correlation is null if and only if either variable is constant.
    spearman = compute_correlation(rank, "rank_sum", "rank_squares")
    pearson = when(
        spearman.isNotNull(), compute_correlation(value, "value_sum", "value_squares")
    )
    return (
        _with_centred_value_and_rank(votes_histogram, "votes", log1p("votes"))
        .groupBy("genre")
        .agg(
            F.sum(count).alias("movie_count"),
            pearson.alias("pearson"),
            spearman.alias("spearman"),
        )
    )


def _with_centred_value_and_rank(
    histogram: DataFrame, order_col: str, value: Column
) -> DataFrame:
    """Add ``value`` and the average rank by ``order_col``, each centred on its genre mean."""
    count = col("count")
    groups = OrderedGroups.of(histogram, "genre", [order_col]).with_measures(
        at_or_below=running_sum(count),
        size=group_sum(count),
        total=group_sum(count * value),
    )
    count_below = col("at_or_below") - count
    count_above = col("size") - col("at_or_below")
    return groups.rows.select(
        *histogram.columns,
        (value - col("total") / col("size")).alias("centred_value"),
        ((count_below - count_above) / 2).alias("centred_rank"),
    )
