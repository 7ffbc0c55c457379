"""Genre co-occurrence and keyword analysis. The 'Unknown' genre is excluded."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    posexplode,
    size,
)

from reelmill.functions.genres import known_genres
from reelmill.functions.text import words
from reelmill.operators.itemsets import frequent_itemsets
from reelmill.operators.ranking import get_top_n_per_group
from reelmill.operators.staging import checkpointed


def compute_genre_pair_stats(movies: DataFrame) -> DataFrame:
    """Compute the movie count, average rating and lift for each pair of co-occurring genres.

    Pairs are generated once per distinct genre set rather than once per movie.
    """
    genre_sets = _aggregate_genre_sets(movies)
    exploded_genres = genre_sets.select(
        "*", posexplode("items").alias("index", "genre_a")
    )
    pairs = (
        exploded_genres.withColumn(
            "genre_b", explode(F.slice("items", col("index") + 2, size("items")))
        )
        .groupBy("genre_a", "genre_b")
        .agg(
            F.sum("weight").alias("movie_count"),
            (F.sum("total") / F.sum("weight")).alias("avg_rating"),
        )
    )
    genre_counts = exploded_genres.groupBy("genre_a").agg(F.sum("weight"))
    total_movies = genre_sets.agg(F.sum("weight")).scalar()
    lift = col("movie_count") / col("size_a") * total_movies / col("size_b")
    return (
        pairs.join(genre_counts.toDF("genre_a", "size_a"), "genre_a")
        .join(genre_counts.toDF("genre_b", "size_b"), "genre_b")
        .select("genre_a", "genre_b", "movie_count", "avg_rating", lift.alias("lift"))
    )


def find_frequent_genre_sets(
    movies: DataFrame, inverse_support: int = 500, min_movies: int = 5
) -> DataFrame:
    """Find genre sets that occur in at least ``min_movies`` movies and ``1 / inverse_support`` of those with a genre."""
    genre_sets = _aggregate_genre_sets(movies)
    total_movies = genre_sets.agg(F.sum("weight")).first()[0] or 0
    return frequent_itemsets(
        genre_sets, max(min_movies, math.ceil(total_movies / inverse_support))
    ).select(
        array_join("items", "/").alias("genre_set"),
        size("items").alias("set_size"),
        col("weight").alias("movie_count"),
        (col("total") / col("weight")).alias("avg_rating"),
    )


def genre_keywords(movies: DataFrame, n: int = 10, min_movies: int = 2) -> DataFrame:
    """Extract the top ``n`` keywords from ``summary`` for each genre.

    A word's score is its document frequency in the genre, times the genre's share of its overall document frequency.
    """
    # Append a null genre to compute each word's overall document frequency in the same pass.
    genres = array_append(known_genres(col("genres")), lit(None).cast("string"))
    doc_frequencies = (
        movies.where(col("summary").isNotNull())
        .withColumn("genres", genres)
        .select("genres", explode(array_distinct(words(col("summary")))).alias("word"))
        .select(explode_outer("genres").alias("genre"), "word")
        .groupBy("genre", "word")
        .agg(count("*").alias("genre_movies"))
        .where(col("genre_movies") >= min_movies)
    )
    # Each word now has at most one row per genre, so common words do not skew the window.
    scored = (
        doc_frequencies.withColumn(
            "all_movies", F.max("genre_movies").over(Window.partitionBy("word"))
        )
        .where(col("genre").isNotNull())
        .withColumn("keyword_score", F.pow("genre_movies", 2) / col("all_movies"))
    )
    top_keywords = get_top_n_per_group(
        scored, "genre", [desc("keyword_score"), "word"], n, "word_rank"
    )
    return top_keywords.select(
        "genre", "word_rank", "word", "genre_movies", "all_movies", "keyword_score"
    )


def _aggregate_genre_sets(movies: DataFrame) -> DataFrame:
    """Return each distinct non-empty genre set with its movie count (``weight``) and rating sum (``total``)."""
    genre_sets = movies.groupBy(known_genres(col("genres")).alias("items")).agg(
        count("*").alias("weight"), F.sum("rating").alias("total")
    )
    return checkpointed(genre_sets).where(size("items") > 0)
