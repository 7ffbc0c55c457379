"""Temporary views over the cleaned catalog for ad hoc Spark SQL queries."""

from pyspark.sql import DataFrame

from reelmill.plans.catalog.cleaning import explode_genres


def create_views(movies: DataFrame) -> None:
    """Register the temporary views ``movies`` and ``movie_genres`` (one row per movie and ``genre``)."""
    movies.createOrReplaceTempView("movies")
    explode_genres(movies).createOrReplaceTempView("movie_genres")
