"""Queries that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.staging import repartition_across_cores
from reelmill.plans.catalog.cleaning import standardize_and_clean, standardize
from reelmill.plans.catalog.history import CRAWL_COLUMNS, get_latest_records
from reelmill.plans.models import (
    column_roles,
    genres,
    labels,
    ratings,
    recommendations,
    segments,
)
from reelmill.sources.tables import read_table


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")


def rating_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a rating for every movie with a title, so that unrated movies need not be dropped."""
    return ratings.impute_ratings(
        standardize(_read_raw_movies(spark, data_dir), keep=["row_id"])
    )


def genre_imputation_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict genres from plot summaries to impute those that cleaning defaulted to 'Unknown'."""
    return genres.impute_genres(
        standardize_and_clean(
            repartition_across_cores(_read_raw_movies(spark, data_dir)),
            keep=["row_id", "summary"],
        )
    )


def movie_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster movies into eight segments by rating, age and popularity, such as classics and obscure new releases."""
    return segments.segment_movies(
        standardize_and_clean(_read_raw_movies(spark, data_dir), keep=["row_id"])
    )


def genre_label_unification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each genre label to its canonical label across language, case and spelling variants."""
    return labels.build_canonical_label_mapping(
        standardize_and_clean(_read_raw_movies(spark, data_dir), keep=["summary"])
    )


def unified_genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize genres with synonymous labels merged, counting each movie once per genre."""
    return labels.summarize_canonical_genres(
        standardize_and_clean(_read_raw_movies(spark, data_dir), keep=["summary"])
    )


def column_role_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """The title, rating and other columns of delivered files, proposed from their values."""
    return column_roles.infer_column_roles(read_table(spark, data_dir, "catalog_files"))


def movie_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each movie, recommend up to five others with a similar plot summary."""
    movies = standardize_and_clean(
        _read_raw_movies(spark, data_dir), keep=[*CRAWL_COLUMNS, "summary"]
    )
    return recommendations.find_similar_movies(
        get_latest_records(movies, keep=["summary"], fields=["movie_id"])
    )
