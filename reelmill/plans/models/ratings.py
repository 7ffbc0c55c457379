"""Impute missing ratings for movies that cleaning would otherwise drop."""

import logging
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    log2,
    nanvl,
    sqrt,
)

from reelmill.operators.additive_effects import AdditiveModel, fit_additive_effects
from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.cleaning import FILL_DEFAULTS, has_required_fields
from reelmill.plans.catalog.decades import genre_and_decade_factors
from reelmill.plans.catalog.quality import RATING_RANGE
from reelmill.plans.models.holdout import has_role, row_role
from reelmill.reporting import log_rows

log = logging.getLogger(__name__)

_PREDICTORS = ("genres", "year", "votes")


def impute_ratings(standardized_movies: DataFrame) -> DataFrame:
    """Fit on training rows and return a ``predicted_rating`` for each standardized row with a title and ``row_id``."""
    movies = (
        standardized_movies.where(col("title").isNotNull())
        .fillna(FILL_DEFAULTS)
        .select(
            "row_id",
            row_role(has_required_fields(), col("row_id")),
            "rating",
            *_PREDICTORS
        )
        .withColumn("rating", nanvl("rating", lit(None)))
    )
    model = fit_rating_model(movies.where(has_role("train")))
    predictions = checkpointed(predict_ratings(model, movies))
    log_rows(
        log,
        "Rating model on test rows",
        _compute_test_errors(predictions, _get_baseline_rating(model)),
    )
    return predictions


def fit_rating_model(movies: DataFrame, penalty: float = 5.0) -> AdditiveModel:
    """Fit an additive model on cleaned movies, with one effect per genre, decade and log2 vote count bucket."""
    # Clip ratings so that out-of-range outliers do not bias all movies that share a factor with them.
    return fit_additive_effects(
        movies, _rating_factors(), _clip_rating(col("rating")), penalty
    )


def predict_ratings(model: AdditiveModel, movies: DataFrame) -> DataFrame:
    """Replace genres, year and votes with ``predicted_rating``. The other columns must uniquely identify each movie.

    Factors not seen in training have no effect.
    """
    key_columns = movies.drop(*_PREDICTORS).columns
    prediction = _clip_rating(
        _get_baseline_rating(model) + coalesce(F.sum("effect"), lit(0.0))
    )
    return (
        LookupTable(model.effects.select("factor", "effect"), ["factor"])
        .join_onto(
            movies.select(*key_columns, explode(_rating_factors()).alias("factor")),
            "left",
        )
        .groupBy(*key_columns)
        .agg(F.round(prediction, 4).alias("predicted_rating"))
    )


def _rating_factors() -> Column:
    popularity = concat_ws(":", lit("votes"), floor(log2(col("votes") + 1.0)))
    return array_append(genre_and_decade_factors(), popularity)


def _clip_rating(rating: Column) -> Column:
    min_rating, max_rating = map(lit, RATING_RANGE)
    return least(greatest(rating, min_rating), max_rating)


def _get_baseline_rating(model: AdditiveModel) -> float:
    return fmean(RATING_RANGE) if model.mean is None else model.mean


def _compute_test_errors(predictions: DataFrame, baseline_rating: float) -> DataFrame:
    return predictions.where(has_role("test")).agg(
        count("*").alias("test_rows"),
        sqrt(avg(F.pow(col("rating") - col("predicted_rating"), 2))).alias(
            "model_rmse"
        ),
        sqrt(avg(F.pow(col("rating") - baseline_rating, 2))).alias("plain_mean_rmse"),
    )
