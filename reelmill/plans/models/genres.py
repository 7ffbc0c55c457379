"""Predict a movie's genre from its plot summary."""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    avg,
    coalesce,
    col,
    count,
    explode,
    lit,
    min_by,
    size,
    struct,
)

from reelmill.functions.genres import known_genres
from reelmill.functions.text import has_word
from reelmill.operators.lookup import LookupTable
from reelmill.operators.ranking import get_latest_per_key
from reelmill.operators.staging import checkpointed, written
from reelmill.plans.models.holdout import has_role, row_role
from reelmill.plans.models.word_evidence import (
    count_words_and_labels,
    expected_count,
    is_marker_word,
    tokenize_summary,
)
from reelmill.reporting import log_rows

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class GenreModel:
    """Naive Bayes classifier over marker words, each contributing only to its most strongly associated genre.

    The model is a table joined to the tokenized summaries, so neither the vocabulary nor the genres need to fit in
    memory. Common words are not markers, so the join filters them out.
    """

    markers: LookupTable
    commonest: str | None
    """Fallback genre for summaries with no marker words; ``None`` if there was no training data."""


def impute_genres(movies: DataFrame) -> DataFrame:
    """Return a ``predicted_genre`` for each cleaned movie with a ``row_id`` and at least one word in ``summary``."""
    summary = col("summary")
    documents = written(
        movies.where(has_word(summary))
        .select(
            "row_id",
            known_genres(col("genres")).alias("labels"),
            tokenize_summary(summary).alias("words"),
        )
        .select("*", row_role(size("labels") > 0, col("row_id")))
    )
    model = fit_genre_model(documents.where(has_role("train")))
    predictions = checkpointed(predict_genres(model, documents))
    log_rows(
        log, "Genre model on test rows", _compute_test_hit_rates(predictions, model)
    )
    return predictions.select("row_id", "row_role", "predicted_genre")


def fit_genre_model(documents: DataFrame) -> GenreModel:
    """Fit the model on rows with an array of distinct ``labels`` and a ``words`` array from ``tokenize_summary``."""
    counts = count_words_and_labels(documents)
    lifts = counts.pairs.where(is_marker_word()).select(
        "word",
        "label",
        "label_size",
        "observed",
        F.log((col("observed") + 1) / (expected_count() + 1)).alias("log_lift"),
    )
    markers = get_latest_per_key(
        lifts, ["word"], [col("observed") * col("log_lift"), "label"]
    )
    most_common_label = counts.labels.table.agg(
        min_by("label", struct(-col("label_size"), "label"))
    ).first()[0]
    return GenreModel(LookupTable(markers, ["word"]), most_common_label)


def predict_genres(model: GenreModel, documents: DataFrame) -> DataFrame:
    """Replace the ``words`` column with ``predicted_genre``. ``row_id`` must be unique."""
    top_genres = (
        model.markers.join_onto(
            documents.select("row_id", explode("words").alias("word"))
        )
        .repartition("row_id")
        .groupBy("row_id", "label")
        .agg(F.round(F.log(F.max("label_size")) + F.sum("log_lift"), 9).alias("score"))
        .groupBy("row_id")
        .agg(min_by("label", struct(-col("score"), "label")).alias("predicted_genre"))
    )
    predictions = documents.drop("words").join(top_genres, "row_id", "left")
    return predictions.withColumn(
        "predicted_genre", coalesce("predicted_genre", lit(model.commonest))
    )


def _compute_test_hit_rates(predictions: DataFrame, model: GenreModel) -> DataFrame:
    def hit_rate(prediction: Column) -> Column:
        return avg(array_contains("labels", prediction.cast("string")).cast("int"))

    return predictions.where(has_role("test")).agg(
        count("*").alias("test_rows"),
        hit_rate(col("predicted_genre")).alias("model_hit_rate"),
        hit_rate(lit(model.commonest)).alias("commonest_label_hit_rate"),
    )
