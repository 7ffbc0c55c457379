"""Cluster movies into segments by rating, age and popularity."""

import logging
import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    expm1,
    floor,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.cleaning import has_release_year
from reelmill.reporting import log_rows

log = logging.getLogger(__name__)

_FEATURES = ("rating", "year", "log_votes")
_CELLS_PER_STDDEV = 8


def segment_movies(
    movies: DataFrame, num_segments: int = 8, seed: int = 1
) -> DataFrame:
    """Assign a ``segment`` to every cleaned movie with a ``row_id``, a year and votes.

    Runs k-means on standardized rating, year and log votes. The model is fitted on the weighted cells of a
    fine grid, whose cell count barely grows with the catalog, so training iterations do not rescan the movies.
    """
    features = checkpointed(
        movies.where(has_release_year() & col("votes").isNotNull()).select(
            "row_id", "rating", "year", log1p("votes").alias("log_votes")
        )
    )
    feature_stats = features.agg(
        *[
            struct(avg(feature), stddev_pop(feature)).alias(feature)
            for feature in _FEATURES
        ]
    ).first()
    if feature_stats["rating"][0] is None:
        return features.select("row_id", lit(0).alias("segment"))
    z_scores = [
        (col(feature) - mean) / stddev if 0 < stddev < math.inf else lit(0.0)
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]

    cell = array(*[floor(z_score * _CELLS_PER_STDDEV) for z_score in z_scores]).alias(
        "cell"
    )
    centroid = array_to_vector(array(*map(avg, z_scores))).alias("features")
    cells = checkpointed(
        features.groupBy(cell)
        .agg(centroid, count("*").alias("weight"))
        .sortWithinPartitions("cell")
    )
    # The default solver fails when there are fewer distinct points than clusters.
    k_means = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=30,
        tol=0.005,
        solver="row",
        weightCol="weight",
    )
    model = k_means.setPredictionCol("segment").fit(cells)

    predictions = model.transform(
        features.withColumn("features", array_to_vector(array(*z_scores)))
    )
    log_rows(log, "Segments", _summarize_segments(predictions))
    return predictions.select("row_id", "segment")


def _summarize_segments(predictions: DataFrame) -> DataFrame:
    return (
        predictions.groupBy("segment")
        .agg(
            count("*").alias("movie_count"),
            F.round(avg("rating"), 2).alias("rating"),
            F.round(avg("year"), 1).alias("year"),
            F.round(expm1(avg("log_votes"))).alias("typical_votes"),
        )
        .orderBy("segment")
    )
