"""Duplicate detection and entity resolution for catalog records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    length,
    max_by,
    size,
    struct,
    when,
)

from reelmill.functions.genres import known_genres
from reelmill.functions.text import match_title
from reelmill.functions.values import is_blank
from reelmill.operators.components import connected_components
from reelmill.operators.lookup import LookupTable
from reelmill.operators.near_matches import pairs_within_one_edit
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.cleaning import has_usable_id, has_release_year
from reelmill.plans.catalog.history import CRAWL_COLUMNS
from reelmill.plans.catalog.quality import RATING_RANGE


def find_similar_titles(latest_records: DataFrame, min_length: int = 4) -> DataFrame:
    """Find pairs of movies from the same year whose normalised titles are within edit distance 1.

    Titles shorter than ``min_length`` are excluded because they are prone to false matches.
    """
    titles = (
        latest_records.where(has_release_year())
        .select(
            col("movie_id").alias("id"),
            col("year").alias("scope"),
            match_title(col("title")).alias("text"),
        )
        .where(length("text") >= min_length)
    )
    return pairs_within_one_edit(checkpointed(titles)).toDF(
        "movie_id_a", "movie_id_b", "year", "distance"
    )


def title_key() -> Column:
    """Build ``title_key`` from the year and normalised title; null if either is missing."""
    normalized_title = match_title(col("title"))
    return when(
        has_release_year() & (normalized_title != ""),
        concat_ws(":", "year", normalized_title),
    ).alias("title_key")


def cluster_duplicate_records(movies: DataFrame) -> DataFrame:
    """Cluster records that are transitively linked by movie id or by title and year. Requires ``row_id``.

    The cluster id is its smallest row id. To avoid pairwise comparison, each record is mapped to the first record
    with its id and the first with its title key, and the graph gets an edge only where those two differ.
    """
    id_key = when(has_usable_id(), col("movie_id")).alias("id_key")
    record_keys = checkpointed(movies.select("row_id", id_key, title_key()))
    linked = record_keys
    for key_col, endpoint_col in (("id_key", "a"), ("title_key", "b")):
        linked = _build_duplicate_key_lookup(record_keys, key_col).join_onto(
            linked, "left", keys_from=record_keys
        )
        linked = linked.withColumn(endpoint_col, coalesce("first_row", "row_id")).drop(
            key_col, "first_row"
        )
    linked = checkpointed(linked)

    components = LookupTable(connected_components(linked.select("a", "b")), ["node"])
    labelled = components.join_onto(
        linked.select("row_id", col("a").alias("node")), "left"
    ).select("row_id", coalesce("component", "node").alias("component"))
    clusters = (
        labelled.groupBy("component")
        .agg(F.min("row_id").alias("cluster_id"), count("*").alias("cluster_size"))
        .where(col("cluster_size") > 1)
    )
    return (
        LookupTable(clusters, ["component"])
        .join_onto(labelled, "left")
        .selectExpr(
            "row_id",
            "coalesce(cluster_id, row_id) AS cluster_id",
            "coalesce(cluster_size, 1) AS cluster_size",
        )
    )


def build_master_records(movies: DataFrame) -> DataFrame:
    """Merge each cluster from ``cluster_duplicate_records`` into one record. Requires ``row_id`` and ``crawled_at``.

    Each field takes its latest valid value, so a crawl with a missing year or genres does not overwrite
    earlier values. If no value is valid, the field falls back to the latest record's value.
    """
    validity_checks = {
        "movie_id": has_usable_id(),
        "title": ~is_blank(col("title")),
        "rating": col("rating").between(*RATING_RANGE),
        "genres": size(known_genres(col("genres"))) > 0,
        "year": has_release_year(),
        "votes": isnotnull("votes"),
    }
    field_aggs = [
        max_by(field, struct(is_valid, *CRAWL_COLUMNS)).alias(field)
        for field, is_valid in validity_checks.items()
    ]
    return (
        movies.join(cluster_duplicate_records(movies), "row_id")
        .groupBy("cluster_id")
        .agg(
            *field_aggs,
            count("*").alias("record_count"),
            F.max("crawled_at").alias("last_crawled_at")
        )
    )


def _build_duplicate_key_lookup(records: DataFrame, key_col: str) -> LookupTable:
    """Build a lookup from each duplicated non-null key to its smallest row id, ``first_row``."""
    groups = (
        records.where(col(key_col).isNotNull())
        .groupBy(key_col)
        .agg(F.min("row_id").alias("first_row"), count("*").alias("size"))
    )
    return LookupTable(groups.where(col("size") > 1).drop("size"), [key_col])
