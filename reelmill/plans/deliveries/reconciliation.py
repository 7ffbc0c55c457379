"""Record linkage between supplier records and the crawled movie catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    get,
    isnotnull,
    isnull,
    lit,
    split,
    when,
)

from reelmill.operators.lookup import LookupTable, broadcasts_up_to
from reelmill.operators.ranking import get_top_n_per_group
from reelmill.operators.staging import checkpointed
from reelmill.plans.catalog.duplicates import title_key

LINK_OUTCOMES = ("by_id", "by_title", "ambiguous", "unmatched")

# All lookup tables here grow with the input, so cap broadcasts at Spark's default threshold.
_BROADCAST_THRESHOLD_BYTES = 10 << 20


def link_records(records: DataFrame, latest_records: DataFrame) -> DataFrame:
    """Link cleaned supplier records, which must include ``file_id`` and ``path``, to catalog movies.

    Records are matched by id, falling back to a unique match on year and normalized title. ``outcome`` gives the
    match type, or flags the record as ambiguous or unmatched. ``supplier`` is the second segment of the path.
    """
    supplier = get(split("path", "/"), 1).alias("supplier")
    records = checkpointed(
        records.select("file_id", supplier, "movie_id", "rating", title_key())
    )
    # The latest records are already partitioned by id, so flagging those a supplier references does not reshuffle them.
    referenced_ids = _distinct_keys(records, "movie_id").withColumn(
        "same_id", lit(True)
    )
    movies = latest_records.select(
        "movie_id", col("rating").alias("catalog_rating"), title_key()
    )
    # Requesting the existing partitioning adds no shuffle and stops Spark from coalescing partitions into larger sorts.
    num_partitions = int(records.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    movies = checkpointed(
        movies.join(referenced_ids.hint("merge"), "movie_id", "left").repartition(
            num_partitions, "movie_id"
        )
    )
    with broadcasts_up_to(records.sparkSession, _BROADCAST_THRESHOLD_BYTES):
        linked = _with_title_matches(_link_by_id(records, movies), movies)

    is_id_match = col("same_id")
    title_matches = col("namesakes")
    outcome = (
        when(is_id_match, "by_id")
        .when(title_matches == 1, "by_title")
        .when(title_matches > 1, "ambiguous")
    )
    return linked.select(
        "file_id",
        "supplier",
        outcome.otherwise("unmatched").alias("outcome"),
        col("movie_id").alias("supplier_movie_id"),
        when(is_id_match, col("movie_id"))
        .when(title_matches == 1, col("namesake_id"))
        .alias("movie_id"),
        col("rating").alias("supplier_rating"),
        when(title_matches == 1, col("namesake_rating"))
        .otherwise(col("catalog_rating"))
        .alias("catalog_rating"),
    )


def compute_supplier_agreement(links: DataFrame) -> DataFrame:
    """Return link outcome counts, rating conflicts and the mean absolute rating difference for each supplier."""
    rating_diff = F.abs(col("supplier_rating") - col("catalog_rating"))
    return links.groupBy("supplier").agg(
        count("*").alias("record_count"),
        *[
            count_if(col("outcome") == outcome).alias(outcome)
            for outcome in LINK_OUTCOMES
        ],
        count_if(rating_diff > 0).alias("rating_conflicts"),
        avg(rating_diff).alias("mean_rating_gap"),
    )


def _link_by_id(records: DataFrame, movies: DataFrame) -> DataFrame:
    """Add ``same_id`` and ``catalog_rating`` to records that match by id, and set their ``title_key`` to null."""
    linked = LookupTable(
        movies.where("same_id").drop("title_key"), ["movie_id"]
    ).join_onto(records, "left")
    return checkpointed(
        linked.withColumn("title_key", when(isnull("same_id"), col("title_key")))
    )


def _with_title_matches(records: DataFrame, movies: DataFrame) -> DataFrame:
    """Add the number of ``title_key`` matches (``namesakes``), plus the id and rating to use for a unique match.

    Only titles referenced by a record are aggregated, and records with a null key bypass the join.
    """
    has_title = isnotnull("title_key")
    referenced_titles = LookupTable(_distinct_keys(records, "title_key"), ["title_key"])
    candidates = checkpointed(
        referenced_titles.join_onto(movies.where(has_title).drop("same_id"), "semi")
    )
    title_matches = candidates.groupBy("title_key").agg(
        count("*").alias("namesakes"),
        F.min("movie_id").alias("namesake_id"),
        F.min("catalog_rating").alias("namesake_rating"),
    )
    linked = LookupTable(title_matches, ["title_key"]).join_onto(
        records.where(has_title), "left"
    )
    return linked.unionByName(records.where(~has_title), allowMissingColumns=True)


def _distinct_keys(records: DataFrame, key: str) -> DataFrame:
    """Deduplicate non-null keys by sorting. A sort-merge join sorts anyway, and ``distinct`` would add a hash table."""
    return get_top_n_per_group(
        records.select(key).dropna(), key, [key], 1, "rank"
    ).drop("rank")
