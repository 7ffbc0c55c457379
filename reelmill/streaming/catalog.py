"""Streaming jobs over the movie feed and raw catalog rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit, posexplode, struct, when
from pyspark.sql.internal import InternalFunction

from reelmill.functions.times import epoch_seconds
from reelmill.operators.ranking import get_top_n_per_group
from reelmill.plans.catalog.cleaning import (
    standardize_and_clean,
    explode_genres,
    has_usable_id,
    has_release_year,
)
from reelmill.plans.catalog.feed import clean_messages, is_accepted
from reelmill.plans.catalog.mapping import FIELDS, FIELDS_DDL
from reelmill.plans.catalog.reports import ranking_order, summarize_histogram
from reelmill.sources.store import Table, TableStore
from reelmill.streaming.job import StreamJob, max_per_key_in_batch, max_per_key_local

TOP_MOVIES_PER_YEAR = 3

_MESSAGE_DDL = "message_id bigint, sent_at timestamp_ntz"


class FeedCleaning(StreamJob):
    """Deduplicate feed messages and store each as cleaned, or quarantined with its payload. State holds only ids."""

    CLEANED = Table("cleaned", f"{_MESSAGE_DDL}, {FIELDS_DDL}")
    QUARANTINE = Table("quarantine", f"{_MESSAGE_DDL}, status string, payload string")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        messages_df = clean_messages(stream_df).withColumn(
            "payload", when(~is_accepted(), col("payload"))
        )
        return max_per_key_local(messages_df, "message_id").dropDuplicates(
            ["message_id"]
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        batch_df.persist()
        try:
            store.add(self.CLEANED, batch_df.where(is_accepted()))
            store.add(self.QUARANTINE, batch_df.where(~is_accepted()))
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        store = self.store()
        accepted_df = store.read(self.CLEANED).withColumn("status", lit("accepted"))
        messages_df = accepted_df.unionByName(
            store.read(self.QUARANTINE), allowMissingColumns=True
        )
        return messages_df.select("message_id", "sent_at", "status", *FIELDS)


def _net_counts(counts: DataFrame) -> DataFrame:
    return (
        counts.groupBy("genre", "rating")
        .agg(F.sum("count").alias("count"))
        .where(col("count") != 0)
    )


def _build_changelog(updates_df: DataFrame) -> DataFrame:
    """For each updated movie, emit its latest record with count 1 and retract the previous one with count -1.

    A batch must contain at most one record per movie, so that if it is the latest, the second latest is the one
    previously counted. A duplicate of the current record at worst replaces it, for a net change of zero.
    """
    record = struct("sent", "message_id", "rating", "genres", "batch_time")
    return (
        updates_df.withColumn("batch_time", current_timestamp())
        .groupBy("movie_id")
        # The public collect_list would keep every revision of a movie in the state store.
        .agg(InternalFunction.collect_top_k(record, 2, reverse=False).alias("newest"))
        .where(col("newest")[0]["batch_time"] == current_timestamp())
        .select(posexplode("newest").alias("age", "record"))
        .select(
            "record.rating",
            "record.genres",
            when(col("age") == 0, 1).otherwise(-1).alias("count"),
        )
    )


class LiveGenreSummary(StreamJob):
    """Maintain the genre summary over the latest message for each movie.

    The state store holds each movie's two latest records, so a batch touches only the movies it contains. A revision
    retracts the previous genres and rating from a histogram and adds the new ones. Counts are integers, so no
    floating-point error accumulates over time.
    """

    HISTOGRAM = Table(
        "histogram", "genre string, rating double, count bigint", _net_counts
    )
    SUMMARY = Table(
        "summary",
        "genre string, movie_count bigint, avg_rating double, std_rating double",
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        sent_micros = (
            (epoch_seconds(col("sent_at")) * 1_000_000).cast("bigint").alias("sent")
        )
        records_df = clean_messages(stream_df).where(is_accepted() & has_usable_id())
        records_df = records_df.select(
            "movie_id", sent_micros, "message_id", "rating", "genres"
        )
        return _build_changelog(
            max_per_key_in_batch(records_df, "movie_id", ["sent", "message_id"])
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        store.add(self.HISTOGRAM, explode_genres(batch_df))
        store.replace(self.SUMMARY, summarize_histogram(store.read(self.HISTOGRAM)))

    def result(self) -> DataFrame:
        return self.store().read(self.SUMMARY)


def _top_movies_per_year(movies: DataFrame) -> DataFrame:
    return get_top_n_per_group(
        movies,
        "year",
        ranking_order("movie_id", "row_id"),
        TOP_MOVIES_PER_YEAR,
        "rank_in_year",
    )


class TopMoviesPerYear(StreamJob):
    """Maintain the top movies per release year from raw catalog rows. Only the top-ranked rows are stored."""

    LEADERS = Table(
        "leaders",
        "year int, rank_in_year int, row_id bigint, movie_id string, title string, rating double, votes bigint",
        _top_movies_per_year,
    )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return standardize_and_clean(stream_df, keep=["row_id"]).where(
            has_release_year()
        )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        store.add(self.LEADERS, batch_df)

    def result(self) -> DataFrame:
        return self.store().read(self.LEADERS).drop("movie_id")
