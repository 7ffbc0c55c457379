"""Run the streaming jobs on the tables of a data folder. Each processes all available data and returns its result.

Pass the ``folder`` of an earlier call to resume from its checkpoint; otherwise the job starts from scratch in a new
folder under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.files import new_work_folder
from reelmill.sources.tables import read_table, stream_table
from reelmill.streaming import catalog, loadtests, text, traffic


def kv_store_job(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Upsert the request stream into the key-value table, keeping the latest valid write per key."""
    job = traffic.KeyValueStore(spark, folder or new_work_folder(spark, "key-values"))
    return job.catch_up(stream_table(spark, data_dir, "api_requests"))


def visit_counter_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Update the visit counter from the request stream, counting each visit once."""
    job = traffic.VisitCounter(spark, folder or new_work_folder(spark, "visits"))
    return job.catch_up(stream_table(spark, data_dir, "api_requests"))


def stream_request_rate(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compute the request rate per endpoint over five-minute sliding windows."""
    job = traffic.RequestRates(spark, folder or new_work_folder(spark, "rates"))
    return job.catch_up(stream_table(spark, data_dir, "api_requests"))


def stream_client_sessions(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Sessionize the request stream by client with a 30-minute inactivity gap."""
    job = traffic.ClientSessions(spark, folder or new_work_folder(spark, "sessions"))
    return job.catch_up(stream_table(spark, data_dir, "api_requests"))


def stream_feed_cleaning(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Clean and deduplicate feed messages, storing valid ones and quarantining invalid ones."""
    job = catalog.FeedCleaning(spark, folder or new_work_folder(spark, "feed"))
    return job.catch_up(stream_table(spark, data_dir, "movie_feed"))


def stream_genre_summary(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain a genre summary over the latest version of each movie in the feed."""
    job = catalog.LiveGenreSummary(spark, folder or new_work_folder(spark, "genres"))
    return job.catch_up(stream_table(spark, data_dir, "movie_feed"))


def stream_year_leaders(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain the top three movies per release year as raw catalog rows arrive."""
    job = catalog.TopMoviesPerYear(spark, folder or new_work_folder(spark, "leaders"))
    return job.catch_up(stream_table(spark, data_dir, "movies_raw"))


def stream_word_count(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Maintain running word counts over the text stream."""
    job = text.WordCounts(spark, folder or new_work_folder(spark, "words"))
    return job.catch_up(stream_table(spark, data_dir, "text_lines"))


def stream_load_throughput(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Compute per-second load test metrics: completed requests, successful requests and maximum latency."""
    runs_df = read_table(spark, data_dir, "load_runs")
    job = loadtests.LoadThroughput(
        spark, folder or new_work_folder(spark, "throughput"), runs_df
    )
    return job.catch_up(stream_table(spark, data_dir, "load_samples"))
