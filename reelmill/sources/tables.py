"""Read the input tables of a data folder, each a Parquet file or folder named ``NAME.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.sources.files import is_file, join_path

# Explicit schemas for the tables that are also streamed, since streaming reads cannot infer one.
STREAM_SCHEMAS = {
    "movies_raw": (
        "row_id bigint, id string, name string, score string, category string, release_date string, "
        "rating_num string, summary string, crawled_at timestamp_ntz"
    ),
    "movie_feed": "message_id bigint, sent_at timestamp_ntz, payload string",
    "text_lines": "line_id bigint, file_name string, line string",
    "api_requests": (
        "request_id bigint, ts timestamp_ntz, logged_at timestamp_ntz, pod string, remote_addr string, "
        "method string, path string, content_type string, body string"
    ),
    "load_samples": (
        "sample_id bigint, run_id bigint, sent_at timestamp_ntz, finished_at timestamp_ntz, "
        "status int, error string"
    ),
}

_BATCH_BYTES_PER_CORE = 512 << 20
# By default Spark skips a new file that was last modified more than a week before the newest one.
_MAX_FILE_AGE = "36500d"


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, batch_bytes: int | None = None
) -> DataFrame:
    """Read a table as a stream, including files added to its folder later.

    A backlog is processed in micro-batches of about ``batch_bytes``, so a failure replays only one batch.
    """
    batch_bytes = (
        batch_bytes or _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    path = table_path(data_dir, name)
    if is_file(spark, path):
        # The file source rejects a path to a single file but accepts a glob that matches one.
        path = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(STREAM_SCHEMAS[name])
    return reader.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    ).parquet(path)
