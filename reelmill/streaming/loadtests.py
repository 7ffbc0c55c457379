"""Streaming metrics for running load tests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelmill.functions.times import interval_start
from reelmill.plans.loadtests.reports import latency_ms, get_request_outcomes
from reelmill.sources.store import Table, TableStore
from reelmill.streaming.job import StreamJob, deduplicate_stream


def _aggregate_per_second(figures: DataFrame) -> DataFrame:
    return figures.groupBy("run_id", "second_start").agg(
        F.sum("completed").alias("completed"),
        F.sum("ok").alias("ok"),
        F.max("max_latency_ms").alias("max_latency_ms"),
    )


class LoadThroughput(StreamJob):
    """Track completed requests, successful requests and maximum latency per run and second.

    The run's URL is joined at read time, so its settings may arrive after its samples.
    """

    SECONDS = Table(
        "seconds",
        "run_id bigint, second_start timestamp_ntz, completed bigint, ok bigint, max_latency_ms double",
        _aggregate_per_second,
    )

    def __init__(self, spark: SparkSession, folder: str, runs: DataFrame):
        super().__init__(spark, folder)
        self.runs = runs

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return deduplicate_stream(get_request_outcomes(stream_df))

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        metrics_df = batch_df.select(
            "run_id",
            interval_start(col("finished_at"), 1).alias("second_start"),
            lit(1).alias("completed"),
            col("succeeded").cast("int").alias("ok"),
            latency_ms().alias("max_latency_ms"),
        )
        store.add(self.SECONDS, metrics_df)

    def result(self) -> DataFrame:
        metrics_df = (
            self.store()
            .read(self.SECONDS)
            .join(self.runs.select("run_id", "url"), "run_id", "left")
        )
        return metrics_df.select(
            "run_id", "second_start", "url", "completed", "ok", "max_latency_ms"
        )
