"""Streaming jobs that maintain tables from the service's request stream."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, window

from reelmill.functions.times import interval_start, seconds_between
from reelmill.operators.ranking import get_latest_per_key
from reelmill.plans.traffic.key_value import (
    is_successful_write,
    is_write,
    parse_key_operations,
)
from reelmill.plans.traffic.routes import endpoint, is_visit
from reelmill.sources.store import Table, TableStore
from reelmill.streaming.job import StreamJob, deduplicate_stream

RATE_INTERVAL_SECONDS = 300
RATE_SLIDE_SECONDS = 60
LATE_AFTER_SECONDS = 60
SESSION_GAP_SECONDS = 1800


class KeyValueStore(StreamJob):
    """Maintain the latest value per key. Last-write-wins handles duplicate and late writes without streaming state.

    Query progress reports include each batch's stored and refused write counts in the ``writes`` observed metrics.
    """

    VALUES = Table(
        "key_values",
        "kv_key string, kv_value string, updated_at timestamp_ntz, request_id bigint",
        lambda writes: get_latest_per_key(
            writes, ["kv_key"], ["updated_at", "request_id"]
        ),
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        metrics = count_if(is_successful_write()).alias("stored"), count_if(
            ~is_successful_write()
        ).alias("refused")
        writes = (
            parse_key_operations(stream)
            .where(is_write())
            .observe("writes", *metrics)
            .where(is_successful_write())
        )
        return writes.select(
            "kv_key", "kv_value", col("ts").alias("updated_at"), "request_id"
        )

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        store.add(self.VALUES, batch)

    def result(self) -> DataFrame:
        return self.store().read(self.VALUES)


def _aggregate_visits(counts: DataFrame) -> DataFrame:
    return counts.agg(
        lit("visit_count").alias("counter_name"),
        coalesce(F.sum("visit_count"), lit(0)).alias("visit_count"),
        F.max("last_visit_at").alias("last_visit_at"),
    )


class VisitCounter(StreamJob):
    """Maintain the total visit count and the latest visit timestamp in a single row."""

    COUNTER = Table(
        "counter",
        "counter_name string, visit_count bigint, last_visit_at timestamp_ntz",
        _aggregate_visits,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return deduplicate_stream(stream.where(is_visit()).select("request_id", "ts"))

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        store.add(
            self.COUNTER, batch.selectExpr("1 AS visit_count", "ts AS last_visit_at")
        )

    def result(self) -> DataFrame:
        # Re-aggregate so that the empty table yields a zero count before the first batch.
        return _aggregate_visits(self.store().read(self.COUNTER))


def _aggregate_rates(counts: DataFrame) -> DataFrame:
    return counts.groupBy("interval_start", "endpoint").agg(
        F.sum("requests").alias("requests"),
        F.sum("late_requests").alias("late_requests"),
        (F.sum("requests") / RATE_INTERVAL_SECONDS).alias("qps"),
    )


class RequestRates(StreamJob):
    """Count total and late-logged requests per endpoint over sliding windows."""

    RATES = Table(
        "rates",
        "interval_start timestamp_ntz, endpoint string, requests bigint, late_requests bigint, qps double",
        _aggregate_rates,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = seconds_between(col("ts"), col("logged_at")) > LATE_AFTER_SECONDS
        requests = stream.select(
            "request_id", "ts", endpoint().alias("endpoint"), is_late.alias("is_late")
        )
        return deduplicate_stream(requests)

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        # Pre-aggregate per slide interval so that only counts are replicated across the overlapping windows.
        slide_counts = (
            batch.withColumn("step", interval_start(col("ts"), RATE_SLIDE_SECONDS))
            .groupBy("step", "endpoint")
            .agg(
                count("*").alias("requests"), count_if("is_late").alias("late_requests")
            )
        )
        sliding_window = window(
            "step", f"{RATE_INTERVAL_SECONDS} seconds", f"{RATE_SLIDE_SECONDS} seconds"
        )
        store.add(
            self.RATES,
            slide_counts.withColumn("interval_start", sliding_window["start"]),
        )

    def result(self) -> DataFrame:
        return self.store().read(self.RATES)


def _merge_sessions(pieces: DataFrame) -> DataFrame:
    """Merge each client's partial sessions that are at most ``SESSION_GAP_SECONDS`` apart.

    Partial sessions starting in the same time bucket of that length always belong to one session. Pre-aggregating
    them limits the window function's input to 48 rows per client per day, regardless of request volume.
    """

    def aggregate_sessions(df: DataFrame, group_key: Column) -> DataFrame:
        return (
            df.withColumn("group", group_key)
            .groupBy("remote_addr", "group")
            .agg(
                F.min("session_start").alias("session_start"),
                F.max("session_end").alias("session_end"),
                F.sum("requests").alias("requests"),
                F.sum("visits").alias("visits"),
            )
            .drop("group")
        )

    client_window = Window.partitionBy("remote_addr").orderBy("session_start")
    max_previous_end = F.max("session_end").over(
        client_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = col("session_start") > max_previous_end + lit(
        timedelta(seconds=SESSION_GAP_SECONDS)
    )
    bucketed = aggregate_sessions(
        pieces, interval_start(col("session_start"), SESSION_GAP_SECONDS)
    )
    return aggregate_sessions(
        bucketed.withColumn("after_gap", exceeds_gap),
        count_if("after_gap").over(client_window),
    )


class ClientSessions(StreamJob):
    """Sessionize requests by client address, including open sessions. A late request may merge two sessions."""

    SESSIONS = Table(
        "sessions",
        "remote_addr string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint, visits bigint",
        _merge_sessions,
    )

    def prepare(self, stream: DataFrame) -> DataFrame:
        with_address = stream.where(col("remote_addr").isNotNull())
        return deduplicate_stream(
            with_address.select(
                "request_id", "remote_addr", "ts", is_visit().alias("is_visit")
            )
        )

    def apply(self, batch: DataFrame, store: TableStore) -> None:
        partial_sessions = batch.selectExpr(
            "remote_addr",
            "ts AS session_start",
            "ts AS session_end",
            "1 AS requests",
            "int(is_visit) AS visits",
        )
        store.add(self.SESSIONS, partial_sessions)

    def result(self) -> DataFrame:
        return self.store().read(self.SESSIONS)
