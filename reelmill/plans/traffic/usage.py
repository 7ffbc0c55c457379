"""Service usage metrics: request and client counts, pod load and scaling events."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lead,
    lit,
    min_by,
    struct,
    to_date,
    when,
)

from reelmill.functions.times import interval_start, seconds_between
from reelmill.operators.periods import with_trailing_sums
from reelmill.operators.ranking import with_global_row_number
from reelmill.operators.sketches import distinct_sketch
from reelmill.operators.staging import checkpointed
from reelmill.plans.traffic.routes import REQUEST_ORDER, endpoint, is_visit


def compute_running_visit_counts(requests: DataFrame) -> DataFrame:
    """Return each visit with the counter's expected running total."""
    visits = requests.where(is_visit()).select("request_id", "ts").distinct()
    return with_global_row_number(visits, REQUEST_ORDER, "visit_count")


def count_endpoint_requests(requests: DataFrame) -> DataFrame:
    """Return exact request and distinct client counts per day, method and endpoint."""
    return (
        requests.withColumns({"request_day": to_date("ts"), "endpoint": endpoint()})
        .select("request_id", "request_day", "method", "endpoint", "remote_addr")
        .distinct()
        .groupBy("request_day", "method", "endpoint")
        .agg(
            count("*").alias("requests"), count_distinct("remote_addr").alias("clients")
        )
    )


def estimate_distinct_clients(requests: DataFrame) -> DataFrame:
    """Return each day's exact request count and approximate daily and cumulative distinct client counts."""
    daily_stats = (
        requests.select("request_id", to_date("ts").alias("request_day"), "remote_addr")
        .distinct()
        .groupBy("request_day")
        .agg(
            count("*").alias("requests"),
            distinct_sketch(col("remote_addr")).alias("clients"),
        )
    )
    # The unpartitioned window holds only one sketch of a few kilobytes per day, regardless of traffic volume.
    cumulative_sketch = hll_union_agg("clients").over(Window.orderBy("request_day"))
    return daily_stats.select(
        "request_day",
        "requests",
        hll_sketch_estimate("clients").alias("daily_clients"),
        hll_sketch_estimate(cumulative_sketch).alias("clients_to_date"),
    )


def compute_pod_balance(requests: DataFrame, interval_seconds: int = 300) -> DataFrame:
    """Return each interval's active pod count, its change from the previous interval, and the busiest pod's share."""
    pod_stats = (
        requests.where(col("pod").isNotNull())
        .select(
            "request_id",
            "pod",
            interval_start(col("ts"), interval_seconds).alias("interval_start"),
        )
        .groupBy("interval_start", "pod")
        .agg(count_distinct("request_id").alias("served"))
    )
    interval_stats = pod_stats.groupBy("interval_start").agg(
        F.sum("served").alias("requests"),
        count("*").cast("int").alias("active_pods"),
        min_by("pod", struct(-col("served"), "pod")).alias("busiest_pod"),
        (F.max("served") / F.sum("served")).alias("busiest_share"),
    )
    step = lit(timedelta(seconds=interval_seconds))
    return (
        with_trailing_sums(
            interval_stats, "interval_start", step, 1, pods_before="active_pods"
        )
        .withColumn("pod_change", (col("active_pods") - col("pods_before")).cast("int"))
        .drop("pods_before")
    )


def detect_scaling_events(
    requests: DataFrame,
    interval_seconds: int = 300,
    idle_seconds: int = 600,
    min_missed_requests: int = 40,
) -> DataFrame:
    """Detect pod start and stop events, with the number of active pods after each.

    A request marks a stop if its pod then stays idle for ``idle_seconds`` while other pods serve at least
    ``min_missed_requests`` in full intervals. Neither a low-traffic period nor the end of the log therefore counts
    as a stop. A pod's first request marks a start, as does its first after a stop. ``requests_before`` is the
    service's load in the last full interval before the event, which shows at what load it scales out and in.
    """
    pod_stats = checkpointed(
        requests.select(
            "request_id",
            "pod",
            "ts",
            interval_start(col("ts"), interval_seconds).alias("interval"),
        )
        .distinct()
        .groupBy("interval", "pod")
        .agg(
            count("*").alias("requests"),
            F.min("ts").alias("first_at"),
            F.max("ts").alias("last_at"),
        )
    )
    # From here on there is one row per pod and interval regardless of traffic volume, so the windows are small.
    global_window = Window.partitionBy()
    pod_window = Window.partitionBy("pod").orderBy("interval")
    activity = pod_stats.where(col("pod").isNotNull()).withColumns(
        {
            "served_through": F.sum("requests").over(Window.orderBy("interval")),
            "served_within": F.sum("requests").over(Window.partitionBy("interval")),
            "served_in_all": F.sum("requests").over(global_window),
            "log_end": F.max("last_at").over(global_window),
        }
    )
    idle_end = coalesce(lead("first_at").over(pod_window), "log_end")
    served_by_idle_end = coalesce(
        lead(col("served_through") - col("served_within")).over(pod_window),
        "served_in_all",
    )
    is_idle = seconds_between(col("last_at"), idle_end) >= idle_seconds
    events = (
        activity.withColumn(
            "stops",
            is_idle
            & (served_by_idle_end - col("served_through") >= min_missed_requests),
        )
        .withColumn(
            "started",
            when(lag("stops", default=True).over(pod_window), col("first_at")),
        )
        .withColumn("stopped", when(col("stops"), col("last_at")))
        .unpivot("pod", ["started", "stopped"], "event", "event_at")
        .where(col("event_at").isNotNull())
    )
    pod_delta = when(col("event") == "started", 1).otherwise(-1)
    next_interval = col("interval") + lit(timedelta(seconds=interval_seconds))
    previous_loads = pod_stats.groupBy(next_interval.alias("interval")).agg(
        F.sum("requests").alias("requests_before")
    )
    return (
        events.withColumn(
            "pods_after",
            F.sum(pod_delta).over(Window.orderBy("event_at", "event", "pod")),
        )
        .withColumn("interval", interval_start(col("event_at"), interval_seconds))
        .join(previous_loads, "interval", "left")
        .fillna(0, ["requests_before"])
        .select("event_at", "pod", "event", "pods_after", "requests_before")
    )
