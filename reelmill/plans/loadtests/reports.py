"""Load test reports. Samples with the same ``sample_id`` are duplicates and are counted once."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    first,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from reelmill.functions.http import is_success
from reelmill.functions.times import milliseconds_between, seconds_between
from reelmill.operators.lookup import LookupTable
from reelmill.operators.ordered_groups import OrderedGroups, group_sum, running_sum
from reelmill.operators.sketches import approx_quantiles

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


def get_request_outcomes(samples: DataFrame) -> DataFrame:
    """Select the ids, timestamps and a ``succeeded`` flag from batch or streaming samples."""
    succeeded = is_success(col("status")).alias("succeeded")
    return samples.select("sample_id", "run_id", "sent_at", "finished_at", succeeded)


def latency_ms() -> Column:
    """Return a sample's latency in milliseconds, which can be negative after a clock adjustment."""
    return milliseconds_between(col("sent_at"), col("finished_at"))


def summarize_runs(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the request count, success count, elapsed time and throughput per run. ``qps`` includes failures."""
    return (
        runs.select("run_id", "url", "planned_requests")
        .join(_compute_run_totals(samples), "run_id", "left")
        .fillna(0, ["requests", "ok"])
        .withColumn(
            "qps", when(col("elapsed_sec") > 0, col("requests") / col("elapsed_sec"))
        )
    )


def compute_speedups(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute each target's throughput per concurrency level, relative to its lowest concurrency level.

    ``parallel_share`` is the parallel fraction from Amdahl's law. Near 1 the
    target still scales, near 0 it is saturated, and below 0 the extra workers slow it down.
    """
    throughput = (
        runs.where(col("concurrency") > 0)
        .join(_compute_run_totals(samples).where(col("elapsed_sec") > 0), "run_id")
        .groupBy("url", "concurrency")
        .agg(
            count("*").alias("runs"),
            (F.sum("requests") / F.sum("elapsed_sec")).alias("qps"),
        )
    )
    # Each window partition has one row per concurrency level, regardless of how often the target was tested.
    concurrency_window = Window.partitionBy("url").orderBy("concurrency")
    ideal_time_reduction = 1 - col("base_concurrency") / col("concurrency")
    return (
        throughput.withColumn(
            "base_concurrency", first("concurrency").over(concurrency_window)
        )
        .withColumn("speedup", col("qps") / first("qps").over(concurrency_window))
        .withColumn(
            "parallel_share", try_divide(1 - 1 / col("speedup"), ideal_time_reduction)
        )
    )


def summarize_failure_causes(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return the failure count and rate, affected run count and lowest concurrency per target and cause."""
    status = col("status")
    cause = when(
        ~is_success(status),
        coalesce(concat(lit("status "), status), "error", lit("no reply")),
    )
    counts_per_run = samples.groupBy("run_id", cause.alias("cause")).agg(
        count_distinct("sample_id").alias("requests")
    )
    # Successes are kept under a null cause so that the window sum covers all of a target's requests.
    return (
        counts_per_run.join(runs, "run_id")
        .groupBy("url", "cause")
        .agg(
            F.sum("requests").alias("failures"),
            count("*").alias("runs"),
            F.min("concurrency").alias("lowest_concurrency"),
        )
        .withColumn(
            "request_share",
            col("failures") / F.sum("failures").over(Window.partitionBy("url")),
        )
        .where(col("cause").isNotNull())
    )


def compute_progress_milestones(samples: DataFrame, step: int = 500) -> DataFrame:
    """Return each run's cumulative success count after every ``step`` completed requests and after the last one."""
    outcomes = get_request_outcomes(samples).drop("sent_at").distinct()
    progress = OrderedGroups.of(
        outcomes, "run_id", ["finished_at", "sample_id"]
    ).with_measures(
        completed=running_sum(lit(1)),
        total=group_sum(lit(1)),
        ok=running_sum(col("succeeded").cast("int")),
    )
    is_milestone = (col("completed") % step == 0) | (col("completed") == col("total"))
    return progress.rows.where(is_milestone).select(
        "run_id", "completed", "ok", col("finished_at").alias("reached_at")
    )


def compute_peak_concurrency(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Return each run's peak in-flight request count, when it first occurred, and whether it reached the target."""
    deltas = (
        samples.where(col("finished_at") > col("sent_at"))
        .select("sample_id", "run_id", "sent_at", "finished_at")
        .distinct()
        .selectExpr(
            "run_id", "stack(2, sent_at, 1, finished_at, -1) AS (instant, change)"
        )
        .groupBy("run_id", "instant")
        .agg(F.sum("change").alias("change"))
    )
    in_flight = OrderedGroups.of(deltas, "run_id", ["instant"]).with_measures(
        in_flight=running_sum(col("change"))
    )
    peaks = in_flight.rows.groupBy("run_id").agg(
        F.max("in_flight").alias("peak_in_flight"),
        min_by("instant", struct(-col("in_flight"), "instant")).alias("first_peak_at"),
    )
    return (
        runs.select("run_id", "concurrency")
        .join(peaks, "run_id", "left")
        .fillna(0, ["peak_in_flight"])
        .withColumn("reached_target", col("peak_in_flight") >= col("concurrency"))
    )


def compute_latency_quantiles(runs: DataFrame, samples: DataFrame) -> DataFrame:
    """Compute approximate median and tail latency per target and concurrency, excluding negative latencies."""
    latencies = (
        samples.where(col("finished_at") >= col("sent_at"))
        .select("sample_id", "run_id", latency_ms().alias("latency"))
        .distinct()
    )
    quantiles = approx_quantiles(col("latency"), list(_LATENCY_QUANTILES.values()))
    return (
        LookupTable(runs.select("run_id", "url", "concurrency"), ["run_id"])
        .join_onto(latencies)
        .groupBy("url", "concurrency")
        .agg(
            count("*").alias("requests"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(_LATENCY_QUANTILES)
            ],
            F.max("latency").alias("max_ms"),
        )
    )


def _compute_run_totals(samples: DataFrame) -> DataFrame:
    return (
        get_request_outcomes(samples)
        .distinct()
        .groupBy("run_id")
        .agg(
            count("*").alias("requests"),
            count_if("succeeded").alias("ok"),
            seconds_between(F.min("sent_at"), F.max("finished_at"))
            .cast("double")
            .alias("elapsed_sec"),
        )
    )
