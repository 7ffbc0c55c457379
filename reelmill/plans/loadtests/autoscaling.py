"""Correlate load tests with the request log to evaluate how the service autoscaled."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count_if,
    explode,
    floor,
    greatest,
    lit,
    sequence,
    when,
)

from reelmill.functions.times import epoch_seconds, seconds_between
from reelmill.operators.lookup import LookupTable


def evaluate_autoscaling(
    runs: DataFrame, samples: DataFrame, requests: DataFrame, period_seconds: int = 300
) -> DataFrame:
    """Count the active pods before, during and after each run with samples, and classify the scaling behavior.

    The load window extends one period past the end of the run to give the service time to scale in.
    ``new_pod_delay_sec`` is the time until the first request served by a pod that was inactive in the prior period.

    Runs are joined to each pod's first and last request per tumbling window rather than to individual requests. A
    window is no longer than a period, so a pod was active in a period if and only if one of those falls within it.
    """
    period = lit(timedelta(seconds=period_seconds))
    started_at = col("started_at")
    ended_at = col("ended_at")
    boundaries = [
        started_at - period,
        started_at,
        ended_at + period,
        ended_at + 2 * period,
    ]

    def interval_index(timestamp: Column) -> Column:
        return floor(epoch_seconds(timestamp) / period_seconds).cast("bigint")

    def is_active_in_phase(phase: int) -> Column:
        return bool_or(
            (col("last_at") >= boundaries[phase])
            & (col("first_at") < boundaries[phase + 1])
        )

    pod_activity = (
        requests.where(col("pod").isNotNull())
        .groupBy(interval_index(col("ts")).alias("interval"), "pod")
        .agg(F.min("ts").alias("first_at"), F.max("ts").alias("last_at"))
    )
    run_intervals = (
        samples.groupBy("run_id")
        .agg(
            F.min("sent_at").alias("started_at"),
            greatest(F.max("finished_at"), F.min("sent_at")).alias("ended_at"),
        )
        .join(runs, "run_id", "semi")
        .withColumn(
            "interval",
            explode(
                sequence(interval_index(boundaries[0]), interval_index(boundaries[-1]))
            ),
        )
    )
    pod_phases = (
        LookupTable(pod_activity, ["interval"])
        .join_onto(run_intervals, "left")
        .groupBy("run_id", started_at, ended_at, "pod")
        .agg(
            *[
                is_active_in_phase(phase).alias(name)
                for phase, name in enumerate(("before", "loaded", "after"))
            ],
            F.min(when(col("first_at") >= started_at, col("first_at"))).alias(
                "joined_at"
            ),
        )
    )
    first_new_pod_at = F.min(when(col("loaded") & ~col("before"), col("joined_at")))
    pod_counts = pod_phases.groupBy("run_id", started_at, ended_at).agg(
        *[
            count_if(name).cast("int").alias(f"pods_{name}")
            for name in ("before", "loaded", "after")
        ],
        seconds_between(started_at, first_new_pod_at)
        .cast("double")
        .alias("new_pod_delay_sec"),
    )
    pods_before = col("pods_before")
    pods_loaded = col("pods_loaded")
    pods_after = col("pods_after")
    verdict = (
        when((pods_before == 0) | (pods_loaded == 0), "no_data")
        .when(pods_loaded <= pods_before, "no_scale_out")
        .when(pods_after.between(1, pods_before), "scaled_back")
        .otherwise("scaled_out")
    )
    return pod_counts.withColumn("verdict", verdict)
