"""Report queries over the ``load_runs`` and ``load_samples`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.loadtests import autoscaling, reports
from reelmill.sources.tables import read_table


def _read_runs_and_samples(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_runs"), read_table(
        spark, data_dir, "load_samples"
    )


def load_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request count, success count, elapsed time and throughput of each load test."""
    return reports.summarize_runs(*_read_runs_and_samples(spark, data_dir))


def load_progress_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each load test's cumulative success count after every 500 completed requests."""
    return reports.compute_progress_milestones(
        read_table(spark, data_dir, "load_samples")
    )


def load_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each load test reached its configured concurrency."""
    return reports.compute_peak_concurrency(*_read_runs_and_samples(spark, data_dir))


def load_latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report median and tail latency by target and concurrency."""
    return reports.compute_latency_quantiles(*_read_runs_and_samples(spark, data_dir))


def load_speedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each target's speedup from additional workers and the implied parallel fraction."""
    return reports.compute_speedups(*_read_runs_and_samples(spark, data_dir))


def load_failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report timeouts, refusals and server errors per target, with the lowest concurrency at which each occurs."""
    return reports.summarize_failure_causes(*_read_runs_and_samples(spark, data_dir))


def autoscaling_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether the service scaled out during each load test, how quickly, and whether it scaled back in."""
    requests = read_table(spark, data_dir, "api_requests")
    return autoscaling.evaluate_autoscaling(
        *_read_runs_and_samples(spark, data_dir), requests
    )
