"""Queries over the ``api_requests`` table in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.traffic import key_value, usage
from reelmill.sources.tables import read_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests")


def kv_write_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the key and value of each write request, or the reason it was rejected."""
    return key_value.get_write_attempts(_read_requests(spark, data_dir))


def kv_key_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value and the read and write counts for each requested key."""
    return key_value.compute_key_states(_read_requests(spark, data_dir))


def kv_read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expected value of each read request as of its timestamp."""
    return key_value.compute_expected_reads(_read_requests(spark, data_dir))


def visit_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visit counter's expected running total at each visit."""
    return usage.compute_running_visit_counts(_read_requests(spark, data_dir))


def endpoint_request_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct clients per day, method and endpoint."""
    return usage.count_endpoint_requests(_read_requests(spark, data_dir))


def distinct_clients_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct client counts."""
    return usage.estimate_distinct_clients(_read_requests(spark, data_dir))


def pod_load_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when the service scaled out or in, and how evenly traffic was distributed across pods."""
    return usage.compute_pod_balance(_read_requests(spark, data_dir))


def pod_scaling_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pod start and stop event, with the resulting pod count and the preceding load."""
    return usage.detect_scaling_events(_read_requests(spark, data_dir))
