"""Catalog batch jobs that read an input path, write to an output directory and report through ``logging``."""

import json
import logging
import time
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    length,
    lit,
    when,
)
from pyspark.sql.types import StringType

from reelmill.functions.values import column_named
from reelmill.operators.profile import (
    describe_numeric_columns,
    infer_column_types,
    missing_ratio_aggs,
    require_non_empty,
)
from reelmill.operators.staging import (
    checkpointed,
    run_concurrently,
    repartition_across_cores,
)
from reelmill.plans.catalog import reports
from reelmill.plans.catalog.cleaning import (
    clean,
    standardize_and_clean,
    has_required_fields,
    standardize,
)
from reelmill.plans.catalog.mapping import ColumnMapping, resolve_mapping
from reelmill.plans.catalog.quality import cleaning_count_aggs
from reelmill.reporting import ObservedMetrics, log_rows
from reelmill.sources.datasets import (
    FORMATS,
    write_noop,
    infer_format,
    write_and_read_back,
    read_dataset,
)
from reelmill.sources.files import write_text

log = logging.getLogger(__name__)

CLEANED_OUTPUT = "cleaned_parquet"
REPORT_OUTPUTS = {
    "q1_genre_summary": reports.genre_summary,
    "q2_top_movies": reports.top_movies,
    "q3_year_trend": reports.year_trend,
    "q4_genre_top3_with_stats": reports.genre_leaders,
}
_SAMPLE_ROWS = 5


@dataclass(frozen=True)
class Benchmark:
    """The materialised genre aggregation and its benchmark metrics."""

    result: DataFrame
    metrics: dict[str, object]


def run_cleaning(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dataset_type: str | ColumnMapping = "movies",
    file_format: str | None = None,
) -> DataFrame:
    """Clean a raw catalog, write it to ``cleaned_parquet`` under the output path, and return it.

    ``file_format`` is inferred from the input path if omitted. ``dataset_type`` is a column mapping or the
    name of one.

    Raises ``ValueError`` before writing if the dataset type is unknown, the input is empty, or the title or
    rating column is missing. Nothing is written if the output path is empty.
    """
    mapping = resolve_mapping(dataset_type)
    file_format = file_format or infer_format(input_path)
    raw = _repartition_if_csv(
        require_non_empty(_read_raw(spark, input_path, file_format)), file_format
    )
    return _clean_and_write(_standardize(raw, mapping), output_path, ObservedMetrics())


def run_analysis(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    dataset_type: str | ColumnMapping = "movies",
    file_format: str | None = None,
) -> dict[str, DataFrame]:
    """Clean the catalog as in ``run_cleaning``, profile it, and write the four reports.

    Returns the five outputs by name. The raw rows are profiled in the pass that writes the cleaned table, and
    the reports are built from that table. Each has a few rows per genre or year and is written as a single
    CSV file for easy viewing. CSV and JSON column types are inferred for profiling only.
    """
    mapping = resolve_mapping(dataset_type)
    file_format = file_format or infer_format(input_path)
    raw = require_non_empty(_read_raw(spark, input_path, file_format))
    log.info("Raw schema\n%s", raw.schema.treeString())
    log_rows(log, "Raw rows", raw, _SAMPLE_ROWS)
    log_rows(log, "Standardised rows", _standardize(raw, mapping), _SAMPLE_ROWS)

    metrics = ObservedMetrics()
    raw = metrics.watch(
        _repartition_if_csv(raw, file_format),
        "Raw missing ratios",
        missing_ratio_aggs(raw.schema),
    )
    if file_format != "parquet" and (type_aggs := infer_column_types(raw.schema)):
        raw = metrics.watch(raw, "Inferred types", type_aggs)
    standardized = standardize(raw, mapping)
    standardized = metrics.watch(
        standardized,
        "Standardised missing ratios",
        missing_ratio_aggs(standardized.schema),
    )
    movies = _clean_and_write(standardized, output_path, metrics)
    if output_path:
        return _write_reports(movies, output_path)
    try:
        return _write_reports(movies.persist(), output_path)
    finally:
        movies.unpersist()


def describe_outputs(outputs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per ``run_analysis`` output with its format, row count and a control total of its ratings."""

    def describe_output(name: str, df: DataFrame) -> DataFrame:
        return df.agg(
            lit(name).alias("output_name"),
            lit("csv" if name in REPORT_OUTPUTS else "parquet").alias("file_format"),
            count("*").alias("row_count"),
            F.sum("rating" if "rating" in df.columns else "avg_rating").alias(
                "rating_total"
            ),
        )

    return reduce(
        DataFrame.unionByName,
        [describe_output(name, df) for name, df in outputs.items()],
    )


def run_benchmark(
    spark: SparkSession,
    input_path: str,
    dataset_type: str | ColumnMapping = "movies",
    metrics_path: str = "",
    executors: int = 1,
    file_format: str | None = None,
) -> Benchmark:
    """Time the genre aggregation from the start of the read until the result is materialised.

    ``executors`` is only a label in the metrics, which are also written as JSON if ``metrics_path`` is set.
    """
    mapping = resolve_mapping(dataset_type)
    file_format = file_format or infer_format(input_path)
    start_time = time.perf_counter()
    raw = _repartition_if_csv(_read_raw(spark, input_path, file_format), file_format)
    result = checkpointed(
        reports.compute_genre_averages(standardize_and_clean(raw, mapping))
    )
    elapsed_seconds = time.perf_counter() - start_time
    metrics = {
        "engine": "spark",
        "executors": executors,
        "time_sec": round(elapsed_seconds, 4),
        "result_rows": result.count(),
    }
    log.info("Benchmark %s", json.dumps(metrics))
    if metrics_path:
        write_text(spark, metrics_path, json.dumps(metrics, indent=2))
    return Benchmark(result, metrics)


def export_in_all_formats(raw: DataFrame, output_path: str) -> DataFrame:
    """Write the raw catalog as movies.csv, movies.json and movies.parquet, and read each back.

    Returns one row of reconciliation metrics per format: raw and cleaned row counts, text length in code
    points and average rating.
    """
    string_cols = [
        column_named(field.name)
        for field in raw.schema
        if isinstance(field.dataType, StringType)
    ]

    def export(file_format: str) -> DataFrame:
        name = f"movies.{file_format}"
        reloaded = write_and_read_back(raw, output_path, name, infer_format(name))
        reloaded = reloaded.withColumn(
            "text_length", length(concat_ws("", *string_cols))
        )
        return standardize(reloaded, keep=["text_length"]).agg(
            lit(file_format).alias("file_format"),
            count("*").alias("raw_count"),
            coalesce(F.sum("text_length"), lit(0)).alias("text_length"),
            count_if(has_required_fields()).alias("cleaned_count"),
            avg(when(has_required_fields(), col("rating"))).alias("avg_rating"),
        )

    return reduce(
        DataFrame.unionByName, run_concurrently(raw.sparkSession, export, FORMATS)
    )


def _read_raw(spark: SparkSession, input_path: str, file_format: str) -> DataFrame:
    if not input_path:
        raise ValueError("An input path is required.")
    return read_dataset(spark, input_path, file_format)


def _repartition_if_csv(raw: DataFrame, file_format: str) -> DataFrame:
    """Repartition CSV input to parallelise downstream work, since each CSV file is read by a single task."""
    return repartition_across_cores(raw) if file_format == "csv" else raw


def _standardize(raw: DataFrame, mapping: ColumnMapping) -> DataFrame:
    log.info("Column mapping %s", mapping.resolve(raw.columns))
    return standardize(raw, mapping)


def _clean_and_write(
    standardized: DataFrame, output_path: str, metrics: ObservedMetrics
) -> DataFrame:
    movies = clean(metrics.watch(standardized, "Row counts", cleaning_count_aggs()))
    if output_path:
        movies = write_and_read_back(movies, output_path, CLEANED_OUTPUT)
    else:
        write_noop(movies)
    metrics.report(log)
    return movies


def _write_reports(movies: DataFrame, output_path: str) -> dict[str, DataFrame]:
    def run_report(name: str) -> DataFrame:
        report = REPORT_OUTPUTS[name](movies)
        if output_path:
            report = write_and_read_back(report.coalesce(1), output_path, name, "csv")
        log_rows(log, name, report)
        return report

    log_rows(
        log,
        "Numeric summary",
        describe_numeric_columns(movies, ["rating", "year", "votes"]),
    )
    results = run_concurrently(movies.sparkSession, run_report, list(REPORT_OUTPUTS))
    return {CLEANED_OUTPUT: movies, **dict(zip(REPORT_OUTPUTS, results))}
