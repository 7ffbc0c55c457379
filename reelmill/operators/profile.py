"""Data profiling for arbitrary tables. Each profile covers all its columns in a single pass."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    desc,
    every,
    hll_sketch_estimate,
    inline,
    lit,
    stddev_samp,
    struct,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelmill.functions.values import column_named, is_blank
from reelmill.operators.ranking import get_top_n_per_group
from reelmill.operators.sketches import distinct_sketch

_LONG_PATTERN = r"\A-?[0-9]{1,18}\z"
_DOUBLE_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def require_non_empty(df: DataFrame) -> DataFrame:
    """Return ``df`` unchanged, or raise ``ValueError`` if it is empty."""
    if df.select().isEmpty():
        raise ValueError("The input has no rows.")
    return df


def compute_missing_ratios(df: DataFrame) -> DataFrame:
    """Return one row with each column's null or blank ratio, to four decimals. Raises ``ValueError`` on empty input."""
    return require_non_empty(df).agg(*missing_ratio_aggs(df.schema))


def missing_ratio_aggs(schema: StructType) -> list[Column]:
    """Build the aggregate expressions for ``compute_missing_ratios``."""

    def build_missing_ratio(field: StructField) -> Column:
        value = column_named(field.name)
        is_missing = (
            is_blank(value)
            if isinstance(field.dataType, StringType)
            else value.isNull()
        )
        return F.round(avg(is_missing.cast("int")), 4).alias(field.name)

    return [build_missing_ratio(field) for field in schema]


def infer_column_type(text: Column) -> Column:
    """Aggregate to 'long' or 'double' if all non-null values match that type; 'string' otherwise or if all are null."""
    return (
        when(every(text.rlike(_LONG_PATTERN)), "long")
        .when(every(text.rlike(_DOUBLE_PATTERN)), "double")
        .otherwise("string")
    )


def infer_column_types(schema: StructType) -> list[Column]:
    """Apply ``infer_column_type`` to every string column."""
    string_cols = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    return [infer_column_type(column_named(name)).alias(name) for name in string_cols]


def describe_numeric_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with the count, mean, sample standard deviation, min and max of non-null values."""

    def build_metrics(value: Column) -> dict[str, Column]:
        numeric_value = value.cast("double")
        return {
            "value_count": count(numeric_value),
            "mean_value": avg(numeric_value),
            "std_value": stddev_samp(numeric_value),
            "min_value": F.min(numeric_value),
            "max_value": F.max(numeric_value),
        }

    return _profile_columns(df, columns, build_metrics)


def estimate_distinct_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its non-null count and approximate distinct count."""

    def build_metrics(value: Column) -> dict[str, Column]:
        return {
            "value_count": count(value),
            "distinct_estimate": hll_sketch_estimate(distinct_sketch(value)),
        }

    return _profile_columns(df, columns, build_metrics)


def get_top_values(df: DataFrame, columns: Sequence[str], n: int = 10) -> DataFrame:
    """Return the ``n`` most frequent non-null values of each column, with their share of all rows."""
    value_counts = (
        df.select([column_named(name).cast("string").alias(name) for name in columns])
        .unpivot([], None, "column_name", "raw_value")
        .where(col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(count("*").alias("value_count"))
    )
    top_values = get_top_n_per_group(
        value_counts, "column_name", [desc("value_count"), "raw_value"], n, "value_rank"
    )
    row_share = col("value_count") / df.agg(count("*")).scalar()
    return top_values.select(
        "column_name",
        "value_rank",
        "raw_value",
        "value_count",
        row_share.alias("row_share"),
    )


def _profile_columns(
    df: DataFrame,
    columns: Sequence[str],
    build_metrics: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    def build_profile(name: str) -> Column:
        metric_cols = [
            metric.alias(metric_name)
            for metric_name, metric in build_metrics(column_named(name)).items()
        ]
        return struct(lit(name).alias("column_name"), *metric_cols)

    return df.agg(array(*map(build_profile, columns)).alias("profiles")).select(
        inline("profiles")
    )
