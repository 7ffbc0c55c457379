"""Profile delivered files and infer their schemas. Each file is a row of ``file_id``, ``path`` and ``content``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    get,
    inline,
    lit,
    posexplode,
    row_number,
    size,
    struct,
    when,
)

from reelmill.functions.arrays import last_index_of
from reelmill.operators.column_matching import match_in_header, normalize_header
from reelmill.operators.profile import infer_column_type
from reelmill.operators.staging import with_column_evaluated_once
from reelmill.plans.catalog.mapping import FIELDS, MOVIES, ColumnMapping
from reelmill.sources.delivered import (
    extract_column_names,
    is_csv,
    malformed_record_count,
    parse_records,
    split_files,
)


def build_file_inventory(files: DataFrame) -> DataFrame:
    """Return each file's format, column count, record count and malformed record count."""
    return (
        split_files(files)
        .groupBy(
            "file_id",
            "file_format",
            size("column_names").alias("column_count"),
            "record_count",
        )
        .agg(F.sum(malformed_record_count()).alias("malformed_count"))
    )


def infer_schemas(files: DataFrame) -> DataFrame:
    """Return the position, name, inferred type and null count of each file's columns, without sampling."""
    index, value = col("index"), col("value")
    column_stats = (
        parse_records(split_files(files), keep_empty_files=True)
        .select("*", posexplode("names").alias("index", "column_name"))
        # Identify CSV columns by position and JSON fields by name, keeping the last occurrence of a duplicate key.
        .where(is_csv() | (index == last_index_of(col("names"), col("column_name"))))
        .withColumns({"value": get("values", index), "index": when(is_csv(), index)})
        .groupBy("file_id", "index", "column_name")
        .agg(
            infer_column_type(value).alias("inferred_type"),
            (F.max("record_count") - count(value)).alias("null_count"),
        )
    )
    position = (
        row_number().over(Window.partitionBy("file_id").orderBy("index", "column_name"))
        - 1
    )
    return column_stats.select(
        "file_id",
        position.alias("column_position"),
        "column_name",
        "inferred_type",
        "null_count",
    )


def split_and_match_columns(
    files: DataFrame, mapping: ColumnMapping, in_place_bytes: int = 0
) -> DataFrame:
    """Run ``split_files`` and add ``matches``, holding each standard field's ``source_column`` and ``match_kind``."""
    return _with_column_matches(split_files(files, in_place_bytes), mapping)


def resolve_column_mappings(
    files: DataFrame, mapping: ColumnMapping = MOVIES
) -> DataFrame:
    """Return the source column and match kind for each standard field (six rows per file)."""
    field_mappings = [
        struct(lit(field).alias("target"), f"matches.{field}.*") for field in FIELDS
    ]
    return _with_column_matches(extract_column_names(files), mapping).select(
        "file_id", inline(array(*field_mappings))
    )


def _with_column_matches(df: DataFrame, mapping: ColumnMapping) -> DataFrame:
    column_names = col("column_names")
    matches = [
        match_in_header(column_names, col("forms"), synonyms, mapping.fuzzy).alias(
            field
        )
        for field, synonyms in mapping.synonyms.items()
    ]
    return with_column_evaluated_once(
        df.withColumn("forms", normalize_header(column_names)),
        "matches",
        struct(*matches),
    ).drop("forms")
