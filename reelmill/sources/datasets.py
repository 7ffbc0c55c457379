"""Read and write datasets as Parquet, JSON Lines, CSV or plain text."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import array, min_by, monotonically_increasing_id
from pyspark.sql.types import StructType

from reelmill.sources.files import join_path

# RFC 4180: a quote is escaped by doubling it. Without the last option the reader would drop U+0000.
_CSV_DIALECT = {"header": "true", "escape": '"', "charToEscapeQuoteEscaping": '"'}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        **_TIMESTAMP_OPTIONS,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # Keep null fields, or an all-null column would be missing from the output files.
    "json": {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    "parquet": {},
}
FORMATS = tuple(_WRITE_OPTIONS)
HEADER_MISMATCH_MESSAGE = "The files have different CSV headers. The command consolidate reads each under its own."


def infer_format(path: str) -> str:
    """Infer the format from a path component named *.parquet or *.json, defaulting to CSV."""
    normalized_path = path.lower() + "/"
    return next(
        (name for name in ("parquet", "json") if f".{name}/" in normalized_path), "csv"
    )


def read_dataset(
    spark: SparkSession,
    path: str,
    file_format: str | None = None,
    *,
    schema: StructType | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a file or folder, inferring the format from its path if none is given.

    CSV and JSON values are read as strings unless ``infer_types`` is set: inference turns the id '007' into 7
    and the vote count 1234 into 1234.0. Each CSV file is read by a single task. Mismatched CSV headers would
    misalign columns, so they raise an error, either here or when the DataFrame is evaluated.
    """
    file_format = _validate_format(file_format or infer_format(path))
    options = {
        "csv": {**_CSV_DIALECT, "inferSchema": infer_types, "multiLine": True},
        "json": {"primitivesAsString": not infer_types},
        "parquet": {},
    }
    df = spark.read.load(path, file_format, schema, **options[file_format])
    if file_format == "csv" and len(df.inputFiles()) > 1:
        return _validate_csv_headers(df, path, options["csv"])
    return df


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read plain text files into ``file_name`` and ``line`` columns, one row per line."""
    return spark.read.text(path).selectExpr(
        "_metadata.file_path AS file_name", "value AS line"
    )


def write_dataset(df: DataFrame, path: str, file_format: str | None = None) -> None:
    """Write a DataFrame to a new folder so that strings round-trip through ``read_dataset``.

    The only exception is that CSV cannot distinguish empty strings from nulls. Fails if the path already exists.
    """
    _create_writer(df, file_format or infer_format(path)).save(path)


def write_and_read_back(
    df: DataFrame, folder: str, name: str, file_format: str = "parquet"
) -> DataFrame:
    """Overwrite the named dataset in a job's output folder and return a DataFrame that reads it back."""
    path = join_path(folder, name)
    _create_writer(df, file_format).mode("overwrite").save(path)
    return read_dataset(df.sparkSession, path, file_format, schema=df.schema)


def write_noop(df: DataFrame) -> None:
    """Force full evaluation of a DataFrame by writing it to the noop sink."""
    df.write.format("noop").mode("append").save()


def _validate_csv_headers(df: DataFrame, path: str, options: dict) -> DataFrame:
    """Check that all headers match. Spark does this on read unless it renamed a column, which costs an extra scan."""
    reader = df.sparkSession.read
    string_schema = ", ".join(f"c{index} string" for index in range(len(df.columns)))
    raw_df = reader.options(**{**options, "header": False}).csv(path, string_schema)
    if [tuple(row) for row in raw_df.take(1)] == [tuple(df.columns)]:
        return reader.options(**options).csv(path, df.schema, enforceSchema=False)
    row_id = monotonically_increasing_id().alias("serial")
    indexed_df = raw_df.select(
        "_metadata.file_path", array("*").alias("fields"), row_id
    )
    headers_df = indexed_df.groupBy("file_path").agg(
        min_by("fields", "serial").alias("header")
    )
    if headers_df.select("header").distinct().count() > 1:
        raise ValueError(HEADER_MISMATCH_MESSAGE)
    return df


def _create_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    return df.write.format(file_format).options(
        **_WRITE_OPTIONS[_validate_format(file_format)]
    )


def _validate_format(file_format: str) -> str:
    if file_format not in FORMATS:
        raise ValueError(
            f"Unknown format {file_format!r}; expected one of {', '.join(FORMATS)}."
        )
    return file_format
