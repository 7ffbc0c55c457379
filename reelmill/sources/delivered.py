"""Read delivered CSV and JSON Lines files with varying schemas as rows of ``file_id``, ``path``, ``content``.

Spark's readers apply one schema to all files. Here each header is treated as data, so any number of schemas can be
read together. Each file is loaded as a single value, which limits it to 2 GB; use ``read_dataset`` for larger files.
"""

from urllib.parse import urlsplit

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    get,
    greatest,
    inline,
    isnull,
    lit,
    map_keys,
    map_values,
    octet_length,
    posexplode,
    posexplode_outer,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from reelmill.functions.csv_text import (
    parse_csv_fields,
    split_csv_records,
    count_csv_fields,
    first_csv_record,
)
from reelmill.functions.json_text import is_json_object, json_keys, json_members
from reelmill.functions.text import non_empty_lines
from reelmill.operators.staging import (
    repartition_across_cores,
    with_column_evaluated_once,
)
from reelmill.sources.files import list_files

DELIVERY_FORMATS = ("csv", "json")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_RECORDS_PER_PART = 500
_LISTING_TYPE = pa.struct(
    {"path": pa.string(), "size": pa.int64(), "changed": pa.int64()}
)


def read_landing_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively, one row per file. ``file_id`` is a hash of path, size and modification time.

    Spark skips files and folders whose names start with an underscore or a dot. These hidden files still get
    a row, with null ``content``.
    """
    text_df = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    visible_paths = {urlsplit(url).path for url in text_df.inputFiles()}
    listed_files = [
        (urlsplit(file[0]).path in visible_paths, file)
        for file in list_files(spark, folder)
    ]

    def create_placeholder_df(files: list[tuple], content: str | None) -> DataFrame:
        listing = pa.Table.from_struct_array(pa.array(files, _LISTING_TYPE))
        return spark.createDataFrame(listing).withColumn(
            "content", lit(content).cast("string")
        )

    content_df = text_df.selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_size AS size",
        "unix_millis(_metadata.file_modification_time) AS changed",
        "value AS content",
    )
    empty_files_df = create_placeholder_df(
        [file for is_visible, file in listed_files if is_visible and file[1] == 0], ""
    )
    hidden_files_df = create_placeholder_df(
        [file for is_visible, file in listed_files if not is_visible], None
    )
    files_df = (
        content_df.where("size > 0")
        .unionByName(empty_files_df)
        .unionByName(hidden_files_df)
    )
    return files_df.select(
        xxhash64("path", "size", "changed").alias("file_id"), "path", "content"
    )


def file_format() -> Column:
    """Return 'json' if ``path`` has a component named *.json (case-insensitive), otherwise 'csv'."""
    return when(col("path").rlike(r"(?i)\.json(/|\z)"), "json").otherwise("csv")


def with_format_override(files_df: DataFrame, format_override: str | None) -> DataFrame:
    """Override the format inferred from the paths, if one is given. Raises ``ValueError`` for an unknown format."""
    if format_override and format_override not in DELIVERY_FORMATS:
        raise ValueError(
            f"Unknown format {format_override!r}; expected one of {', '.join(DELIVERY_FORMATS)}."
        )
    return (
        files_df.withColumn("stated_format", lit(format_override))
        if format_override
        else files_df
    )


def extract_column_names(files_df: DataFrame) -> DataFrame:
    """Return the ``file_id`` and ``column_names`` of each file. For CSV, only the header is parsed."""
    return _with_file_records(
        repartition_across_cores(files_df),
        array(first_csv_record(_content_without_bom())),
    ).select("file_id", "column_names")


def split_files(files_df: DataFrame, in_place_bytes: int = 0) -> DataFrame:
    """Split files into parts, each with raw ``records`` starting at offset ``first_record``, plus file metadata.

    The metadata is ``file_id``, ``path``, ``file_format``, ``record_count`` and ``column_names``, which CSV parts
    also expose as ``header``. The columns of a JSON Lines file are all its top-level keys, in code point order.

    The task that reads a file only identifies its records and columns. Parts of a few hundred records are then
    repartitioned across all tasks, so one large file does not skew value parsing. If ``in_place_bytes`` is set,
    files up to that size stay in their input partition, which avoids shuffling them at the cost of an extra scan.
    """
    num_partitions = max(
        files_df.sparkSession.sparkContext.defaultParallelism,
        files_df.rdd.getNumPartitions(),
    )
    if in_place_bytes:
        skip_shuffle = isnull("content") | (octet_length("content") <= in_place_bytes)
        parts_df = _split_into_parts(files_df.where(skip_shuffle)).unionByName(
            _split_into_parts(files_df.where(~skip_shuffle)).repartition(num_partitions)
        )
    else:
        parts_df = _split_into_parts(files_df).repartition(num_partitions)
    return parts_df.withColumn("header", when(is_csv(), col("column_names")))


def is_csv() -> Column:
    """Return whether a part belongs to a CSV file; all other parts are JSON Lines."""
    return col("file_format") == "csv"


def is_first_part() -> Column:
    """Return whether a part is the first of its file. Every file has exactly one, even if empty."""
    return col("first_record") == 0


def malformed_record_count() -> Column:
    """Count a part's CSV records whose field count differs from the header, or lines that are not one JSON object."""
    malformed_csv = F.filter(
        "records", lambda record: count_csv_fields(record) != size("header")
    )
    malformed_json = F.filter("records", lambda record: ~is_json_object(record))
    return size(when(is_csv(), malformed_csv).otherwise(malformed_json))


def parse_records(parts_df: DataFrame, keep_empty_files: bool = False) -> DataFrame:
    """Explode and parse ``records`` into one row each, with ``record_no`` and the arrays ``names`` and ``values``.

    A CSV record takes its names from the header, and extra values are dropped. A JSON line uses its own keys
    and values; both arrays are null if it is malformed. With ``keep_empty_files``, a file with no records
    yields one row with no values and a null ``record_no``.
    """
    explode = posexplode_outer if keep_empty_files else posexplode
    record = col("record")
    records_df = parts_df.select("*", explode("records").alias("index", "record"))
    records_df = with_column_evaluated_once(
        records_df, "members", when(~is_csv(), json_members(record))
    )
    csv_fields = coalesce(F.slice(parse_csv_fields(record), 1, size("header")), array())
    records_df = with_column_evaluated_once(
        records_df,
        "values",
        when(is_csv(), csv_fields).otherwise(map_values("members")),
    )
    return records_df.withColumns(
        {
            "record_no": col("first_record") + col("index"),
            "names": coalesce("header", map_keys("members")),
        }
    ).drop("records", "first_record", "index", "record", "members")


def _content_without_bom() -> Column:
    content = col("content")
    return when(
        content.startswith(_BYTE_ORDER_MARK), substr(content, lit(2))
    ).otherwise(content)


def _split_into_parts(files_df: DataFrame) -> DataFrame:
    offsets = sequence(
        lit(0), greatest(size("records") - 1, lit(0)), lit(_RECORDS_PER_PART)
    )
    parts = transform(
        offsets,
        lambda offset: struct(
            offset, F.slice("records", offset + 1, _RECORDS_PER_PART)
        ),
    )
    file_records_df = _with_file_records(
        files_df, split_csv_records(_content_without_bom())
    )
    return file_records_df.select(
        *file_records_df.drop("records").columns,
        inline(parts).alias("first_record", "records"),
    )


def _with_file_records(files_df: DataFrame, csv_lines: Column) -> DataFrame:
    """Return each file's metadata and ``records`` array. ``record_count`` is null if the content is null."""
    lines = col("lines")
    csv_columns = transform(
        parse_csv_fields(get(lines, 0)),
        lambda name, index: coalesce(name, concat(lit("_c"), index.cast("string"))),
    )
    json_columns = sort_array(
        array_distinct(flatten(array_compact(transform(lines, json_keys))))
    )
    records = when(is_csv(), F.slice(lines, 2, size(lines))).otherwise(lines)
    has_format_override = "stated_format" in files_df.columns
    files_df = files_df.withColumn(
        "file_format", col("stated_format") if has_format_override else file_format()
    )
    files_df = with_column_evaluated_once(
        files_df,
        "lines",
        when(is_csv(), csv_lines).otherwise(non_empty_lines(_content_without_bom())),
    )
    return files_df.select(
        "file_id",
        "path",
        "file_format",
        coalesce(when(is_csv(), csv_columns).otherwise(json_columns), array()).alias(
            "column_names"
        ),
        array_size(records).cast("bigint").alias("record_count"),
        records.alias("records"),
    )
