"""Ingest delivered files into a single table with the standard schema."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    lit,
    min_by,
    sort_array,
    struct,
    to_json,
    transform,
    try_divide,
    when,
)

from reelmill.functions.arrays import last_index_of
from reelmill.operators.lookup import LookupTable
from reelmill.operators.ranking import get_latest_per_key
from reelmill.operators.staging import with_column_evaluated_once, written
from reelmill.plans.catalog.cleaning import (
    clean,
    has_required_fields,
    parse_standard_fields,
)
from reelmill.plans.catalog.mapping import (
    FIELDS,
    FIELDS_DDL,
    MOVIES,
    REQUIRED_FIELDS,
    ColumnMapping,
)
from reelmill.plans.deliveries.inspection import (
    resolve_column_mappings,
    infer_schemas,
    split_and_match_columns,
)
from reelmill.reporting import ObservedMetrics
from reelmill.sources.datasets import write_and_read_back
from reelmill.sources.delivered import is_first_part, parse_records
from reelmill.sources.store import Table, TableStore

log = logging.getLogger(__name__)

STATUSES = ("loaded", "empty", "no_title", "no_rating")
MOVIES_TABLE = Table("movies", f"file_id bigint, {FIELDS_DDL}")
# seen_in and tried_in are the store versions at which a file was first seen and last attempted.
LEDGER_TABLE = Table(
    "ledger",
    "file_id bigint, status string, raw_count bigint, cleaned_count bigint, avg_rating double, "
    "path string, seen_in bigint, tried_in bigint",
    lambda entries: get_latest_per_key(
        entries, ["file_id"], ["tried_in"], seen_in=F.min("seen_in")
    ),
)
RECOVERIES_TABLE = Table(
    "recoveries",
    "file_id bigint, old_status string, status string, title_column string, rating_column string, "
    "raw_schema string, raw_count bigint, cleaned_count bigint, avg_rating double, tried_in bigint",
    lambda attempts: get_latest_per_key(
        attempts, ["file_id"], ["tried_in"], old_status=min_by("old_status", "tried_in")
    ),
)
_OUTCOME_COLUMNS = ["status", "raw_count", "cleaned_count", "avg_rating"]
_RECORD_COLUMNS = ["file_id", "file_format", "malformed", *FIELDS]
# A file of this size is under 1% of the default input partition size, so it cannot cause a straggler task.
_SMALL_FILE_BYTES = 1 << 20


def standard_records(
    files: DataFrame, mapping: ColumnMapping = MOVIES, generate_ids: bool = False
) -> DataFrame:
    """Standardize all records from files with title and rating columns, resolving column names per file.

    Returns ``file_id``, ``file_format``, ``malformed`` (true for an invalid JSON line) and the six typed fields.
    With ``generate_ids``, files without an ID column get IDs derived from the file ID and record number.
    """
    return _standardize_loadable_parts(
        split_and_match_columns(files, mapping), generate_ids
    ).select(_RECORD_COLUMNS)


def get_cleaned_records(files: DataFrame, mapping: ColumnMapping = MOVIES) -> DataFrame:
    """Return the ``standard_records`` that pass cleaning, with their source ``file_id`` and ``path``."""
    parts = split_and_match_columns(files, mapping, in_place_bytes=_SMALL_FILE_BYTES)
    return clean(_standardize_loadable_parts(parts, generate_ids=False)).select(
        "file_id", "path", *FIELDS
    )


def ingest_files(
    files: DataFrame, folder: str, table_name: str, mapping: ColumnMapping = MOVIES
) -> DataFrame:
    """Write the ``standard_records`` as a Parquet table under ``folder`` and log file counts by load status."""
    metrics = ObservedMetrics()
    file_counts = [
        count_if(is_first_part() & (_load_status() == status)).alias(status)
        for status in STATUSES
    ]
    parts = metrics.watch(
        split_and_match_columns(files, mapping), f"Files for {table_name}", file_counts
    )
    records = write_and_read_back(
        _standardize_loadable_parts(parts, generate_ids=False).select(_RECORD_COLUMNS),
        folder,
        table_name,
    )
    metrics.report(log)
    return records


def consolidate(
    store: TableStore, files: DataFrame, mapping: ColumnMapping = MOVIES
) -> DataFrame:
    """Clean and load files not yet in the ledger into the movies table, and return the ledger.

    Rows and ledger entries are committed atomically, so reruns and restarts never load a file twice. Rejected
    files are recorded as 'empty', 'no_title' or 'no_rating', and files without content as 'skipped'.
    """
    if store.has_applied("files"):
        new_file_ids = LookupTable(
            files.select("file_id").join(store.read(LEDGER_TABLE), "file_id", "anti"),
            ["file_id"],
        )
        files = (
            written(new_file_ids.join_onto(files, "semi"))
            if new_file_ids.row_count
            else None
        )
    if files is not None:
        _load_files(store, files, mapping)
        store.commit("files")
    return store.read(LEDGER_TABLE).select("file_id", *_OUTCOME_COLUMNS)


def retry_rejected_files(
    store: TableStore, files: DataFrame, mapping: ColumnMapping
) -> DataFrame:
    """Retry files rejected for a missing title or rating column, using an updated mapping.

    Returns one row per file retried in this or an earlier run, with its original rejection status (``old_status``),
    new ledger entry, matched ``title_column`` and ``rating_column``, and inferred ``raw_schema``.
    Other files are not parsed, and existing rows are not modified.
    """
    rejected = store.read(LEDGER_TABLE).where(
        col("status").isin("no_title", "no_rating")
    )
    rejected = LookupTable(
        rejected.select("file_id", col("status").alias("old_status")), ["file_id"]
    )
    retry_files = written(rejected.join_onto(files))
    ledger_entries = _load_files(store, retry_files, mapping)

    def get_source_column(field: str) -> Column:
        return F.max(when(col("target") == field, col("source_column"))).alias(
            f"{field}_column"
        )

    source_columns = (
        resolve_column_mappings(retry_files, mapping)
        .groupBy("file_id")
        .agg(*map(get_source_column, REQUIRED_FIELDS))
    )
    schema_field = struct(
        "column_position", concat_ws(":", "column_name", "inferred_type").alias("typed")
    )
    schemas = (
        infer_schemas(retry_files)
        .groupBy("file_id")
        .agg(sort_array(collect_list(schema_field)).alias("columns"))
    )
    recoveries = (
        ledger_entries.join(rejected.table, "file_id")
        .join(source_columns, "file_id")
        .join(schemas, "file_id", "left")
    )
    store.add(
        RECOVERIES_TABLE,
        recoveries.withColumn("raw_schema", concat_ws("|", "columns.typed")),
    )
    store.commit("recovery")
    return store.read(RECOVERIES_TABLE).drop("tried_in")


def find_superseded_files(store: TableStore) -> DataFrame:
    """Return the ``file_id`` and ``path`` of files replaced by another file at the same path in a later run."""
    ledger = store.read(LEDGER_TABLE)
    latest_versions = LookupTable(
        ledger.groupBy("path").agg(F.max("seen_in").alias("newest")), ["path"]
    )
    return (
        latest_versions.join_onto(ledger)
        .where(col("seen_in") < col("newest"))
        .select("file_id", "path")
    )


def read_current_movies(store: TableStore) -> DataFrame:
    """Read the stored movies, excluding rows from files superseded by a corrected file in the landing folder."""
    return LookupTable(find_superseded_files(store), ["file_id"]).join_onto(
        store.read(MOVIES_TABLE), "anti"
    )


def compute_layout_acceptance(
    files: DataFrame, mapping: ColumnMapping = MOVIES
) -> DataFrame:
    """Compute the record acceptance rate and mean rating for each file layout.

    A layout is a file format plus a list of column names, and usually corresponds to one supplier. A mean
    rating far outside the expected range indicates an incorrectly mapped column.
    """
    records = _standardize_parts(
        split_and_match_columns(files, mapping), generate_ids=False
    )
    raw_count = F.sum("raw_count")
    cleaned_count = F.sum("cleaned_count")
    return (
        _summarize_file_outcomes(records, "file_format", "column_names")
        .groupBy("file_format", to_json("column_names").alias("column_names"), "status")
        .agg(
            count("*").alias("file_count"),
            raw_count.alias("raw_count"),
            cleaned_count.alias("cleaned_count"),
            try_divide(cleaned_count, raw_count).alias("cleaned_share"),
            try_divide(
                F.sum(col("avg_rating") * col("cleaned_count")), cleaned_count
            ).alias("avg_rating"),
        )
    )


def _load_files(
    store: TableStore, files: DataFrame, mapping: ColumnMapping
) -> DataFrame:
    """Parse the files once, add their movies and ledger entries to the store, and return the entries."""
    records = _standardize_parts(
        split_and_match_columns(files, mapping), generate_ids=True
    )
    records = records.select(
        "file_id", "path", "status", "raw_count", *FIELDS
    ).persist()
    try:
        store.add(MOVIES_TABLE, clean(records))
        version_columns = dict.fromkeys(["seen_in", "tried_in"], lit(store.version))
        return store.add(
            LEDGER_TABLE,
            _summarize_file_outcomes(records, "path").withColumns(version_columns),
        )
    finally:
        records.unpersist()


def _summarize_file_outcomes(records: DataFrame, *metadata_columns: str) -> DataFrame:
    """Return one row per file with the count and mean rating of the records that pass cleaning."""
    return records.groupBy("file_id", *metadata_columns, "status", "raw_count").agg(
        count_if(has_required_fields()).alias("cleaned_count"),
        avg(when(has_required_fields(), col("rating"))).alias("avg_rating"),
    )


def _standardize_loadable_parts(parts: DataFrame, generate_ids: bool) -> DataFrame:
    return _standardize_parts(parts.where(_load_status() == "loaded"), generate_ids)


def _standardize_parts(parts: DataFrame, generate_ids: bool) -> DataFrame:
    """Return typed records with file metadata. A rejected part is not parsed and yields one row of null fields."""
    parts = parts.withColumns(
        {"status": _load_status(), "sources": array(*map(_source_column, FIELDS))}
    )
    parts = parts.withColumn("records", when(col("status") == "loaded", col("records")))
    source_values = transform(
        "sources", lambda name: get("values", last_index_of(col("names"), name))
    )
    records = with_column_evaluated_once(
        parse_records(parts, keep_empty_files=True), "texts", source_values
    )
    raw_fields = {field: col("texts")[index] for index, field in enumerate(FIELDS)}
    if generate_ids:
        is_id_column_missing = col("sources")[FIELDS.index("movie_id")].isNull()
        generated_id = concat_ws("-", lit("file"), "file_id", "record_no")
        raw_fields["movie_id"] = when(is_id_column_missing, generated_id).otherwise(
            raw_fields["movie_id"]
        )
    metadata_columns = [
        "file_id",
        "path",
        "file_format",
        "column_names",
        "status",
        col("record_count").alias("raw_count"),
    ]
    return records.select(
        *metadata_columns,
        isnull("values").alias("malformed"),
        *parse_standard_fields(raw_fields),
    )


def _source_column(field: str) -> Column:
    return col("matches")[field]["source_column"]


def _load_status() -> Column:
    return (
        when(col("record_count").isNull(), "skipped")
        .when(col("record_count") == 0, "empty")
        .when(_source_column("title").isNull(), "no_title")
        .when(_source_column("rating").isNull(), "no_rating")
        .otherwise("loaded")
    )
