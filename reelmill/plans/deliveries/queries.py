"""Entry points for reports and jobs over the delivered files in a data directory's ``catalog_files`` table.

Jobs write to ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.catalog.cleaning import standardize_and_clean
from reelmill.plans.catalog.history import CRAWL_COLUMNS, get_latest_records
from reelmill.plans.catalog.mapping import FIELDS, MOVIES
from reelmill.plans.deliveries import ingest, inspection, reconciliation
from reelmill.sources.datasets import write_and_read_back
from reelmill.sources.delivered import file_format, with_format_override
from reelmill.sources.files import new_work_folder
from reelmill.sources.store import TableStore
from reelmill.sources.tables import read_table

# Supplier-specific aliases for the title and rating columns.
_SUPPLIER_COLUMN_ALIASES = {"title": ("label",), "rating": ("stars",)}


def _read_catalog_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "catalog_files")


def catalog_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's format, column count, record count and malformed record count."""
    return inspection.build_file_inventory(_read_catalog_files(spark, data_dir))


def catalog_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the name, inferred type and null count of each delivered file's columns."""
    return inspection.infer_schemas(_read_catalog_files(spark, data_dir))


def catalog_column_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the source column for each standard field in each delivered file."""
    return inspection.resolve_column_mappings(_read_catalog_files(spark, data_dir))


def catalog_layout_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the record acceptance rate per file layout to identify suppliers with data quality issues."""
    return ingest.compute_layout_acceptance(_read_catalog_files(spark, data_dir))


def csv_catalog_ingest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest CSV files with varying headers into a single typed table."""
    files = _read_catalog_files(spark, data_dir).where(file_format() == "csv")
    records = ingest.ingest_files(
        files, folder or new_work_folder(spark, "ingest"), "csv_records"
    )
    return records.select("file_id", *FIELDS)


def json_catalog_ingest(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Ingest JSON Lines files with varying keys into a single typed table, flagging malformed lines."""
    files = _read_catalog_files(spark, data_dir).where(file_format() == "json")
    records = ingest.ingest_files(
        files, folder or new_work_folder(spark, "ingest"), "json_records"
    )
    return records.select("file_id", "malformed", *FIELDS)


def catalog_consolidation(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Load all delivered files into one cleaned table, and return the ledger that makes reruns idempotent."""
    store = TableStore(spark, folder or new_work_folder(spark, "consolidation"))
    return ingest.consolidate(store, _read_catalog_files(spark, data_dir))


def catalog_recovery_job(
    spark: SparkSession,
    data_dir: str,
    folder: str = "",
    extra_names: Mapping[str, Sequence[str]] = _SUPPLIER_COLUMN_ALIASES,
    stated_format: str | None = None,
) -> DataFrame:
    """Consolidate the delivered files, then retry rejected files with additional column aliases."""
    files = with_format_override(_read_catalog_files(spark, data_dir), stated_format)
    mapping = MOVIES.extended(extra_names)
    folder = folder or new_work_folder(spark, "recovery")
    catalog_consolidation(spark, data_dir, folder)
    return ingest.retry_rejected_files(TableStore(spark, folder), files, mapping)


def supplier_reconciliation_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Link supplier records to the crawled catalog and report unmatched records and rating mismatches per supplier."""
    catalog = get_latest_records(
        standardize_and_clean(
            read_table(spark, data_dir, "movies_raw"), keep=CRAWL_COLUMNS
        ),
        fields=["movie_id", "title", "rating", "year"],
    )
    links = reconciliation.link_records(
        ingest.get_cleaned_records(_read_catalog_files(spark, data_dir)), catalog
    )
    links = write_and_read_back(
        links, folder or new_work_folder(spark, "reconciliation"), "supplier_links"
    )
    return reconciliation.compute_supplier_agreement(links)
