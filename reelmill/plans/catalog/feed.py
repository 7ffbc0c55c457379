"""Parse the movie change feed and upsert it into the stored catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, struct, when

from reelmill.functions.json_text import parse_json_fields
from reelmill.operators.ranking import get_latest_per_key
from reelmill.operators.staging import with_column_evaluated_once
from reelmill.plans.catalog.cleaning import (
    FILL_DEFAULTS,
    has_usable_id,
    has_required_fields,
    parse_standard_fields,
)
from reelmill.plans.catalog.mapping import FIELDS, FIELDS_DDL
from reelmill.sources.store import Table, TableStore

MESSAGE_ORDER = ("sent_at", "message_id")

_PAYLOAD_MEMBERS = {
    "movie_id": "id",
    "title": "name",
    "rating": "score",
    "genres": "category",
    "year": "release_date",
    "votes": "rating_num",
}
_COMPARED_FIELDS = [field for field in FIELDS if field != "movie_id"]


def clean_messages(feed: DataFrame) -> DataFrame:
    """Parse the JSON ``payload`` of a batch or streaming feed, adding ``status`` and the six cleaned fields.

    The status is 'malformed', 'dropped' or 'accepted'. The fields are null unless the message is accepted.
    """
    parsed_payload = col("members")
    raw_fields = {
        field: parsed_payload[json_key] for field, json_key in _PAYLOAD_MEMBERS.items()
    }
    status = (
        when(parsed_payload.isNull(), "malformed")
        .when(has_required_fields(), "accepted")
        .otherwise("dropped")
    )
    return (
        with_column_evaluated_once(
            feed,
            "members",
            parse_json_fields(col("payload"), _PAYLOAD_MEMBERS.values()),
        )
        .select("*", *parse_standard_fields(raw_fields))
        .withColumn("status", status)
        .fillna(FILL_DEFAULTS)
        .select(
            *feed.columns,
            "status",
            *[when(is_accepted(), col(field)).alias(field) for field in FIELDS],
        )
    )


def is_accepted() -> Column:
    """Return whether a row from ``clean_messages`` has status 'accepted'."""
    return col("status") == "accepted"


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest accepted message per movie id, with the six fields, ``sent_at`` and ``message_id``."""
    changes = (
        clean_messages(feed)
        .where(is_accepted() & has_usable_id())
        .select(*FIELDS, *MESSAGE_ORDER)
    )
    return get_latest_per_key(changes, ["movie_id"], MESSAGE_ORDER)


def preview_changes(latest_records: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the inserts and updates the feed would apply to a catalog, listing each update's changed fields."""
    catalog = latest_records.select(
        "movie_id", struct(*_COMPARED_FIELDS, "crawled_at").alias("old")
    )
    old = col("old")
    is_insert = old.isNull()
    is_stale = coalesce(old["crawled_at"] > col("sent_at"), lit(False))
    changed_fields = concat_ws(
        ",",
        *[
            when(~col(field).eqNullSafe(old[field]), field)
            for field in _COMPARED_FIELDS
        ],
    )
    return (
        get_latest_changes(feed)
        .join(catalog, "movie_id", "left")
        .where(is_insert | (~is_stale & (changed_fields != "")))
        .select(
            "movie_id",
            when(is_insert, "added").otherwise("changed").alias("change_kind"),
            when(~is_insert, changed_fields).alias("changed_fields"),
            old["rating"].alias("old_rating"),
            col("rating").alias("new_rating"),
        )
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per movie. Messages win timestamp ties because crawled records have no message id."""
    return get_latest_per_key(
        versions,
        ["movie_id"],
        ["updated_at", "message_id"],
        was_crawled=F.max("was_crawled"),
    )


CATALOG_TABLE = Table(
    "catalog",
    f"{FIELDS_DDL}, updated_at timestamp_ntz, message_id bigint, was_crawled boolean",
    _get_latest_versions,
)


def store_crawl(
    store: TableStore, latest_records: DataFrame, crawl_id: str = "initial"
) -> None:
    """Upsert a crawl's latest records into the stored catalog, skipping crawls that were already applied."""
    source = f"crawl/{crawl_id}"
    if store.has_applied(source):
        return
    versions = latest_records.selectExpr(
        *FIELDS,
        "crawled_at AS updated_at",
        "bigint(NULL) AS message_id",
        "true AS was_crawled",
    )
    store.add(CATALOG_TABLE, versions)
    store.commit(source)


def apply_feed(store: TableStore, feed: DataFrame) -> None:
    """Upsert feed messages into the stored catalog, writing only the affected movies.

    The latest version by event time is kept, so duplicate and out-of-order messages are safe.
    """
    versions = (
        get_latest_changes(feed)
        .withColumnRenamed("sent_at", "updated_at")
        .withColumn("was_crawled", lit(False))
    )
    store.add(CATALOG_TABLE, versions)
    store.commit("feed")


def read_current_catalog(store: TableStore) -> DataFrame:
    """Read the stored catalog. ``origin`` is 'catalog' for crawled rows and 'updated' or 'inserted' for feed rows."""
    origin = (
        when(col("message_id").isNull(), "catalog")
        .when(col("was_crawled"), "updated")
        .otherwise("inserted")
    )
    return store.read(CATALOG_TABLE).select(
        *FIELDS, "updated_at", origin.alias("origin")
    )
