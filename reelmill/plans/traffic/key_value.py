"""Reconstruct the state of the key-value store by replaying the request log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, max_by, struct, when

from reelmill.functions.http import extract_form_field, is_form_type, is_json_type
from reelmill.functions.json_text import is_string_member, parse_json_fields
from reelmill.operators.ordered_groups import OrderedGroups, last_before
from reelmill.operators.staging import with_column_evaluated_once
from reelmill.plans.traffic.routes import REQUEST_ORDER, is_key_path, requested_key

_VALUE_FIELD = "value"
_NON_STRING_JSON_PATTERN = r"\A(?:true\z|false\z|[\[{])"


def parse_key_operations(requests: DataFrame) -> DataFrame:
    """Parse reads and write attempts from batch or streaming requests, without deduplicating.

    Returns ``request_id``, ``ts``, ``method``, ``kv_key``, ``outcome`` and ``kv_value``. A write is 'stored'
    if its JSON or form body has a string or numeric ``value`` field, 'invalid' if its JSON is malformed or the
    value has another type, and 'missing_value' otherwise. Reads have a null outcome and value.
    """
    body = col("body")
    content_type = col("content_type")
    is_json_write = is_write() & is_json_type(content_type)
    is_form_write = is_write() & is_form_type(content_type)
    operations = requests.where(col("method").isin("GET", "POST") & is_key_path())
    operations = with_column_evaluated_once(
        operations,
        "members",
        when(is_json_write, parse_json_fields(body, [_VALUE_FIELD])),
    )

    json_value = col("members")[_VALUE_FIELD]
    is_unsupported_type = json_value.rlike(
        _NON_STRING_JSON_PATTERN
    ) & ~is_string_member(body, _VALUE_FIELD)
    is_invalid = is_json_write & (col("members").isNull() | is_unsupported_type)
    value = (
        when(is_invalid, None)
        .when(is_form_write, extract_form_field(body, _VALUE_FIELD))
        .otherwise(json_value)
    )
    outcome = (
        when(is_successful_write(), "stored")
        .when(is_invalid, "invalid")
        .when(is_write(), "missing_value")
    )
    return with_column_evaluated_once(operations, "kv_value", value).select(
        "request_id",
        "ts",
        "method",
        requested_key().alias("kv_key"),
        outcome.alias("outcome"),
        "kv_value",
    )


def is_write() -> Column:
    """Return whether a row from ``parse_key_operations`` is a write attempt."""
    return col("method") == "POST"


def is_successful_write() -> Column:
    """Return whether a row from ``parse_key_operations`` is a write that stored a value."""
    return col("kv_value").isNotNull()


def get_write_attempts(requests: DataFrame) -> DataFrame:
    """Return the key, outcome and value of each distinct write request."""
    return (
        parse_key_operations(requests)
        .where(is_write())
        .select("request_id", "kv_key", "outcome", "kv_value")
        .distinct()
    )


def compute_key_states(requests: DataFrame) -> DataFrame:
    """Return the latest value and the read and write counts for each requested key."""
    return (
        parse_key_operations(requests)
        .drop("outcome")
        .distinct()
        .groupBy("kv_key")
        .agg(
            max_by(
                "kv_value", when(is_successful_write(), struct(*REQUEST_ORDER))
            ).alias("kv_value"),
            count_if(is_successful_write()).alias("stored_writes"),
            count_if(is_write() & ~is_successful_write()).alias("refused_writes"),
            count_if(~is_write()).alias("read_count"),
        )
    )


def compute_expected_reads(requests: DataFrame) -> DataFrame:
    """Return the expected value of each read and the write request that stored it.

    Reads and writes are sorted together and the latest write is forward-filled, which avoids joining them.
    """
    operations = (
        parse_key_operations(requests)
        .where(~is_write() | is_successful_write())
        .drop("method", "outcome")
        .distinct()
    )
    write = when(
        is_successful_write(),
        struct("kv_value", col("request_id").alias("write_request_id")),
    )
    replayed = OrderedGroups.of(operations, "kv_key", REQUEST_ORDER).with_measures(
        last_write=last_before(write)
    )
    return replayed.rows.where(~is_successful_write()).select(
        "request_id", "kv_key", "last_write.*"
    )
