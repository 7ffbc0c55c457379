"""HTTP request and response helpers used by the service reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    get,
    regexp_replace,
    split,
    substring_index,
    url_decode,
)

_JSON_TYPE = r"(?i)\A\s*application/(?:[^;]*\+)?json\s*(?:;|\z)"
_FORM_TYPE = r"(?i)\A\s*application/x-www-form-urlencoded\s*(?:;|\z)"
_UNESCAPED_PERCENT = "%(?![0-9A-Fa-f]{2})"


def is_json_type(content_type: Column) -> Column:
    """True for application/json and application/*+json, in any case and with any parameters."""
    return content_type.rlike(_JSON_TYPE)


def is_form_type(content_type: Column) -> Column:
    """True for application/x-www-form-urlencoded, in any case and with any parameters."""
    return content_type.rlike(_FORM_TYPE)


def extract_form_field(body: Column, name: str) -> Column:
    """Return the URL-decoded value of the first form field with this name, or null. An unescaped % is preserved."""
    matching_fields = F.filter(
        split(body, "&"),
        lambda field: _url_decode(substring_index(field, "=", 1)) == name,
    )
    return _url_decode(regexp_replace(get(matching_fields, 0), r"\A[^=]*=?", ""))


def is_success(status: Column) -> Column:
    """Return true if the service responded without a server error. A null status (no response) is a failure."""
    return status.isNotNull() & status.between(200, 499)


def _url_decode(text: Column) -> Column:
    return url_decode(regexp_replace(text, _UNESCAPED_PERCENT, "%25"))
