"""Parse RFC 4180 CSV text stored in a column.

``from_csv`` expects one record per row and a fixed schema, but each delivered file is a single string with its
own header. The patterns use possessive quantifiers, so matching is linear and long fields cannot overflow the stack.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_substr,
    replace,
    size,
    split,
    transform,
    when,
)

from reelmill.functions.text import find_all

_QUOTED = r'"(?:[^"]++|"")*+"'
_FIELD = rf"(?:{_QUOTED})?+(?:[^,\r\n]++|\r(?!\n))*+"
_RECORD = rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+"


def split_csv_records(content: Column) -> Column:
    """Split CSV text into records, preserving quoted line breaks and skipping empty lines."""
    return find_all(content, _RECORD)


def first_csv_record(content: Column) -> Column:
    """Return the first record as defined by ``split_csv_records``, or null, without scanning the remaining text."""
    return regexp_substr(content, lit(_RECORD))


def count_csv_fields(record: Column) -> Column:
    """Count the fields in a CSV record."""
    return size(_split_raw_fields(record))


def parse_csv_fields(record: Column) -> Column:
    """Parse a record into unquoted, untrimmed fields. Empty fields become null, whether quoted or not."""
    return transform(_split_raw_fields(record), _unquote_field)


def _split_raw_fields(record: Column) -> Column:
    quote_aware_fields = find_all(concat(lit(","), record), f",({_FIELD})", group=1)
    return when(record.contains('"'), quote_aware_fields).otherwise(split(record, ","))


def _unquote_field(field: Column) -> Column:
    unquoted = field.substr(lit(2), length(field) - 2)
    return (
        when(field.isin("", '""'), None)
        .when(field.like('"%"'), replace(unquoted, lit('""'), lit('"')))
        .otherwise(field)
    )
