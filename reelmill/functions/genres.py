"""Helpers for splitting delimited genre lists."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    regexp_replace,
    sort_array,
    split,
    translate,
)

UNKNOWN_GENRE = "Unknown"

# Genre delimiters, in ASCII and full-width forms.
_DELIMITERS = "/|,，、;；"
_EMPTY_EDGE_TOKEN = r"\A(?![^/])|\z(?<=/)"


def genre_tokens(genres: Column) -> Column:
    """Split a genre list into tokens, keeping duplicates.

    ASCII whitespace is removed first, and an empty leading or trailing token becomes 'Unknown'.
    Delimiters are normalized to a slash because ``split`` would otherwise compile a regex for every row.
    """
    normalized = translate(
        genres, _DELIMITERS + string.whitespace, "/" * len(_DELIMITERS)
    )
    return array_remove(
        split(regexp_replace(normalized, _EMPTY_EDGE_TOKEN, UNKNOWN_GENRE), "/"), ""
    )


def distinct_genres(genres: Column) -> Column:
    """Return the distinct genres, including 'Unknown'."""
    return array_distinct(genre_tokens(genres))


def known_genres(genres: Column) -> Column:
    """Return the distinct genres, excluding 'Unknown', sorted by code point."""
    return sort_array(array_remove(distinct_genres(genres), UNKNOWN_GENRE))
