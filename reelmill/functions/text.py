"""Plain-text tokenization and normalization."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

_WORD = r"[^\p{IsWhite_Space}\x1c-\x1f]+"
_LINE = r"(?:[^\r\n]++|\r(?!\n))++"


def find_all(text: Column, pattern: str, group: int = 0) -> Column:
    """Return all regex matches in the text as an array."""
    return regexp_extract_all(text, lit(pattern), group)


def words(text: Column) -> Column:
    """Split text on whitespace like Python's ``str.split``, preserving case and punctuation."""
    return find_all(text, _WORD)


def has_word(text: Column) -> Column:
    """Return whether the text contains at least one word, as defined by ``words``."""
    return text.rlike(_WORD)


def non_empty_lines(text: Column) -> Column:
    """Split text on LF or CRLF and return the non-empty lines."""
    return find_all(text, _LINE)


def match_title(title: Column) -> Column:
    """Normalize a title for matching by lowercasing ASCII letters and removing ASCII whitespace."""
    return translate(
        title, string.ascii_uppercase + string.whitespace, string.ascii_lowercase
    )
