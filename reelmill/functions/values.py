"""Casting rules for raw catalog strings. Unparseable values become null instead of raising an error."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    regexp_replace,
    regexp_substr,
    trim,
    when,
)

# Accepted formats: a decimal number with optional exponent and f/d suffix, NaN, and a year.
_DECIMAL = (
    r"\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?[fFdD]?\s*+\z"
)
_PLAIN_DECIMAL = r"\A[0-9]{1,18}+(?:\.[0-9]++)?+\z"
_NOT_A_NUMBER = r"(?i)\A\s*+nan\s*+\z"
_YEAR = r"(19|20)\d{2}"


def column_named(name: str) -> Column:
    """Reference a column by its literal name, which may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def is_blank(text: Column) -> Column:
    """Return true for null, empty or space-only (U+0020) strings. Tabs do not count as blank."""
    return text.isNull() | (trim(text) == "")


def parse_rating(text: Column) -> Column:
    """Parse a finite decimal or case-insensitive 'NaN', returning null otherwise. No range is enforced."""
    number = text.try_cast("double")
    # Checking the regexes first also avoids an internal cast exception for every unparseable value.
    is_finite = text.rlike(_PLAIN_DECIMAL) | (
        text.rlike(_DECIMAL) & (F.abs(number) < math.inf)
    )
    return when(is_finite, number).when(text.rlike(_NOT_A_NUMBER), math.nan)


def parse_year(text: Column) -> Column:
    """Extract the first four-digit sequence starting with 19 or 20, anywhere in the text."""
    return regexp_substr(text, lit(_YEAR)).cast("int")


def parse_votes(text: Column) -> Column:
    """Parse all ASCII digits in the text as one integer. Return null if there are none or on 64-bit overflow."""
    return nullif(regexp_replace(text, "[^0-9]+", ""), lit("")).try_cast("bigint")
