"""Suggested repairs for recoverable ratings and vote counts that the standard casts drop or misparse."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    nullif,
    regexp_extract,
    replace,
    struct,
    translate,
)

from reelmill.functions.values import parse_rating, parse_votes
from reelmill.plans.catalog.cleaning import get_raw_fields
from reelmill.plans.catalog.mapping import MOVIES, ColumnMapping

# Full-width digits, period and comma, and their ASCII equivalents.
_FULL_WIDTH = "０１２３４５６７８９．，"
_ASCII = "0123456789.,"
# Ratings may use a decimal comma and end in '/10' or the Chinese suffix for 'points'.
_RATING_PATTERN = r"\A\s*+([0-9]{1,2}(?:[.,][0-9]{1,2})?)\s*+(?:分|/\s*+10)?\s*+\z"
# Vote counts may be formatted as floats, given in units of 10,000, or set to a negative 'unknown' placeholder.
_INTEGER_COUNT_PATTERN = r"\A\s*+([0-9]{1,15})(?:\.00?)?人?\s*+\z"
_TEN_THOUSANDS_PATTERN = r"\A\s*+([0-9]{1,11}(?:\.[0-9]{1,4})?)万人?\s*+\z"
_NEGATIVE_PATTERN = r"\A\s*+-[0-9]++\s*+\z"


def find_value_repairs(
    raw_movies: DataFrame, mapping: ColumnMapping = MOVIES
) -> DataFrame:
    """Return one row per ``row_id`` and ``field`` whose repaired value differs from its standardized value.

    The ratings '7,5', '7.5分' and '7.5/10' become 7.5. The vote counts '1234.0' and '1.2万' become 1234
    and 12000. Negative counts are placeholders and get a null ``repaired_value``. Repairs are suggestions
    only and are not used by any report.
    """
    raw_fields = get_raw_fields(raw_movies, mapping)
    comparisons = array(
        _comparison_struct(
            "rating",
            raw_fields["rating"],
            parse_rating(raw_fields["rating"]),
            _repair_rating(raw_fields["rating"]),
        ),
        _comparison_struct(
            "votes",
            raw_fields["votes"],
            parse_votes(raw_fields["votes"]),
            _repair_votes(raw_fields["votes"]),
        ),
    )
    standard = col("standard_value")
    repaired = col("repaired_value")
    is_placeholder = (col("field") == "votes") & col("raw_value").rlike(
        _NEGATIVE_PATTERN
    )
    is_repairable = repaired.isNotNull() | is_placeholder
    return raw_movies.select("row_id", inline(comparisons)).where(
        ~repaired.eqNullSafe(standard) & is_repairable
    )


def _repair_rating(raw_value: Column) -> Column:
    return replace(_extract_group(raw_value, _RATING_PATTERN), lit(","), lit(".")).cast(
        "double"
    )


def _repair_votes(raw_value: Column) -> Column:
    ten_thousands = _extract_group(raw_value, _TEN_THOUSANDS_PATTERN).cast(
        "decimal(15,4)"
    )
    return coalesce(
        _extract_group(raw_value, _INTEGER_COUNT_PATTERN).cast("bigint"),
        (ten_thousands * 10_000).cast("bigint"),
    )


def _extract_group(raw_value: Column, pattern: str) -> Column:
    return nullif(
        regexp_extract(translate(raw_value, _FULL_WIDTH, _ASCII), pattern, 1), lit("")
    )


def _comparison_struct(
    field: str, raw_value: Column, standard: Column, repaired: Column
) -> Column:
    return struct(
        lit(field).alias("field"),
        raw_value.alias("raw_value"),
        standard.cast("double").alias("standard_value"),
        repaired.cast("double").alias("repaired_value"),
    )
