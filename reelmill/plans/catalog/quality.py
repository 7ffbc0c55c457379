"""Data quality metrics and alerts for catalog cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    nanvl,
    to_date,
    when,
)

from reelmill.functions.values import is_blank, parse_rating, parse_votes, parse_year
from reelmill.operators.periods import with_trailing_sums
from reelmill.plans.catalog.cleaning import has_required_fields, get_raw_fields
from reelmill.plans.catalog.mapping import MOVIES, ColumnMapping

RATING_RANGE = (0.0, 10.0)

_AUDITED_FIELDS = ("rating", "year", "votes")
# Vote counts with a decimal point, minus sign or the unit 'ten thousand' are misparsed by concatenating their digits.
_SUSPECT_VOTES_PATTERN = "[.万-]"


def compute_cleaning_counts(standardized: DataFrame) -> DataFrame:
    """Return one row counting the input rows, the rows cleaning keeps and removes, and the nulls it fills."""
    return standardized.agg(*cleaning_count_aggs())


def cleaning_count_aggs() -> list[Column]:
    """Return the aggregate expressions for ``compute_cleaning_counts``."""
    return [
        count("*").alias("raw_count"),
        count_if(has_required_fields()).alias("cleaned_count"),
        count_if(~has_required_fields()).alias("removed"),
        count_if(has_required_fields() & isnull("genres")).alias("genres_filled"),
        count_if(has_required_fields() & isnull("year")).alias("year_filled"),
    ]


def audit_parsing(raw: DataFrame, mapping: ColumnMapping = MOVIES) -> DataFrame:
    """Count rating, year and votes values by parse outcome: 'missing', 'unreadable', 'suspect' or 'ok'.

    Suspect values are out-of-range ratings, years after the ``crawled_at`` year, and vote counts that are
    likely misparsed. ``example`` is the minimum raw string for each outcome. Raw values are pre-aggregated,
    so each is classified once regardless of how often it occurs.
    """
    raw_fields = get_raw_fields(raw, mapping)
    field, text = col("field"), col("text")
    rating = nanvl(parse_rating(text), lit(None))
    year = parse_year(text)
    outcome = (
        when(is_blank(text), "missing")
        .when(field == "rating", _parse_status(rating, ~rating.between(*RATING_RANGE)))
        .when(field == "year", _parse_status(year, year > col("crawl_year")))
        .otherwise(_parse_status(parse_votes(text), text.rlike(_SUSPECT_VOTES_PATTERN)))
    )
    return (
        raw.select(
            F.year("crawled_at").alias("crawl_year"),
            *[raw_fields[name].alias(name) for name in _AUDITED_FIELDS]
        )
        .unpivot("crawl_year", None, "field", "text")
        .groupBy("field", "text", "crawl_year")
        .count()
        .groupBy("field", outcome.alias("outcome"))
        .agg(F.sum("count").alias("row_count"), F.min(text).alias("example"))
    )


def compute_daily_alerts(
    standardized: DataFrame, baseline_days: int = 7, threshold_factor: int = 2
) -> DataFrame:
    """Compare the share of rows removed by cleaning on each ``crawled_at`` date with a trailing baseline.

    ``alert`` is true when the share exceeds ``threshold_factor`` times the baseline.
    """
    daily_counts = standardized.groupBy(to_date("crawled_at").alias("crawl_day")).agg(
        count("*").alias("raw_count"), count_if(~has_required_fields()).alias("removed")
    )
    daily_counts = with_trailing_sums(
        daily_counts,
        "crawl_day",
        lit(1),
        baseline_days,
        baseline_count="raw_count",
        baseline_removed="removed",
    )
    removed, baseline_removed = (
        col(name).cast("decimal(19,0)") for name in ("removed", "baseline_removed")
    )
    exceeds_threshold = removed * col(
        "baseline_count"
    ) > threshold_factor * baseline_removed * col("raw_count")
    return daily_counts.select(
        "crawl_day",
        "raw_count",
        "removed",
        (col("removed") / col("raw_count")).alias("removed_share"),
        (col("baseline_removed") / col("baseline_count")).alias("baseline_share"),
        coalesce(exceeds_threshold, lit(False)).alias("alert"),
    )


def _parse_status(value: Column, is_suspect: Column) -> Column:
    return (
        when(value.isNull(), "unreadable").when(is_suspect, "suspect").otherwise("ok")
    )
