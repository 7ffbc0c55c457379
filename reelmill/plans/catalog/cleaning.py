"""Standardize and clean raw rows into the typed movie table used by every report."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    nanvl,
    rpad,
    when,
)

from reelmill.functions.genres import UNKNOWN_GENRE, distinct_genres, genre_tokens
from reelmill.functions.values import (
    column_named,
    is_blank,
    parse_rating,
    parse_votes,
    parse_year,
)
from reelmill.operators.lookup import LookupTable
from reelmill.plans.catalog.mapping import (
    FIELDS,
    MOVIES,
    REQUIRED_FIELDS,
    ColumnMapping,
)

UNKNOWN_YEAR = -1
MIN_YEAR = 1900
FILL_DEFAULTS = {"genres": UNKNOWN_GENRE, "year": UNKNOWN_YEAR}

_PARSERS = {"rating": parse_rating, "year": parse_year, "votes": parse_votes}
_SURROGATE_ID_PREFIX = "gen-"
_SURROGATE_ID_PADDING = "~"


def get_raw_fields(
    raw_df: DataFrame, mapping: ColumnMapping = MOVIES
) -> dict[str, Column]:
    """Map each of the six standard fields to its source column as a string, or to null if it has none."""
    return {
        field: (lit(None) if source_col is None else column_named(source_col)).cast(
            "string"
        )
        for field, source_col in mapping.resolve(raw_df.columns).items()
    }


def parse_standard_fields(raw_fields: Mapping[str, Column]) -> list[Column]:
    """Parse the six standard fields from raw strings into typed columns."""
    return [
        _PARSERS.get(field, lambda value: value)(raw_fields[field]).alias(field)
        for field in FIELDS
    ]


def standardize(
    raw_df: DataFrame, mapping: ColumnMapping = MOVIES, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the ``keep`` columns and the six typed standard fields from the raw data.

    If there is no id column, generated ids are unique within the run; see ``assign_surrogate_ids`` for stable ids.
    Other missing fields become typed nulls. Raises ``ValueError`` if the title or rating column is missing.
    """
    raw_fields = get_raw_fields(raw_df, mapping)
    if mapping.resolve(raw_df.columns)["movie_id"] is None:
        raw_fields["movie_id"] = monotonically_increasing_id().cast("string")
    return raw_df.select(*keep, *parse_standard_fields(raw_fields))


def has_required_fields() -> Column:
    """Check whether a standardized row has the title and rating that ``clean`` requires."""
    return col("title").isNotNull() & nanvl("rating", lit(None)).isNotNull()


def has_release_year() -> Column:
    """Check whether a cleaned movie has a valid release year."""
    return col("year") >= MIN_YEAR


def has_usable_id() -> Column:
    """Check whether a movie has a non-blank id that can be used to match its records."""
    return ~is_blank(col("movie_id"))


def clean(standardized_df: DataFrame) -> DataFrame:
    """Drop rows without a title or rating, and fill null genres and years. Blank strings are left unchanged."""
    return standardized_df.where(has_required_fields()).fillna(FILL_DEFAULTS)


def standardize_and_clean(
    raw_df: DataFrame, mapping: ColumnMapping = MOVIES, keep: Sequence[str] = ()
) -> DataFrame:
    """Apply ``standardize``, then ``clean``."""
    return clean(standardize(raw_df, mapping, keep))


def explode_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie into one row per ``genre`` token, keeping duplicates."""
    return movies.withColumn("genre", explode(genre_tokens(col("genres"))))


def explode_distinct_genres(movies: DataFrame) -> DataFrame:
    """Explode each movie into one row per distinct ``genre``."""
    return movies.withColumn("genre", explode(distinct_genres(col("genres"))))


def get_rejected_rows(raw_df: DataFrame, mapping: ColumnMapping = MOVIES) -> DataFrame:
    """Return the rows that cleaning drops, with ``row_id``, ``reason`` and the raw id, title and rating."""
    source_cols = mapping.resolve(raw_df.columns)
    title, rating = (
        column_named(source_cols[field]).cast("string") for field in REQUIRED_FIELDS
    )
    reason = (
        when(title.isNull(), "missing_title")
        .when(is_blank(rating), "missing_rating")
        .when(nanvl(parse_rating(rating), lit(None)).isNull(), "bad_rating")
    )
    audit_cols = dict.fromkeys(
        source_cols[field]
        for field in ("movie_id", *REQUIRED_FIELDS)
        if source_cols[field] is not None
    )
    return raw_df.select(
        "row_id", reason.alias("reason"), *map(column_named, audit_cols)
    ).where("reason IS NOT NULL")


def assign_surrogate_ids(raw_df: DataFrame, id_column: str = "id") -> DataFrame:
    """Assign each row a ``movie_id``: its source id if present, otherwise a surrogate based on its unique ``row_id``.

    A surrogate id is 'gen-' plus the row id, so it does not depend on ordering, partitioning or other rows. If it
    collides with a source id, it is padded with tildes until unique. Only source ids with that prefix are shuffled.
    """
    ids_df = raw_df.select(
        "row_id", column_named(id_column).cast("string").alias("source_id")
    )
    source_id = col("source_id")
    reserved_ids = (
        ids_df.where(source_id.startswith(_SURROGATE_ID_PREFIX))
        .groupBy(btrim(source_id, lit(_SURROGATE_ID_PADDING)).alias("stem"))
        .agg((F.max(length(source_id)) + 1).alias("free_length"))
    )
    candidate_ids = ids_df.withColumn(
        "stem", concat(lit(_SURROGATE_ID_PREFIX), col("row_id").cast("string"))
    )
    surrogate_id = rpad(
        "stem", coalesce("free_length", length("stem")), _SURROGATE_ID_PADDING
    )
    return (
        LookupTable(reserved_ids, ["stem"])
        .join_onto(candidate_ids, "left")
        .select(
            "row_id",
            "source_id",
            is_blank(source_id).alias("is_generated"),
            when(is_blank(source_id), surrogate_id)
            .otherwise(source_id)
            .alias("movie_id"),
        )
    )
