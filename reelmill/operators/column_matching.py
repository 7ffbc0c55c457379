"""Match a column by its synonyms, either in a table schema or in a header stored as an array column.

Names are normalized before comparison: they are lowercased, each run of whitespace and separators becomes one
underscore, and leading and trailing underscores are stripped. Exact matches take priority, in synonym order.
Otherwise, the first column that contains a synonym, or is a substring of one, is a fuzzy match. If several
columns have the same normalized name, the last one is used.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    btrim,
    coalesce,
    exists,
    get,
    lit,
    lower,
    regexp_replace,
    struct,
    transform,
    when,
)

from reelmill.functions.arrays import last_index_of

# Unicode whitespace and word-separating punctuation; valid in both Python and Java regexes.
_WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_SEPARATORS = rf"[{_WHITE_SPACE}\-./()（）]+"


def normalize_column_name(name: str) -> str:
    """Normalize a column name for comparison."""
    return re.sub(_SEPARATORS, "_", name.lower()).strip("_")


def match_in_schema(
    columns: Sequence[str], synonyms: Sequence[str], fuzzy: bool = True
) -> str | None:
    """Return the column that matches the synonyms, or None if there is no match."""
    normalized_names = [normalize_column_name(column) for column in columns]
    normalized_synonyms = [normalize_column_name(synonym) for synonym in synonyms]
    matches = [
        synonym for synonym in normalized_synonyms if synonym in normalized_names
    ]
    if fuzzy:
        matches += [
            name
            for name in normalized_names
            for synonym in normalized_synonyms
            if synonym in name or name in synonym
        ]
    if not matches:
        return None
    return [
        column for column, name in zip(columns, normalized_names) if name == matches[0]
    ][-1]


def normalize_header(header: Column) -> Column:
    """Normalize every name in an array column using the same rules as ``normalize_column_name``."""
    return transform(
        header,
        lambda name: btrim(regexp_replace(lower(name), _SEPARATORS, "_"), lit("_")),
    )


def match_in_header(
    header: Column,
    normalized_names: Column,
    synonyms: Sequence[str],
    fuzzy: bool = True,
) -> Column:
    """Find the name in ``header`` that matches the synonyms, given ``normalized_names`` from ``normalize_header``.

    Returns a struct of ``source_column`` and ``match_kind``, which is 'exact', 'fuzzy' or 'none'.
    """
    normalized_synonyms = lit(
        [normalize_column_name(synonym) for synonym in synonyms]
    ).cast("array<string>")

    def is_fuzzy_match(name: Column) -> Column:
        return lit(fuzzy) & exists(
            normalized_synonyms,
            lambda synonym: name.contains(synonym) | synonym.contains(name),
        )

    match = coalesce(
        get(array_intersect(normalized_synonyms, normalized_names), 0),
        get(F.filter(normalized_names, is_fuzzy_match), 0),
    )
    kind = (
        when(arrays_overlap(normalized_synonyms, normalized_names), "exact")
        .when(match.isNotNull(), "fuzzy")
        .otherwise("none")
    )
    return struct(
        get(header, last_index_of(normalized_names, match)).alias("source_column"),
        kind.alias("match_kind"),
    )
