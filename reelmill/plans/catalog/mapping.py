"""Mappings from source columns to the six standard catalog fields."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from reelmill.operators.column_matching import match_in_schema

FIELDS = ("movie_id", "title", "rating", "genres", "year", "votes")
FIELDS_DDL = "movie_id string, title string, rating double, genres string, year int, votes bigint"
REQUIRED_FIELDS = ("title", "rating")


@dataclass(frozen=True)
class ColumnMapping:
    """Candidate source column names for each standard field, in priority order. A field with none is unmapped."""

    movie_id: Sequence[str] = ()
    title: Sequence[str] = ()
    rating: Sequence[str] = ()
    genres: Sequence[str] = ()
    year: Sequence[str] = ()
    votes: Sequence[str] = ()
    fuzzy: bool = True
    """Whether to also match column names to candidates by substring, in either direction."""

    @property
    def synonyms(self) -> dict[str, Sequence[str]]:
        """Candidate column names, keyed by field."""
        return {field: getattr(self, field) for field in FIELDS}

    def extended(self, extra_synonyms: Mapping[str, Sequence[str]]) -> "ColumnMapping":
        """Return a copy with extra candidate names appended per field. Raises ``ValueError`` for an unknown field."""
        if unknown_fields := set(extra_synonyms) - set(FIELDS):
            raise ValueError(
                f"Unknown field {min(unknown_fields)!r}; expected one of {', '.join(FIELDS)}."
            )
        return replace(
            self,
            **{
                field: (*self.synonyms[field], *names)
                for field, names in extra_synonyms.items()
            },
        )

    def resolve(self, columns: Sequence[str]) -> dict[str, str | None]:
        """Resolve each field to its source column. Raises ``ValueError`` if a required field has no match."""
        source_cols = {
            field: match_in_schema(columns, names, self.fuzzy)
            for field, names in self.synonyms.items()
        }
        for field in REQUIRED_FIELDS:
            if source_cols[field] is None:
                raise ValueError(
                    f"No {field} column among {list(columns)}; looked for {list(self.synonyms[field])}."
                )
        return source_cols


# English and Chinese column names used in movie catalogs.
MOVIES = ColumnMapping(
    movie_id=("movie_id", "movieid", "id", "电影id", "影片id"),
    title=("title", "name", "movie_name", "片名", "电影名", "影片名"),
    rating=("rating", "score", "rate", "评分"),
    genres=("genre", "genres", "type", "types", "category", "类型", "类别"),
    year=(
        "year",
        "release_year",
        "date",
        "release_date",
        "年份",
        "上映年份",
        "上映日期",
    ),
    votes=(
        "votes",
        "vote",
        "rating_num",
        "comment_num",
        "评价人数",
        "评分人数",
        "评论人数",
    ),
)

# Map a parts table to the catalog schema, using price as the rating and part type as the genre.
PARTS = ColumnMapping(
    movie_id=("p_partkey",),
    title=("p_name",),
    rating=("p_retailprice",),
    genres=("p_type",),
    fuzzy=False,
)

DATASET_TYPES = {"movies": MOVIES, "parts": PARTS}


def resolve_mapping(dataset_type: str | ColumnMapping) -> ColumnMapping:
    """Look up a mapping by case-insensitive name, or return the given mapping. Raises ``ValueError`` if unknown."""
    if isinstance(dataset_type, ColumnMapping):
        return dataset_type
    if dataset_type.lower() not in DATASET_TYPES:
        raise ValueError(
            f"Unknown dataset type {dataset_type!r}; expected one of {', '.join(DATASET_TYPES)}."
        )
    return DATASET_TYPES[dataset_type.lower()]
