"""Rating trends over time and the combined effects of genre and decade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    avg,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    split,
    struct,
    try_divide,
    when,
)

from reelmill.functions.genres import distinct_genres
from reelmill.functions.numbers import decade_of
from reelmill.operators.additive_effects import fit_additive_effects
from reelmill.operators.periods import with_trailing_sums
from reelmill.plans.catalog.cleaning import explode_genres, has_release_year


def genre_and_decade_factors() -> Column:
    """Return a movie's factors as a sorted array, e.g. ['decade:1990', 'genre:Crime', 'genre:Drama']."""
    decade = concat(lit("decade:"), decade_of(col("year")).cast("string"))
    # Unlike a higher-order function, concat_ws and split support codegen. Genre tokens never contain a slash.
    return split(
        concat_ws("/genre:", decade, sort_array(distinct_genres(col("genres")))), "/"
    )


def split_factor(factor: Column) -> list[Column]:
    """Split an element of ``genre_and_decade_factors`` into ``dimension`` and ``label`` columns."""
    parts = split(factor, ":", 2)
    return [parts[0].alias("dimension"), parts[1].alias("label")]


def compute_moving_trend(movies: DataFrame, window_years: int = 5) -> DataFrame:
    """Return a gap-filled yearly series with the year-over-year change in releases and a moving average rating."""
    yearly_totals = (
        movies.where(has_release_year())
        .groupBy("year")
        .agg(count("*").alias("movies"), F.sum("rating").alias("ratings"))
    )
    # Years range from 1900 to 2099, so the map has at most 200 entries.
    year_range = yearly_totals.agg(
        sequence(F.min("year"), F.max("year")).alias("years"),
        map_from_entries(
            collect_list(struct("year", struct("movies", "ratings")))
        ).alias("totals"),
    )
    series = year_range.select(explode("years").alias("year"), "totals").selectExpr(
        "year",
        "coalesce(totals[year].movies, 0) AS movies",
        "coalesce(totals[year].ratings, 0) AS ratings",
    )
    series = with_trailing_sums(series, "year", lit(1), 1, previous_movies="movies")
    series = with_trailing_sums(
        series,
        "year",
        lit(1),
        window_years - 1,
        earlier_movies="movies",
        earlier_ratings="ratings",
    )
    return series.fillna(0, ["earlier_movies", "earlier_ratings"]).selectExpr(
        "year",
        "movies AS movie_count",
        "try_divide(ratings, movies) AS avg_rating",
        "movies - previous_movies AS count_change",
        "try_divide(ratings + earlier_ratings, movies + earlier_movies) AS moving_avg_rating",
    )


def compute_missing_year_impact(movies: DataFrame) -> DataFrame:
    """Compare counts and average ratings per genre for rows with a year and those the yearly reports exclude."""
    has_year = col("dated")
    return (
        explode_genres(movies.withColumn("dated", has_release_year()))
        .groupBy("genre")
        .agg(
            count_if(has_year).alias("dated_count"),
            count_if(~has_year).alias("undated_count"),
            (count_if(~has_year) / count("*")).alias("undated_share"),
            avg(when(has_year, col("rating"))).alias("dated_avg_rating"),
            avg(when(~has_year, col("rating"))).alias("undated_avg_rating"),
        )
    )


def build_genre_decade_cube(movies: DataFrame) -> DataFrame:
    """Aggregate movie count and average rating by genre and decade, with subtotals and a grand total.

    A plain ``cube`` over exploded genres would count a movie once per genre in the decade subtotals and grand
    total. Instead, each movie gets one extra row with a null genre, and only those rows feed these two levels.
    """
    genre, decade = col("genre"), col("decade")
    cells = (
        movies.withColumn("decade", decade_of(col("year")))
        .withColumn(
            "genre",
            explode(
                array_append(distinct_genres(col("genres")), lit(None).cast("string"))
            ),
        )
        .groupBy("genre", "decade")
        .agg(count("*").alias("movies"), F.sum("rating").alias("ratings"))
        .withColumn("decade", explode(array(decade, lit(None))))
    )
    default_total_row = movies.sparkSession.sql("SELECT 0L AS movies")
    level_name = concat_ws(
        "_", when(genre.isNotNull(), "genre"), when(decade.isNotNull(), "decade")
    )
    return (
        cells.unionByName(default_total_row, allowMissingColumns=True)
        .groupBy(
            when(level_name == "", "total").otherwise(level_name).alias("level"),
            "genre",
            "decade",
        )
        .agg(
            F.sum("movies").alias("movie_count"),
            try_divide(F.sum("ratings"), F.sum("movies")).alias("avg_rating"),
        )
    )


def estimate_genre_decade_effects(
    movies: DataFrame, penalty: float = 10.0
) -> DataFrame:
    """Return the mean rating plus the additive effect of each genre and decade, controlling for the other factors.

    ``penalty`` is the regularisation strength, which shrinks the effects of factors with few movies towards zero.
    """
    model = fit_additive_effects(
        movies, genre_and_decade_factors(), col("rating"), penalty
    )
    return model.effects.select(
        *split_factor(col("factor")),
        col("weight").alias("movie_count"),
        (col("effect") + model.mean).alias("adjusted_rating"),
    )
