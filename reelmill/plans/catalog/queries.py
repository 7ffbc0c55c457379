"""Entry points for catalog reports and jobs over the tables in a data directory.

Jobs write to ``folder``, which defaults to a new directory under ``spark.checkpoint.dir``, and return the
output read back from that location.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators import profile
from reelmill.operators.staging import repartition_across_cores
from reelmill.plans.catalog import (
    associations,
    cleaning,
    decades,
    duplicates,
    feed,
    genre_statistics,
    history,
    jobs,
    quality,
    rankings,
    repairs,
    reports,
)
from reelmill.plans.catalog.mapping import FIELDS, PARTS
from reelmill.session import configure_object_store
from reelmill.sources.datasets import write_and_read_back
from reelmill.sources.files import join_path, new_work_folder
from reelmill.sources.store import TableStore
from reelmill.sources.tables import read_table, table_path

_SOURCE_COLUMNS = ["id", "name", "score", "category", "release_date", "rating_num"]


def _read_raw_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies_raw")


def _read_cleaned_movies(spark: SparkSession, data_dir: str, *keep: str) -> DataFrame:
    return cleaning.standardize_and_clean(_read_raw_movies(spark, data_dir), keep=keep)


def _read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_across_cores(read_table(spark, data_dir, "movie_feed"))


def catalog_analysis_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Profile, clean and store the catalog, write the four reports, and summarize the five outputs."""
    configure_object_store(spark)
    outputs = jobs.run_analysis(
        spark,
        table_path(data_dir, "movies_raw"),
        folder or new_work_folder(spark, "analysis"),
    )
    return jobs.describe_outputs(outputs)


def catalog_cleaning_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Write the typed, cleaned movies used as input by all reports."""
    return jobs.run_cleaning(
        spark,
        table_path(data_dir, "movies_raw"),
        folder or new_work_folder(spark, "cleaning"),
    )


def genre_benchmark_job(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Benchmark the genre aggregation end to end and write the metrics."""
    metrics_path = join_path(
        folder or new_work_folder(spark, "benchmark"), "metrics.json"
    )
    return jobs.run_benchmark(
        spark, table_path(data_dir, "movies_raw"), metrics_path=metrics_path
    ).result


def catalog_format_round_trip(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Export the raw catalog as CSV, JSON Lines and Parquet, and compare the round-trip results."""
    return jobs.export_in_all_formats(
        _read_raw_movies(spark, data_dir), folder or new_work_folder(spark, "export")
    )


def catalog_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row into the six typed standard fields."""
    return cleaning.standardize(_read_raw_movies(spark, data_dir), keep=["row_id"])


def movie_genre_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the cleaned movies into one row per movie and genre token."""
    return cleaning.explode_genres(_read_cleaned_movies(spark, data_dir, "row_id"))


def catalog_rejects(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Quarantine the rows dropped during cleaning, each with its rejection reason."""
    return write_and_read_back(
        cleaning.get_rejected_rows(_read_raw_movies(spark, data_dir)),
        folder or new_work_folder(spark, "rejects"),
        "quarantine",
    )


def catalog_surrogate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a stable, unique surrogate ID to each record without an ID."""
    return cleaning.assign_surrogate_ids(_read_raw_movies(spark, data_dir))


def raw_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value ratio of each raw column."""
    return profile.compute_missing_ratios(_read_raw_movies(spark, data_dir))


def standard_missing_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing-value ratio of each standard field, including parse failures."""
    return profile.compute_missing_ratios(
        cleaning.standardize(_read_raw_movies(spark, data_dir))
    )


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows before and after cleaning, and the values filled in."""
    return quality.compute_cleaning_counts(
        cleaning.standardize(_read_raw_movies(spark, data_dir))
    )


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, mean, standard deviation and range of rating, year and votes."""
    return profile.describe_numeric_columns(
        _read_cleaned_movies(spark, data_dir), ["rating", "year", "votes"]
    )


def column_top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent values of each raw column to reveal placeholders and skew."""
    return profile.get_top_values(_read_raw_movies(spark, data_dir), _SOURCE_COLUMNS)


def column_distinct_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw text column."""
    return profile.estimate_distinct_counts(
        _read_raw_movies(spark, data_dir), [*_SOURCE_COLUMNS, "summary"]
    )


def catalog_parse_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings, years and vote counts that are missing, unparseable or likely misparsed."""
    return quality.audit_parsing(_read_raw_movies(spark, data_dir))


def catalog_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest repairs for unparseable or misparsed ratings and vote counts, such as '7,5' or '1.2万'."""
    return repairs.find_value_repairs(_read_raw_movies(spark, data_dir))


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row rejection rate per crawl day and flag days above twice the preceding week's rate."""
    return quality.compute_daily_alerts(
        cleaning.standardize(_read_raw_movies(spark, data_dir), keep=["crawled_at"])
    )


def genre_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count and the mean and standard deviation of ratings per genre."""
    return reports.genre_summary(_read_cleaned_movies(spark, data_dir))


def custom_mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the genre summary on the parts table: count, mean price and standard deviation per part type."""
    parts = cleaning.standardize_and_clean(read_table(spark, data_dir, "part"), PARTS)
    return reports.genre_summary(parts).toDF(
        "category", "item_count", "avg_value", "std_value"
    )


def top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-rated movies."""
    return reports.top_movies(_read_cleaned_movies(spark, data_dir))


def year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the movie count and the mean and median rating per release year."""
    return reports.year_trend(_read_cleaned_movies(spark, data_dir))


def genre_top_three(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three movies per genre, with the genre's movie count and mean rating."""
    return reports.genre_leaders(_read_cleaned_movies(spark, data_dir))


def weighted_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 movies by Bayesian average, which discounts ratings based on few votes."""
    return rankings.get_top_by_weighted_rating(catalog_latest_records(spark, data_dir))


def catalog_ranked_export(
    spark: SparkSession, data_dir: str, folder: str = ""
) -> DataFrame:
    """Export the full catalog in ranking order, with a consecutive rank for each movie."""
    ranking = rankings.rank_all_movies(_read_cleaned_movies(spark, data_dir, "row_id"))
    return write_and_read_back(
        ranking, folder or new_work_folder(spark, "ranking"), "ranked_movies"
    )


def movie_genre_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each movie's rank and percentile within each of its genres."""
    return rankings.rank_within_genres(_read_cleaned_movies(spark, data_dir, "row_id"))


def top_rated_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lift of each genre and decade among the top 1% of movies by rating."""
    return rankings.compute_top_rated_concentration(
        _read_cleaned_movies(spark, data_dir)
    )


def year_moving_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-year moving average rating and the change in release count."""
    return decades.compute_moving_trend(_read_cleaned_movies(spark, data_dir))


def missing_year_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the movies with a missing year per genre and compare their ratings with the rest."""
    return decades.compute_missing_year_impact(_read_cleaned_movies(spark, data_dir))


def genre_decade_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a genre-by-decade cube with subtotals that count each movie once."""
    return decades.build_genre_decade_cube(_read_cleaned_movies(spark, data_dir))


def genre_decade_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effect of each genre and decade on rating, controlling for the others."""
    return decades.estimate_genre_decade_effects(_read_cleaned_movies(spark, data_dir))


def genre_rating_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence intervals to show which genres rate significantly above or below the catalog mean."""
    return genre_statistics.compute_rating_confidence_intervals(
        _read_cleaned_movies(spark, data_dir)
    )


def genre_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of ratings and votes per genre."""
    return genre_statistics.compute_genre_quantiles(
        _read_cleaned_movies(spark, data_dir)
    )


def votes_rating_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between rating and vote count per genre."""
    return genre_statistics.compute_votes_rating_correlation(
        _read_cleaned_movies(spark, data_dir)
    )


def genre_pair_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute co-occurrence, lift and rating statistics for genre pairs."""
    return associations.compute_genre_pair_stats(_read_cleaned_movies(spark, data_dir))


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent genre itemsets and their rating statistics."""
    return associations.find_frequent_genre_sets(_read_cleaned_movies(spark, data_dir))


def genre_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ten most characteristic keywords per genre from movie summaries."""
    return associations.genre_keywords(
        repartition_across_cores(_read_cleaned_movies(spark, data_dir, "summary"))
    )


def catalog_latest_records(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = FIELDS
) -> DataFrame:
    """Deduplicate repeated crawls, returning the latest record for each movie."""
    return history.get_latest_records(
        _read_cleaned_movies(spark, data_dir, *history.CRAWL_COLUMNS), fields=fields
    )


def movie_rating_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each movie's rating history, with a validity interval for each rating."""
    return history.build_rating_history(
        _read_cleaned_movies(spark, data_dir, *history.CRAWL_COLUMNS)
    )


def catalog_upsert(spark: SparkSession, data_dir: str, folder: str = "") -> DataFrame:
    """Store the current catalog and upsert the feed into it, ignoring stale messages."""
    store = TableStore(spark, folder or new_work_folder(spark, "catalog"))
    feed.store_crawl(store, catalog_latest_records(spark, data_dir))
    feed.apply_feed(store, _read_feed(spark, data_dir))
    return feed.read_current_catalog(store)


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the movies the feed would insert and the fields it would update."""
    return feed.preview_changes(
        catalog_latest_records(spark, data_dir), _read_feed(spark, data_dir)
    )


def similar_title_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicates: movies with the same year and titles within an edit distance of one."""
    return duplicates.find_similar_titles(
        catalog_latest_records(spark, data_dir, fields=["movie_id", "title", "year"])
    )


def movie_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the records that refer to the same movie under different IDs and titles."""
    return duplicates.cluster_duplicate_records(
        _read_cleaned_movies(spark, data_dir, "row_id")
    )


def movie_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one master record per movie across its IDs and titles, using each field's latest available value."""
    return duplicates.build_master_records(
        _read_cleaned_movies(spark, data_dir, *history.CRAWL_COLUMNS)
    )
