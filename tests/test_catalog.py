"""Tests for catalog behaviour not covered by SQL definitions: mappings, ids, jobs and stored tables."""

import csv
import json
import re
from datetime import datetime
from statistics import fmean

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, to_date

from reelmill.definitions import definition
from reelmill.plans.catalog import (
    cleaning,
    feed,
    history,
    jobs,
    queries,
    reports,
    summary_history,
)
from reelmill.plans.catalog.mapping import ColumnMapping
from reelmill.registry import JOBS, STREAM_QUERIES
from reelmill.sources.datasets import write_dataset
from reelmill.sources.store import TableStore
from reelmill.sources.tables import read_table, table_path
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    physical_plan,
    run_sql,
    collect_tuples,
)

REPORT_DEFINITIONS = {
    "q1_genre_summary": "genre_summary",
    "q2_top_movies": "top_movies",
    "q3_year_trend": "year_trend",
    "q4_genre_top3_with_stats": "genre_top_three",
}


def cleaned_rows(data_dir, columns):
    return run_sql(
        data_dir, f"-- uses: cleaned_rows\nSELECT {columns} FROM cleaned_rows"
    ).fetchall()


def test_missing_columns_become_typed_nulls_and_missing_ids_are_generated(spark):
    standardized_df = cleaning.standardize(
        make_df(spark, "`片名` string, `user.score` int", [("a", 7)] * 9).repartition(3)
    )
    assert [dtype for _, dtype in standardized_df.dtypes] == [
        "string",
        "string",
        "double",
        "string",
        "int",
        "bigint",
    ]
    assert {row[1:] for row in standardized_df.collect()} == {
        ("a", 7.0, None, None, None)
    }
    assert len({row.movie_id for row in standardized_df.collect()}) == 9


@pytest.mark.parametrize(
    ("schema", "lacking"),
    [("label string, score string", "title"), ("title string", "rating")],
)
def test_title_and_rating_are_required(spark, schema, lacking):
    with pytest.raises(ValueError, match=f"No {lacking} column"):
        cleaning.standardize(make_df(spark, schema, []))


def test_genre_summary_supports_custom_column_mapping(spark):
    books = make_df(
        spark,
        "book string, price double, shelf string",
        [("a", 1.0, "x;y"), ("b", 2.0, "x")],
    )
    movies = cleaning.standardize_and_clean(
        books, ColumnMapping(title=["Book"], rating=["price"], genres=["shelf"])
    )
    assert collect_tuples(reports.genre_summary(movies)) == [
        ("x", 2, 1.5, 0.707),
        ("y", 1, 1.0, None),
    ]
    assert collect_tuples(reports.genre_summary(movies, min_count=2)) == [
        ("x", 2, 1.5, 0.707)
    ]


def test_surrogate_ids_are_unique_and_independent_of_row_order(spark, any_dir):
    rows = queries.catalog_surrogate_ids(spark, any_dir).collect()
    expected = run_sql(
        any_dir, "SELECT row_id, id, coalesce(trim(id, ' '), '') = '' FROM movies_raw"
    ).fetchall()
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(row.movie_id == row.source_id for row in rows if not row.is_generated)
    generated_ids = [row.movie_id.strip() for row in rows if row.is_generated]
    assert len(set(generated_ids) - {"", *(row.source_id for row in rows)}) == len(
        generated_ids
    )
    repartitioned_df = read_table(spark, any_dir, "movies_raw").repartition(5, "name")
    assert_same_rows(cleaning.assign_surrogate_ids(repartitioned_df).collect(), rows)


def test_surrogate_ids_do_not_collide_with_source_ids(spark):
    raw_df = make_df(
        spark,
        "row_id bigint, id string",
        [(1, None), (2, " "), (3, "gen-1"), (4, "gen-1~"), (5, "gen-22")],
    )
    ids = [
        row.movie_id
        for row in cleaning.assign_surrogate_ids(raw_df).orderBy("row_id").collect()
    ]
    assert ids == ["gen-1~~", "gen-2", "gen-1", "gen-1~", "gen-22"]


def brute_force_clusters(data_dir):
    edges = []
    for row_id, movie_id, title, year in cleaned_rows(
        data_dir, "row_id, movie_id, title, year"
    ):
        normalized_title = b"".join(title.encode().lower().split())
        edges.append(
            (row_id, ("id", movie_id) if (movie_id or "").strip(" ") else row_id)
        )
        edges.append(
            (
                row_id,
                (
                    (year, normalized_title)
                    if year >= 1900 and normalized_title
                    else row_id
                ),
            )
        )
    return [
        [node for node in nodes if isinstance(node, int)]
        for nodes in brute_force.connected_components(edges)
    ]


def test_identity_clusters_match_brute_force(spark, any_dir):
    expected = [
        (row_id, min(cluster), len(cluster))
        for cluster in brute_force_clusters(any_dir)
        for row_id in cluster
    ]
    assert_same_rows(
        queries.movie_identity_clusters(spark, any_dir).collect(), expected
    )


def test_master_records_match_brute_force(spark, any_dir):
    columns = "row_id, crawled_at, movie_id, title, rating, genres, year, votes, tokens"
    records = {row[0]: row for row in cleaned_rows(any_dir, columns)}

    def build_master_record(row_ids):
        rows = sorted(
            map(records.get, row_ids), key=lambda row: (row[1] or datetime.min, row[0])
        )
        fields = list(rows[-1][2:8])
        for _, _, movie_id, title, rating, genres, year, votes, tokens in rows:
            trimmed = [(movie_id or "").strip(" "), title.strip(" ")]
            valid_flags = [
                *trimmed,
                0 <= rating <= 10,
                set(tokens) - {"Unknown"},
                year >= 1900,
                votes is not None,
            ]
            values = [movie_id, title, rating, genres, year, votes]
            fields = [
                value if is_valid else field
                for field, value, is_valid in zip(fields, values, valid_flags)
            ]
        return min(row_ids), *fields, len(rows), rows[-1][1]

    assert_same_rows(
        queries.movie_master_records(spark, any_dir).collect(),
        map(build_master_record, brute_force_clusters(any_dir)),
    )


def test_genre_and_decade_effects_match_dense_solution(spark, any_dir):
    rows = [
        ({("decade", str(decade)), *(("genre", token) for token in tokens)}, rating)
        for tokens, decade, rating in cleaned_rows(any_dir, "tokens, decade, rating")
    ]
    mean = fmean([rating for _, rating in rows] or [0])
    expected = [
        (*feature, count, mean + effect)
        for feature, (count, effect) in brute_force.ridge_effects(rows, 10).items()
    ]
    assert_same_rows(queries.genre_decade_effects(spark, any_dir).collect(), expected)


def test_ranked_export_file_names_follow_rank_order(
    spark, odd_dir, as_if_large, tmp_path
):
    movies = cleaning.standardize_and_clean(read_table(spark, odd_dir, "movies_raw"))
    queries.catalog_ranked_export(spark, odd_dir, str(tmp_path))
    files = sorted(tmp_path.glob("ranked_movies/*.parquet"))
    ranks = [
        rank
        for file in files
        for rank in pq.read_table(file)["overall_rank"].to_pylist()
    ]
    assert len(files) > 1 and ranks == list(range(1, movies.count() + 1))


def test_analysis_overwrites_outputs_with_one_sorted_file_per_report(
    spark, odd_dir, as_if_large, tmp_path
):
    for name in [jobs.CLEANED_OUTPUT, *REPORT_DEFINITIONS]:
        write_dataset(spark.range(3), str(tmp_path / name), "csv")
    jobs.run_analysis(
        spark, table_path(odd_dir, "movies_raw"), f"{tmp_path}/", "Movies"
    )

    cleaned_df = spark.read.parquet(str(tmp_path / jobs.CLEANED_OUTPUT))
    assert_matches_sql(cleaned_df, odd_dir, definition("catalog_cleaning_job"))
    for name, definition_name in REPORT_DEFINITIONS.items():
        expected = run_sql(odd_dir, definition(definition_name))
        expected_rows = [
            ["" if value is None else str(value) for value in row]
            for row in expected.fetchall()
        ]
        (file,) = (tmp_path / name).glob("*.csv")
        with file.open(newline="", encoding="utf-8") as lines:
            assert list(csv.reader(lines)) == [expected.columns, *expected_rows]


@pytest.mark.parametrize(
    ("name", "content"),
    [
        (
            "movies.txt",
            '\ufeff电影ID,片名,Score\r\n007,"a ""b"",\nc",7.5\r\n8,dropped,\r\n',
        ),
        (
            "movies.JSON",
            '{"电影ID":"007","片名":"a \\"b\\",\\nc","Score":7.5}\n{"片名":"dropped"}\n',
        ),
    ],
    ids=["csv", "json"],
)
def test_analysis_without_output_path_logs_reports_and_writes_nothing(
    spark, tmp_path, caplog, name, content
):
    (tmp_path / name).write_bytes(content.encode())
    with caplog.at_level("INFO", "reelmill"):
        outputs = jobs.run_analysis(spark, str(tmp_path / name), "")
    assert collect_tuples(outputs[jobs.CLEANED_OUTPUT]) == [
        ("007", 'a "b",\nc', 7.5, "Unknown", -1, None)
    ]
    assert [path.name for path in tmp_path.iterdir()] == [name]
    expected_logs = [
        "Raw schema",
        "Raw rows",
        "Raw missing ratios",
        "Standardised rows",
        "Standardised missing ratios",
    ]
    expected_logs += [
        "'title': '片名'",
        "Row counts",
        "Numeric summary",
        *REPORT_DEFINITIONS,
    ]
    assert [message for message in expected_logs if message not in caplog.text] == []


@pytest.mark.parametrize("job", [jobs.run_cleaning, jobs.run_analysis])
@pytest.mark.parametrize(
    ("content", "dataset_type", "message"),
    [
        ("title,rating\na,1", "bikes", "Unknown dataset type"),
        ("title,rating\n", "movies", "no rows"),
        ("", "movies", "no rows"),
        ("title,stars\na,1", "movies", "No rating column"),
    ],
)
def test_jobs_reject_invalid_input_before_writing(
    spark, tmp_path, job, content, dataset_type, message
):
    (tmp_path / "movies.csv").write_text(content)
    with pytest.raises(ValueError, match=message):
        job(spark, str(tmp_path / "movies.csv"), str(tmp_path / "out"), dataset_type)
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize("name", sorted(JOBS.keys() - STREAM_QUERIES.keys()))
def test_batch_jobs_are_idempotent_and_preserve_unrelated_files(
    spark, odd_dir, tmp_path, name
):
    (tmp_path / "notes.txt").write_text("kept")
    assert_same_rows(
        *(JOBS[name](spark, odd_dir, str(tmp_path)).collect() for _ in range(2))
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_benchmark_writes_metrics(spark, odd_dir, as_if_large, tmp_path):
    metrics_file = tmp_path / "new" / "folder" / "metrics.json"
    benchmark = jobs.run_benchmark(
        spark,
        table_path(odd_dir, "movies_raw"),
        metrics_path=str(metrics_file),
        executors=2,
    )
    averages = [row.avg_rating for row in benchmark.result.collect()]
    metrics = json.loads(metrics_file.read_text(encoding="utf-8"))
    assert averages == sorted(averages, reverse=True)
    assert metrics.pop("time_sec") > 0
    assert metrics == {"engine": "spark", "executors": 2, "result_rows": len(averages)}
    with pytest.raises(ValueError, match="input path"):
        jobs.run_benchmark(spark, "")


def test_feed_upsert_handles_duplicate_and_out_of_order_messages(
    spark, odd_dir, tmp_path
):
    messages = read_table(spark, odd_dir, "movie_feed")
    for predicate in (
        "message_id >= 150",
        "message_id < 60",
        "message_id BETWEEN 40 AND 170",
    ):
        store = TableStore(spark, str(tmp_path))
        feed.store_crawl(store, queries.catalog_latest_records(spark, odd_dir))
        feed.apply_feed(store, messages.where(predicate))
    assert_matches_sql(
        feed.read_current_catalog(TableStore(spark, str(tmp_path))),
        odd_dir,
        definition("catalog_upsert"),
    )


def test_summary_history_matches_cumulative_daily_summaries(spark, odd_dir, tmp_path):
    raw_df = read_table(spark, odd_dir, "movies_raw")
    predicates = [
        "row_id >= 600",
        "row_id < 100",
        "row_id >= 600",
        "row_id BETWEEN 100 AND 599",
    ]
    applied = [
        summary_history.apply_delivery(
            TableStore(spark, str(tmp_path)), predicate, raw_df.where(predicate)
        )
        for predicate in predicates
    ]
    assert applied == [True, True, False, True]

    crawl_day = to_date("crawled_at")
    movies = cleaning.standardize_and_clean(raw_df, keep=["crawled_at"])
    daily_counts = (
        cleaning.explode_genres(movies)
        .groupBy("genre", crawl_day)
        .count()
        .dropna()
        .collect()
    )
    summaries = {
        (row.genre, day): row[1:]
        for day in {day for _, day, _ in daily_counts}
        for row in reports.genre_summary(
            movies.where(crawl_day.isNull() | (crawl_day <= day))
        ).collect()
    }
    expected = [
        (genre, day, count, *summaries[genre, day])
        for genre, day, count in daily_counts
    ]
    assert_same_rows(
        summary_history.read_history(TableStore(spark, str(tmp_path))).collect(),
        expected,
    )


def test_latest_records_do_not_duplicate_ordering_columns_in_shuffle(spark, odd_dir):
    plan = physical_plan(
        queries.catalog_latest_records(spark, odd_dir).select("movie_id", "title")
    )
    (partial_agg,) = re.findall(r"functions=\[partial_.*?\]", plan)
    assert partial_agg.count("crawled_at#") == partial_agg.count("row_id#") == 1


def test_latest_records_handle_null_timestamps_ties_and_duplicates(spark):
    early = datetime(2025, 3, 1)
    late = datetime(2025, 3, 2)
    rows = [("1", "undated", None, 9), ("1", "new", late, 1), ("1", "old", early, 2)]
    rows += [
        ("2", "first", None, 3),
        ("2", None, None, 4),
        (None, "no id", late, 7),
        (" ", "blank id", late, 8),
    ]
    rows += [
        ("3", "first", late, 5),
        ("3", "second", late, 6),
        ("3", "second", late, 6),
    ]
    movies = make_df(
        spark,
        "movie_id string, title string, crawled_at timestamp_ntz, row_id bigint",
        rows,
    )
    latest_df = history.get_latest_records(
        movies.withColumn("source", col("row_id")), ["source"], ["movie_id", "title"]
    )
    assert latest_df.columns == [
        "movie_id",
        "title",
        "crawled_at",
        "source",
        "record_count",
    ]
    assert sorted(collect_tuples(latest_df)) == [
        ("1", "new", late, 1, 3),
        ("2", None, None, 4, 2),
        ("3", "second", late, 6, 3),
    ]
