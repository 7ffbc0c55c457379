"""Test that query plans stay scalable: column pruning, filter and limit pushdown, and minimal shuffles."""

import random
import re

import pytest

from reelmill.registry import QUERIES
from tests import odd_tables
from tests.support import largest_task_share, physical_plan, shuffled_bytes

COLUMNS_READ = {
    "genre_summary": {"name", "score", "category"},
    "year_trend": {"name", "score", "release_date"},
    "daily_quality_alerts": {"name", "score", "crawled_at"},
    "movie_genre_standing": {"row_id", "name", "score", "category"},
    "pod_load_balance": {"request_id", "ts", "pod"},
    "frequent_words_approx": {"line"},
}


@pytest.fixture
def plan(spark, odd_dir):
    return lambda name: physical_plan(QUERIES[name](spark, odd_dir))


@pytest.mark.parametrize("name", COLUMNS_READ)
def test_unused_columns_are_pruned(plan, name):
    (schema,) = re.findall(r"ReadSchema: struct<(.*)>", plan(name))
    assert set(re.findall(r"(\w+):", schema)) == COLUMNS_READ[name]


@pytest.mark.parametrize(
    ("name", "condition"),
    [
        ("genre_summary", "IsNotNull(name)"),
        ("kv_write_validation", "EqualTo(method,POST)"),
    ],
)
def test_filters_are_pushed_down(plan, name, condition):
    assert condition in plan(name).partition("PushedFilters")[2]


@pytest.mark.parametrize(
    "name",
    ["catalog_standardize", "movie_genre_rows", "catalog_value_repairs", "top_movies"],
)
def test_plan_has_no_shuffle(plan, name):
    assert "Exchange" not in plan(name)


@pytest.mark.parametrize("name", ["similar_title_pairs", "supplier_reconciliation_job"])
def test_unused_genre_column_is_not_shuffled(spark, tmp_path_factory, name):
    def measure_shuffle_bytes(genre_bytes):
        rng = random.Random(1)
        movies = [
            (
                i,
                str(i),
                f"title {i}" * 2,
                "7",
                rng.randbytes(genre_bytes).hex(),
                "2001",
                "1",
                None,
                None,
            )
            for i in range(200)
        ]
        data_dir = odd_tables.write_all(
            tmp_path_factory.mktemp("crawl"),
            {"movies_raw": movies, "catalog_files": []},
        )
        return shuffled_bytes(spark, lambda: QUERIES[name](spark, data_dir).collect())

    assert measure_shuffle_bytes(genre_bytes=1000) < 1.1 * measure_shuffle_bytes(
        genre_bytes=1
    )


@pytest.mark.parametrize(
    "name",
    ["genre_top_three", "column_top_values", "genre_keywords", "top_words_per_file"],
)
def test_window_group_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"WindowGroupLimit .* Partial", plan(name))


def test_payload_is_parsed_once_across_filters(plan):
    assert plan("catalog_snapshot_diff").count("from_json") == 1


@pytest.mark.parametrize(
    "name", ["kv_read_results", "movie_genre_standing", "visit_running_count"]
)
def test_hot_key_rows_are_distributed_across_tasks(spark, odd_dir, as_if_large, name):
    spark.conf.set("spark.sql.shuffle.partitions", "50")
    assert largest_task_share(QUERIES[name](spark, odd_dir)) < 0.15
