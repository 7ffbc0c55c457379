"""Check that approximate queries match the exact results within their error bounds."""

import math
from bisect import bisect_left, bisect_right

import pytest

from reelmill.registry import QUERIES
from tests.support import run_sql


def exact_results(data_dir, sql, key_length=1):
    return {
        row[:key_length]: row[key_length:] for row in run_sql(data_dir, sql).fetchall()
    }


def estimated_results(spark, data_dir, query_name, key_length=1):
    return {
        row[:key_length]: row[key_length:]
        for row in QUERIES[query_name](spark, data_dir).collect()
    }


def about(count):
    return pytest.approx(count, rel=0.05, abs=2)


def assert_quantiles(estimates, probabilities, values):
    values = sorted(values)
    if not values:
        assert set(estimates) == {None}
        return
    assert estimates == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = 1 + len(values) / 1000
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= math.ceil(probability * len(values))
            <= max_rank + tolerance
        )


def test_distinct_values_per_column(spark, any_dir):
    columns = [
        "id",
        "name",
        "score",
        "category",
        "release_date",
        "rating_num",
        "summary",
    ]
    sql = " UNION ".join(
        f"SELECT '{name}', count({name}), count(DISTINCT {name}) FROM movies_raw"
        for name in columns
    )
    expected = {
        key: (count, about(distinct_count))
        for key, (count, distinct_count) in exact_results(any_dir, sql).items()
    }
    assert estimated_results(spark, any_dir, "column_distinct_approx") == expected


def test_distinct_clients(spark, any_dir):
    sql = """
        SELECT day, requests, clients,
               (SELECT count(DISTINCT remote_addr) FROM api_requests WHERE CAST(ts AS DATE) <= day)
        FROM (SELECT CAST(ts AS DATE) AS day, count(DISTINCT request_id) requests, count(DISTINCT remote_addr) clients
              FROM api_requests GROUP BY day)
    """
    expected = {
        day: (requests, *map(about, clients))
        for day, (requests, *clients) in exact_results(any_dir, sql).items()
    }
    assert estimated_results(spark, any_dir, "distinct_clients_approx") == expected


def test_frequent_words(spark, any_dir):
    counts = dict(
        run_sql(
            any_dir,
            "-- uses: line_words\nSELECT word, count(*) FROM line_words GROUP BY 1",
        ).fetchall()
    )
    total = sum(counts.values())
    actual = QUERIES["frequent_words_approx"](spark, any_dir).collect()
    assert {word for word, count in counts.items() if count >= total / 1000} <= {
        row.word for row in actual
    }
    for word, estimate, total_words in actual:
        assert total_words == total and counts[word] >= total / 2000 >= abs(
            estimate - counts[word]
        )


def test_genre_quantiles(spark, any_dir):
    sql = """-- uses: genre_rows
        SELECT genre, 'rating', list(rating) FROM genre_rows GROUP BY genre
        UNION ALL SELECT genre, 'votes', coalesce(list(votes) FILTER (votes >= 0), []) FROM genre_rows GROUP BY genre
    """
    expected = exact_results(any_dir, sql, 2)
    actual = estimated_results(spark, any_dir, "genre_quantiles_approx", 2)
    assert actual.keys() == expected.keys()
    for key, (count, *estimates) in actual.items():
        (values,) = expected[key]
        assert count == len(values)
        assert_quantiles(estimates, [0.25, 0.5, 0.75, 0.99], values)


def test_latency_quantiles(spark, any_dir):
    sql = """-- uses: distinct_samples
        SELECT url, concurrency, list((epoch_us(finished_at) - epoch_us(sent_at)) / 1000)
        FROM distinct_samples JOIN load_runs USING (run_id) WHERE finished_at >= sent_at GROUP BY ALL
    """
    expected = exact_results(any_dir, sql, 2)
    actual = estimated_results(spark, any_dir, "load_latency_quantiles", 2)
    assert actual.keys() == expected.keys()
    for key, (count, *estimates, max_latency) in actual.items():
        (values,) = expected[key]
        assert (count, max_latency) == (len(values), max(values))
        assert_quantiles(estimates, [0.5, 0.95, 0.99], values)
