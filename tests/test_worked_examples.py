"""Test report edge cases on small synthetic datasets with hand-calculated expected results."""

import math
from datetime import date, datetime, timedelta

from reelmill.plans.catalog.decades import compute_moving_trend
from reelmill.plans.catalog.genre_statistics import compute_rating_confidence_intervals
from reelmill.plans.catalog.history import build_rating_history
from reelmill.plans.catalog.quality import compute_daily_alerts
from reelmill.plans.catalog.rankings import get_top_by_weighted_rating
from reelmill.plans.catalog.repairs import find_value_repairs
from reelmill.plans.loadtests import reports
from reelmill.plans.loadtests.autoscaling import evaluate_autoscaling
from reelmill.plans.traffic.usage import detect_scaling_events
from tests.support import assert_same_rows, make_df, collect_tuples

NOON = datetime(2025, 3, 24, 12)
HOUR = 3600


def at(seconds):
    return NOON + timedelta(seconds=seconds)


def requests(spark, seconds_by_pod):
    rows = [
        (pod, at(second))
        for pod, seconds in seconds_by_pod.items()
        for second in seconds
    ]
    return make_df(
        spark,
        "request_id bigint, pod string, ts timestamp_ntz",
        [(i, *row) for i, row in enumerate(rows)],
    )


def runs(spark, concurrencies):
    rows = [
        (run_id, "u", concurrency) for run_id, concurrency in enumerate(concurrencies)
    ]
    return make_df(spark, "run_id bigint, url string, concurrency int", rows)


def make_samples(spark, rows):
    """Build samples from (run ID, sent second, finished second, status or error) rows, duplicating the first."""
    schema = "sample_id long, run_id long, sent_at timestamp_ntz, finished_at timestamp_ntz, status int, error string"
    samples = [
        (
            sample_id,
            run_id,
            at(sent),
            at(finished),
            *((None, response) if isinstance(response, str) else (response, None)),
        )
        for sample_id, (run_id, sent, finished, response) in enumerate(rows)
    ]
    return make_df(spark, schema, [*samples, samples[0]])


def test_scaling_events_include_restarts_and_omit_stops_for_running_pods(spark):
    steady_seconds = [*range(0, 5 * HOUR, 30), *range(9 * HOUR, 10 * HOUR, 30)]
    requests_df = requests(
        spark,
        {
            "steady": steady_seconds,
            "extra": [HOUR, HOUR + 400, 3 * HOUR, 3 * HOUR + 1, 10 * HOUR - 500],
        },
    )
    assert sorted(collect_tuples(detect_scaling_events(requests_df))) == [
        (at(0), "steady", "started", 1, 0),
        (at(HOUR), "extra", "started", 2, 10),
        (at(HOUR + 400), "extra", "stopped", 1, 11),
        (at(3 * HOUR), "extra", "started", 2, 10),
        (at(3 * HOUR + 1), "extra", "stopped", 1, 10),
        (at(10 * HOUR - 500), "extra", "started", 2, 10),
    ]


def test_autoscaling_windows_include_start_and_exclude_end(spark):
    starts = [7 + run_id * HOUR for run_id in range(5)]
    offsets_by_pod = {
        "a": [
            (0, -300),
            (0, 0),
            (0, 310),
            (1, -1),
            (1, 5),
            (1, 609),
            (2, -1),
            (2, 309),
            (3, -301),
            (3, 0),
        ],
        "b": [(0, -301), (0, 2.5), (0, 4), (0, 610), (1, 309), (1, 310)],
        None: [(2, 1), (3, -1)],
    }
    requests_df = requests(
        spark,
        {
            pod: [starts[run_id] + offset for run_id, offset in offsets]
            for pod, offsets in offsets_by_pod.items()
        },
    )
    samples_df = make_samples(
        spark,
        [
            (run_id, start, start + (10 if run_id < 4 else -10), 200)
            for run_id, start in enumerate(starts)
        ],
    )
    assert sorted(
        collect_tuples(
            evaluate_autoscaling(runs(spark, [1] * 6), samples_df, requests_df)
        )
    ) == [
        (0, at(starts[0]), at(starts[0] + 10), 1, 2, 1, 2.5, "scaled_back"),
        (1, at(starts[1]), at(starts[1] + 10), 1, 2, 2, 309.0, "scaled_out"),
        (2, at(starts[2]), at(starts[2] + 10), 1, 1, 0, None, "no_scale_out"),
        (3, at(starts[3]), at(starts[3] + 10), 0, 1, 0, 0.0, "no_data"),
        (4, at(starts[4]), at(starts[4]), 0, 0, 0, None, "no_data"),
    ]


def test_2x_speedup_with_four_workers_gives_two_thirds_parallel_fraction(spark):
    samples_df = make_samples(
        spark,
        [(0, 0, 4, 200)] * 4 + [(1, 0, 1, 200)] * 5 + [(2, 0, 2, 500), (3, 5, 5, 200)],
    )
    actual_rows = reports.compute_speedups(
        runs(spark, [1, 4, 4, 8]), samples_df
    ).collect()
    assert_same_rows(
        actual_rows, [("u", 1, 1, 1.0, 1, 1.0, None), ("u", 4, 2, 2.0, 1, 2.0, 2 / 3)]
    )


def test_failures_begin_at_status_500(spark):
    responses = [(0, 200), (0, 499), (0, "timeout"), (1, "timeout"), (1, 500)]
    result_df = reports.summarize_failure_causes(
        runs(spark, [2, 50]),
        make_samples(
            spark, [(run_id, 0, 1, response) for run_id, response in responses]
        ),
    )
    assert_same_rows(
        result_df.collect(),
        [("u", "timeout", 2, 2, 2, 0.4), ("u", "status 500", 1, 1, 50, 0.2)],
    )


def test_milestone_is_not_duplicated_when_last_sample_is_500th(spark):
    rows = [
        (run_id, 0, second, 200 if second > 3 else 503)
        for run_id in (0, 1)
        for second in range(1, 501 + run_id)
    ]
    result_df = reports.compute_progress_milestones(make_samples(spark, rows))
    assert sorted(collect_tuples(result_df)) == [
        (0, 500, 497, at(500)),
        (1, 500, 497, at(500)),
        (1, 501, 498, at(501)),
    ]


def test_peak_concurrency_treats_finish_time_as_exclusive(spark):
    intervals = [
        (0, 0, 2),
        (0, 2, 4),
        (0, 3, 5),
        (0, 4, 6),
        (0, 3, 3),
        (1, 0, 1),
        (1, 1, 2),
        (1, 1, 0),
    ]
    result_df = reports.compute_peak_concurrency(
        runs(spark, [2, 2, 2]),
        make_samples(spark, [(*interval, 200) for interval in intervals]),
    )
    assert sorted(collect_tuples(result_df)) == [
        (0, 2, 2, at(3), True),
        (1, 2, 1, at(0), False),
        (2, 2, 0, None, False),
    ]


def test_repairs_only_unparsed_or_misparsed_values(spark):
    values = [
        ("7,5", "1,234"),
        ("7.5/10", "1234.0"),
        ("８．５", "1.2万"),
        ("7.5", "-1"),
        ("good", "many"),
    ]
    rows = [
        (row_id, "a", *score_and_votes) for row_id, score_and_votes in enumerate(values)
    ]
    raw_df = make_df(
        spark, "row_id int, title string, score string, votes string", rows
    )
    assert sorted(collect_tuples(find_value_repairs(raw_df))) == [
        (0, "rating", "7,5", None, 7.5),
        (1, "rating", "7.5/10", None, 7.5),
        (1, "votes", "1234.0", 12340.0, 1234.0),
        (2, "rating", "８．５", None, 8.5),
        (2, "votes", "1.2万", 12.0, 12000.0),
        (3, "votes", "-1", 1.0, None),
    ]


def test_no_alert_at_exactly_twice_the_baseline(spark):
    removed_count_by_day = {1: 1, 2: 2, 3: 4, 11: 9}
    rows = [
        ("a", None if i < removed_count else 7.0, NOON.replace(day=day))
        for day, removed_count in removed_count_by_day.items()
        for i in range(10)
    ]
    result_df = compute_daily_alerts(
        make_df(spark, "title string, rating double, crawled_at timestamp_ntz", rows)
    )
    assert sorted(collect_tuples(result_df)) == [
        (date(2025, 3, 1), 10, 1, 0.1, None, False),
        (date(2025, 3, 2), 10, 2, 0.2, 0.1, False),
        (date(2025, 3, 3), 10, 4, 0.4, 0.15, True),
        (date(2025, 3, 11), 10, 9, 0.9, None, False),
    ]


def test_reverting_to_earlier_rating_starts_new_history_period(spark):
    crawls = [(7.0, 0), (7.0, 1), (1.0, 2), (8.0, 2), (7.0, 3)]
    rows = [
        (row_id, "m", rating, at(second))
        for row_id, (rating, second) in enumerate(crawls)
    ]
    result_df = build_rating_history(
        make_df(
            spark,
            "row_id int, movie_id string, rating double, crawled_at timestamp_ntz",
            rows,
        )
    )
    assert sorted(collect_tuples(result_df)) == [
        ("m", 1, 7.0, at(0), at(2), 2),
        ("m", 2, 8.0, at(2), at(3), 1),
        ("m", 3, 7.0, at(3), None, 1),
    ]


def test_confidence_interval_verdict_requires_at_least_30_movies(spark):
    ratings_by_genre = {
        "good": [7.0, 9.0] * 15,
        "few": [4.0] * 29,
        "mixed": [2.0, 10.0] * 15,
    }
    movies_df = make_df(
        spark,
        "genres string, rating double",
        [
            (genre, rating)
            for genre, ratings in ratings_by_genre.items()
            for rating in ratings
        ],
    )
    margin = 1.96 / math.sqrt(29)
    assert_same_rows(
        compute_rating_confidence_intervals(movies_df).collect(),
        [
            ("good", 30, 8.0, 8 - margin, 8 + margin, "above"),
            ("few", 29, 4.0, 4.0, 4.0, "small_sample"),
            ("mixed", 30, 6.0, 6 - 4 * margin, 6 + 4 * margin, "unclear"),
        ],
    )


def test_weighted_rating_equals_global_mean_when_votes_are_null(spark):
    rows = [
        ("1", "unseen", 10.0, 2000, None),
        ("2", "loved", 9.0, 2000, 3000),
        ("3", "bad", 2.0, 2000, 1000),
    ]
    ranked_df = get_top_by_weighted_rating(
        make_df(
            spark,
            "movie_id string, title string, rating double, year int, votes bigint",
            rows,
        )
    )
    assert collect_tuples(
        ranked_df.select("overall_rank", "title", "weighted_rating")
    ) == [
        (1, "loved", 8.5),
        (2, "unseen", 7.0),
        (3, "bad", 4.5),
    ]


def test_moving_trend_spans_five_calendar_years_and_fills_gaps(spark):
    movies_df = make_df(
        spark,
        "year int, rating double",
        [(2000, 9.0), (2000, 9.0), (2004, 3.0), (2005, 5.0), (-1, 1.0)],
    )
    assert sorted(collect_tuples(compute_moving_trend(movies_df))) == [
        (2000, 2, 9.0, None, 9.0),
        (2001, 0, None, -2, 9.0),
        (2002, 0, None, 0, 9.0),
        (2003, 0, None, 0, 9.0),
        (2004, 1, 3.0, 1, 7.0),
        (2005, 1, 5.0, 0, 4.0),
    ]
