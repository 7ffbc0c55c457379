"""Test that streaming jobs match their SQL definitions regardless of micro-batch boundaries and restarts."""

import os
import random
import shutil
import time
from datetime import datetime, timedelta

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from reelmill.definitions import definition
from reelmill.registry import STREAM_QUERIES
from reelmill.sources.store import TableStore
from reelmill.sources.tables import stream_table
from reelmill.streaming.catalog import FeedCleaning, LiveGenreSummary
from reelmill.streaming.job import max_per_key_in_batch, max_per_key_local
from reelmill.streaming.traffic import ClientSessions, KeyValueStore, VisitCounter
from tests import odd_tables
from tests.support import assert_matches_sql, assert_same_rows, collect_tuples

STREAMED_TABLES = {
    "kv_store_job": "api_requests",
    "visit_counter_job": "api_requests",
    "stream_request_rate": "api_requests",
    "stream_client_sessions": "api_requests",
    "stream_feed_cleaning": "movie_feed",
    "stream_genre_summary": "movie_feed",
    "stream_year_leaders": "movies_raw",
    "stream_word_count": "text_lines",
    "stream_load_throughput": "load_samples",
}
NOON = datetime(2025, 3, 24, 12)


class LandingDirectory:
    """A landing directory that simulates incremental file arrival for one table."""

    def __init__(self, base_dir, table):
        self.data_dir = base_dir / "data"
        self.table = table
        self.files = 0
        (self.data_dir / f"{table}.parquet").mkdir(parents=True)

    def deliver(self, rows, modified_at=None):
        self.files += 1
        odd_tables.write_table(self.data_dir / "draft", self.table, rows)
        if modified_at:
            os.utime(self.data_dir / "draft", (modified_at.timestamp(),) * 2)
        (self.data_dir / "draft").rename(
            self.data_dir / f"{self.table}.parquet" / f"{self.files}.parquet"
        )

    def stream(self, spark, **options):
        return stream_table(spark, str(self.data_dir), self.table, **options)


def make_visit(request_id, offset_minutes):
    event_time = NOON + timedelta(minutes=offset_minutes)
    return (
        request_id,
        event_time,
        event_time,
        None,
        "192.0.2.1",
        "GET",
        "/api/count",
        None,
        None,
    )


@pytest.mark.parametrize("name", STREAM_QUERIES)
def test_job_recovers_from_failures_before_and_after_commit(
    spark, tmp_path, monkeypatch, name
):
    original_commit = TableStore.commit

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_commit(*args)
        raise InterruptedError

    def run_job():
        return STREAM_QUERIES[name](spark, str(landing.data_dir), str(tmp_path / "job"))

    tables = odd_tables.generate_tables(seed=2)
    landing = LandingDirectory(tmp_path, STREAMED_TABLES[name])
    odd_tables.write_all(landing.data_dir, {"load_runs": tables["load_runs"]})
    rows = tables[landing.table]
    random.Random(1).shuffle(rows)
    for batch, failing_commit in (
        (rows[0::3], fail_after_commit),
        (rows[1::3], fail_before_commit),
    ):
        landing.deliver(batch)
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(TableStore, "commit", failing_commit)
            run_job()
    landing.deliver(rows[2::3])
    assert_matches_sql(run_job(), landing.data_dir, definition(name))


def test_backlog_is_split_into_batches_and_deduplicated(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "api_requests")
    job = VisitCounter(spark, str(tmp_path / "job"))
    assert collect_tuples(job.result()) == [("visit_count", 0, None)]
    for i in range(9):
        landing.deliver([make_visit(i, i), make_visit(0, 0), make_visit(0, 0)])
    assert collect_tuples(job.catch_up(landing.stream(spark, batch_bytes=1))) == [
        ("visit_count", 9, make_visit(8, 8)[1])
    ]
    assert job.store().has_applied("stream", 8)


@pytest.mark.parametrize(
    "sources",
    [
        {"tables": "later"},
        {"progress": "later"},
        {"tables": "later", "progress": "earlier"},
        {"tables": "earlier", "progress": "other"},
    ],
    ids=["no progress", "no tables", "older progress", "another job's progress"],
)
def test_job_rejects_mismatched_tables_and_checkpoint(spark, tmp_path, sources):
    def run_job(job_dir):
        return VisitCounter(spark, str(tmp_path / job_dir)).catch_up(
            landing.stream(spark), state_partitions=1
        )

    landing = LandingDirectory(tmp_path, "api_requests")
    landing.deliver([make_visit(1, 0)])
    for job_dir in {"earlier", *sources.values()} - {"later"}:
        run_job(job_dir)
    shutil.copytree(tmp_path / "earlier", tmp_path / "later")
    landing.deliver([make_visit(2, 1)])
    assert run_job("later").first().visit_count == 2
    for subdir, job_dir in sources.items():
        shutil.copytree(tmp_path / job_dir / subdir, tmp_path / "restored" / subdir)
    with pytest.raises(ValueError, match="do not belong together"):
        run_job("restored")


@pytest.mark.parametrize("kind", [FeedCleaning, LiveGenreSummary])
def test_batch_updates_one_state_row_per_id(spark, tmp_path, kind):
    landing = LandingDirectory(tmp_path, "movie_feed")
    job = kind(spark, str(tmp_path / "job"))
    for ids in (range(50), [50, 51] * 20):
        landing.deliver([(i, NOON, f'{{"id":{i},"name":"a","score":7}}') for i in ids])
        query = job.start(landing.stream(spark), state_partitions=3)
        query.awaitTermination()
    (state,) = query.lastProgress.stateOperators
    assert (state.numRowsTotal, state.numRowsUpdated, state.numShufflePartitions) == (
        52,
        2,
        3,
    )


def test_max_per_key_local_keeps_max_rows_within_a_partition(spark):
    df = spark.range(3000, numPartitions=1).selectExpr("id % 2 AS key", "id")
    assert sorted(collect_tuples(max_per_key_local(df, "key", ["id"]))) == [
        (0, 2998),
        (1, 2999),
    ]


def test_max_per_key_in_batch_keeps_max_rows_across_partitions(spark):
    df = spark.range(3000, numPartitions=5).selectExpr("nullif(id % 3, 2) AS key", "id")
    assert_same_rows(
        max_per_key_in_batch(df, "key", ["id"]).collect(),
        [(0, 2997), (1, 2998), (None, 2999)],
    )


def test_genre_summary_uses_native_state_operator(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "movie_feed")
    job = LiveGenreSummary(spark, str(tmp_path / "job"))
    landing.deliver([(1, NOON, '{"id":1,"name":"a","score":7}')])
    query = job.start(landing.stream(spark))
    query.awaitTermination()
    assert [state.operatorName for state in query.lastProgress.stateOperators] == [
        "stateStoreSave"
    ]


def test_file_with_old_modification_time_is_processed(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "api_requests")
    job = VisitCounter(spark, str(tmp_path / "job"))
    landing.deliver([make_visit(1, 0)], modified_at=NOON)
    job.catch_up(landing.stream(spark))
    landing.deliver([make_visit(2, 0)], modified_at=NOON - timedelta(days=400))
    assert job.catch_up(landing.stream(spark)).first().visit_count == 2


def test_paths_may_contain_iso_timestamps(spark, tmp_path):
    base_dir = tmp_path / NOON.isoformat()
    landing = LandingDirectory(base_dir, "api_requests")
    job = VisitCounter(spark, str(base_dir / "job"))
    landing.deliver([make_visit(1, 0)])
    assert job.catch_up(landing.stream(spark)).first().visit_count == 1


def test_missing_source_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="does not exist"):
        stream_table(spark, str(tmp_path), "api_requests")


def test_running_job_is_queryable_and_preserves_session_config(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "api_requests")
    job = VisitCounter(spark, str(tmp_path / "job"))
    settings_before = spark.conf.getAll
    query = job.start(landing.stream(spark), every="100 milliseconds")
    try:
        for i in (1, 2):
            landing.deliver([make_visit(i, i)])
            deadline = time.monotonic() + 60
            while job.result().first().visit_count != i:
                assert query.isActive and time.monotonic() < deadline
    finally:
        query.stop()
    assert spark.conf.getAll == settings_before


def test_rejected_writes_are_counted_and_do_not_overwrite_value(spark, tmp_path):
    def make_write(request_id, body):
        return (
            request_id,
            NOON,
            NOON,
            None,
            None,
            "POST",
            "/api/kv/banner",
            "application/json",
            body,
        )

    landing = LandingDirectory(tmp_path, "api_requests")
    job = KeyValueStore(spark, str(tmp_path / "job"))
    landing.deliver(
        [
            make_write(1, '{"value":"true"}'),
            make_write(2, '{"value":true}'),
            make_write(3, "{}"),
        ]
    )
    query = job.start(landing.stream(spark))
    query.awaitTermination()
    assert collect_tuples(job.result()) == [("banner", "true", NOON, 1)]
    assert query.lastProgress.observedMetrics["writes"].asDict() == {
        "stored": 1,
        "refused": 2,
    }


def test_late_request_merges_two_sessions(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "api_requests")
    job = ClientSessions(spark, str(tmp_path / "job"))
    landing.deliver([make_visit(1, 0), make_visit(2, 60), make_visit(3, 90.001)])
    assert job.catch_up(landing.stream(spark)).count() == 3
    landing.deliver([make_visit(4, 30)])
    assert [
        row.requests
        for row in job.catch_up(landing.stream(spark))
        .orderBy("session_start")
        .collect()
    ] == [3, 1]


def test_revision_fully_retracts_previous_version(spark, tmp_path):
    def make_message(message_id, movie_id, score, genres):
        return (
            message_id,
            NOON,
            f'{{"id":{movie_id},"name":"a","score":{score},"category":"{genres}"}}',
        )

    landing = LandingDirectory(tmp_path, "movie_feed")
    job = LiveGenreSummary(spark, str(tmp_path / "job"))
    landing.deliver(
        [make_message(5, 1, "1e18", "kept/lost"), make_message(6, 2, 7.1, "kept")]
    )
    job.catch_up(landing.stream(spark))
    landing.deliver([make_message(7, 1, 7.3, "kept"), make_message(1, 2, 1.0, "stale")])
    assert collect_tuples(job.catch_up(landing.stream(spark))) == [
        ("kept", 2, 7.2, 0.141)
    ]


def test_genre_summary_matches_sql_after_each_batch_of_revisions_duplicates_and_invalid_messages(
    spark, tmp_path
):
    def make_revision(version):
        return (
            version,
            NOON,
            f'{{"id":1,"name":"a","score":{version},"category":"all/all/only{version}"}}',
        )

    # Synthetic payloads, intentionally incomplete or truncated.
    invalid = [
        None,
        "",
        '{"na',
        '{"name":"a","score":7}',
        '{"id":" ","name":"a","score":7}',
        '{"id":1,"name":"a"}',
    ]
    batches = [
        [[make_revision(2), (20, NOON, '{"id":2,"name":"a","score":7}')]],
        [
            [make_revision(5)],
            [make_revision(3)],
            [make_revision(6)],
            [make_revision(6)],
        ],
        [[make_revision(6)], [make_revision(6)]],
        [
            [make_revision(4)],
            [
                (message_id, NOON, payload)
                for message_id, payload in enumerate(invalid, 30)
            ],
        ],
        [[]],
        [[make_revision(7)], [make_revision(1)]],
    ]
    landing = LandingDirectory(tmp_path, "movie_feed")
    job = LiveGenreSummary(spark, str(tmp_path / "job"))
    for files in batches:
        for rows in files:
            landing.deliver(rows)
        assert_matches_sql(
            job.catch_up(landing.stream(spark)),
            landing.data_dir,
            definition("stream_genre_summary"),
        )


def test_invalid_messages_are_quarantined_with_their_payload(spark, tmp_path):
    landing = LandingDirectory(tmp_path, "movie_feed")
    job = FeedCleaning(spark, str(tmp_path / "job"))
    # The last payload is synthetic and intentionally truncated.
    landing.deliver(
        [
            (1, NOON, '{"name":"a","score":7}'),
            (2, NOON, '{"name":"b"}'),
            (3, NOON, '{"na'),
        ]
    )
    job.catch_up(landing.stream(spark))
    assert collect_tuples(job.store().read(job.CLEANED)) == [
        (1, NOON, None, "a", 7.0, "Unknown", -1, None)
    ]
    assert sorted(collect_tuples(job.store().read(job.QUARANTINE))) == [
        (2, NOON, "dropped", '{"name":"b"}'),
        (3, NOON, "malformed", '{"na'),
    ]
