"""Test readers, writers, the table store and session configuration."""

import csv
import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from reelmill.session import configure_object_store, get_object_store_settings
from reelmill.sources.datasets import (
    infer_format,
    read_dataset,
    read_lines,
    write_dataset,
)
from reelmill.sources.files import get_shared_folder
from reelmill.sources.store import Table, TableStore
from tests.support import assert_same_rows, make_df, collect_tuples

LOG = Table("log", "key string, total bigint")
TOTALS = Table(
    "totals",
    LOG.schema,
    lambda df: df.groupBy("key").agg(F.sum("total").alias("total")),
)

# Dummy test credentials; they grant no access.
CREDENTIALS = {
    "REELMILL_S3_ACCESS_KEY": "made-up-key",
    "REELMILL_S3_SECRET_KEY": "made-up-secret",
    "REELMILL_S3_ENDPOINT": "store.example.test",
}


def test_format_is_inferred_from_path():
    expected_formats = {
        "a.PARQUET": "parquet",
        "a.parquet/part.json": "parquet",
        "s3a://bucket/a.Json": "json",
        "a.json/chunk-0": "json",
        "a.json.csv": "csv",
        "a.parquet.old": "csv",
        "parquet": "csv",
    }
    assert {path: infer_format(path) for path in expected_formats} == expected_formats


def test_unknown_format_is_rejected(spark):
    with pytest.raises(ValueError, match="Unknown format"):
        read_dataset(spark, "movies", "xml")


@pytest.mark.parametrize("file_format", ["csv", "json", "parquet"])
def test_arbitrary_text_round_trips(spark, tmp_path, file_format):
    rng = random.Random(1)
    fragments = [*'a0 \t,"\\\n\r#\x00\ufeff\u2028😀', "\r\n", "null", "\\N"]

    def make_text():
        return (
            None
            if rng.random() < 0.1
            else "".join(rng.choices(fragments, k=rng.randrange(4)))
        )

    rows = [(make_text(), f"{i:04}", make_text()) for i in range(5000)]
    path = str(tmp_path / f"texts.{file_format}")
    write_dataset(make_df(spark, "a string, b string, c string", rows), path)
    expected = (
        [tuple(value or None for value in row) for row in rows]
        if file_format == "csv"
        else rows
    )
    assert collect_tuples(read_dataset(spark, path).orderBy("b")) == expected


@pytest.mark.parametrize(
    "breaks", [[], ["\n", "\r\n", "\n\n"]], ids=["one line each", "several lines"]
)
def test_reads_csv_directory_written_by_python(spark, tmp_path, breaks):
    rng = random.Random(1)

    def make_text(length):
        return "".join(rng.choices([*'a ,"\\#天', *breaks], k=length)) or None

    rows = [
        (make_text(rng.randrange(5)), str(i), make_text(rng.randrange(5)))
        for i in range(3000)
    ]
    rows.insert(1000, ("spans several blocks", make_text(8000), None))
    for name, part, line_end in (
        ("a.csv", rows[:2500], "\r\n"),
        ("b.csv", rows[2500:], "\n"),
    ):
        with (tmp_path / name).open("w", newline="", encoding="utf-8-sig") as file:
            csv.writer(file, lineterminator=line_end).writerows(
                [["片名", "a.b", "c, d"], *part[:9], [], *part[9:]]
            )
    df = read_dataset(spark, str(tmp_path))
    assert df.columns == ["片名", "a.b", "c, d"]
    # In the CRLF-terminated file, Spark normalizes CRLF to LF even inside quoted fields.
    normalized_rows = [
        tuple(value and value.replace("\r\n", "\n") for value in row)
        for row in rows[:2500]
    ]
    assert_same_rows(df.collect(), normalized_rows + rows[2500:])


@pytest.mark.parametrize(
    "unnamed", ["", ","], ids=["named columns", "an unnamed column"]
)
def test_csv_files_with_mismatched_headers_are_rejected(spark, tmp_path, unnamed):
    for name in ("a.csv", "b.csv"):
        (tmp_path / name).write_text(
            f"{unnamed}title,rating,votes\n{unnamed}a,8,2000\n"
        )
    assert (
        collect_tuples(read_dataset(spark, str(tmp_path)).select("rating"))
        == [("8",)] * 2
    )
    (tmp_path / "c.csv").write_text(f"{unnamed}title,votes,rating\n{unnamed}a,2000,8\n")
    with pytest.raises((ValueError, Py4JJavaError), match="CSV header"):
        read_dataset(spark, str(tmp_path)).select("rating").collect()


@pytest.mark.parametrize(
    ("name", "text"),
    [("a.csv", "id,votes\n7,12.50\n"), ("a.json", '{"id":7,"votes":12.50}')],
)
def test_type_inference_is_opt_in(spark, tmp_path, name, text):
    (tmp_path / name).write_text(text)
    assert collect_tuples(read_dataset(spark, str(tmp_path / name))) == [("7", "12.50")]
    assert collect_tuples(
        read_dataset(spark, str(tmp_path / name), infer_types=True)
    ) == [(7, 12.5)]


def test_text_files_are_read_line_by_line(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes(b"one\r\n\ntwo\rthree")
    assert [row.line for row in read_lines(spark, str(tmp_path)).collect()] == [
        "one",
        "",
        "two",
        "three",
    ]


def test_reopened_store_reads_only_committed_data(spark, tmp_path):
    df = make_df(spark, TOTALS.schema, [("a", 1), ("a", 2)])
    store = TableStore(spark, str(tmp_path))
    assert store.read(TOTALS).dtypes == df.dtypes
    for table in (TOTALS, LOG):
        store.add(table, df)
    store.commit("source", 4)
    store.add(TOTALS, df)

    reopened = TableStore(spark, str(tmp_path))
    assert collect_tuples(store.read(TOTALS)) == [("a", 6)]
    assert collect_tuples(reopened.read(TOTALS)) == [("a", 3)]
    assert sorted(collect_tuples(reopened.read(LOG))) == [("a", 1), ("a", 2)]
    assert [reopened.has_applied("source", batch_id) for batch_id in (3, 4, 5)] == [
        True,
        True,
        False,
    ]
    assert not reopened.has_applied("other")
    assert len(reopened.unused_folders()) == 1


def test_small_changes_are_compacted_without_rewriting_a_large_segment(spark, tmp_path):
    def get_segment_dirs(df):
        return {Path(file).parent for file in df.inputFiles()}

    store = TableStore(spark, str(tmp_path))
    large_df = store.add(
        TOTALS,
        spark.range(150_000).selectExpr("sha2(string(id), 256) AS key", "1L AS total"),
    )
    for _ in range(10):
        store.add(TOTALS, make_df(spark, TOTALS.schema, [("a", 1)]))
    assert get_segment_dirs(large_df) < get_segment_dirs(store.read(TOTALS))
    assert len(get_segment_dirs(store.read(TOTALS))) == 4
    assert collect_tuples(store.read(TOTALS).where("key = 'a'")) == [("a", 10)]


def test_store_opens_at_latest_commit(spark, tmp_path):
    for batch_id in range(12):
        TableStore(spark, str(tmp_path)).commit("source", batch_id)
    assert TableStore(spark, str(tmp_path)).has_applied("source", 11)


def test_concurrent_commit_is_rejected(spark, tmp_path):
    first = TableStore(spark, str(tmp_path))
    second = TableStore(spark, str(tmp_path))
    first.commit("first")
    with pytest.raises(FileExistsError):
        second.commit("second")
    assert TableStore(spark, str(tmp_path)).has_applied("first")


def session_without_checkpoint_dir(master, conf):
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_temp_dir_fallback_requires_local_mode():
    configured_session = session_without_checkpoint_dir(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"
    assert Path(
        get_shared_folder(session_without_checkpoint_dir("local[2]", {}))
    ).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session_without_checkpoint_dir("yarn", {}))


@pytest.mark.parametrize("missing", CREDENTIALS)
def test_object_store_requires_key_secret_and_endpoint(spark, missing):
    assert get_object_store_settings({**CREDENTIALS, missing: ""}) == {}
    assert not configure_object_store(spark, {**CREDENTIALS, missing: ""})


def test_configure_object_store_does_not_log_credentials(spark, caplog):
    with caplog.at_level("INFO", "reelmill"):
        assert configure_object_store(
            spark, {**CREDENTIALS, "REELMILL_S3_REGION": "region-1"}
        )
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    assert hadoop_conf.get("fs.s3a.secret.key") == "made-up-secret"
    assert hadoop_conf.get("fs.s3a.endpoint.region") == "region-1"
    assert "store.example.test" in caplog.text and "made-up" not in caplog.text
