"""Tests for ingesting delivered files, using Python's CSV and JSON parsers as the reference."""

import json
import math
import re
from collections import defaultdict
from dataclasses import dataclass, replace
from statistics import fmean

import pytest

from reelmill.operators.column_matching import match_in_schema
from reelmill.operators.lookup import BROADCAST_BYTES_SETTING
from reelmill.plans.catalog.history import get_latest_records
from reelmill.plans.catalog.mapping import MOVIES, ColumnMapping
from reelmill.plans.deliveries import ingest, inspection, queries, reconciliation
from reelmill.sources.delivered import read_landing_folder
from reelmill.sources.store import TableStore
from reelmill.sources.tables import read_table
from tests import brute_force, odd_tables
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    physical_plan,
    run_sql,
    settings,
    shuffled_bytes,
    collect_tuples,
)

FILES_SCHEMA = "file_id bigint, path string, content string"


@dataclass
class File:
    file_id: int
    file_format: str
    columns: list
    records: list
    malformed: list
    mapping: ColumnMapping = MOVIES

    def source(self, field, fuzzy=True):
        return match_in_schema(self.columns, self.mapping.synonyms[field], fuzzy)

    def values(self, column):
        return [
            record[column] for record in self.records if record.get(column) is not None
        ]

    def type_of(self, column):
        values = self.values(column)
        patterns = {"long": "-?[0-9]{1,18}", "double": r"-?[0-9]+(\.[0-9]+)?"}
        matching_types = [
            dtype
            for dtype, pattern in patterns.items()
            if all(re.fullmatch(pattern, value) for value in values)
        ]
        return matching_types[0] if values and matching_types else "string"

    def status(self):
        errors = [
            f"no_{field}" for field in ("title", "rating") if self.source(field) is None
        ]
        return [*errors, "loaded"][0] if self.records else "empty"

    def standard_records(self):
        source_columns = [self.source(field) for field in MOVIES.synonyms]
        records = self.records if self.status() == "loaded" else []
        return [
            brute_force.parse_standard_fields(*map(record.get, source_columns))
            for record in records
        ]

    def cleaned_ratings(self):
        ratings = [
            rating
            for _, title, rating, *_ in self.standard_records()
            if title is not None
        ]
        return [
            rating
            for rating in ratings
            if rating is not None and not math.isnan(rating)
        ]


@pytest.fixture(scope="module")
def lopsided_dir(tmp_path_factory):
    return odd_tables.write_all(
        tmp_path_factory.mktemp("lopsided"),
        {"catalog_files": odd_tables.skewed_files()},
    )


@pytest.fixture(params=["data_dir", "odd_dir", "empty_dir", "lopsided_dir"])
def any_dir(request):
    """Return each standard data directory, plus a skewed one in which two files hold nearly all records."""
    if request.param == "odd_dir":
        request.getfixturevalue("as_if_large")
    return request.getfixturevalue(request.param)


@pytest.fixture
def files(any_dir):
    rows = run_sql(
        any_dir, "SELECT file_id, path, content FROM catalog_files"
    ).fetchall()
    return [
        File(file_id, *brute_force.parse_file(path, content))
        for file_id, path, content in rows
    ]


def test_inventory(spark, any_dir, files):
    expected = [
        (
            file.file_id,
            file.file_format,
            len(file.columns),
            len(file.records),
            sum(file.malformed),
        )
        for file in files
    ]
    assert_same_rows(queries.catalog_file_inventory(spark, any_dir).collect(), expected)


def test_type_inference(spark, any_dir, files):
    expected = [
        (
            file.file_id,
            position,
            name,
            file.type_of(name),
            len(file.records) - len(file.values(name)),
        )
        for file in files
        for position, name in enumerate(file.columns)
    ]
    assert_same_rows(queries.catalog_type_inference(spark, any_dir).collect(), expected)


def test_column_mapping(spark, any_dir, files):
    def get_match_type(file, field):
        return (
            "none"
            if file.source(field) is None
            else "exact" if file.source(field, fuzzy=False) else "fuzzy"
        )

    expected = [
        (file.file_id, field, file.source(field), get_match_type(file, field))
        for file in files
        for field in MOVIES.synonyms
    ]
    assert_same_rows(queries.catalog_column_mapping(spark, any_dir).collect(), expected)


def test_csv_ingest(spark, any_dir, files):
    expected = [
        (file.file_id, *fields)
        for file in files
        if file.file_format == "csv"
        for fields in file.standard_records()
    ]
    assert_same_rows(queries.csv_catalog_ingest(spark, any_dir).collect(), expected)


def test_json_ingest(spark, any_dir, files):
    expected = [
        (file.file_id, is_malformed, *fields)
        for file in files
        if file.file_format == "json"
        for is_malformed, fields in zip(file.malformed, file.standard_records())
    ]
    assert_same_rows(queries.json_catalog_ingest(spark, any_dir).collect(), expected)


def test_consolidation(spark, any_dir, files):
    def build_ledger_entry(file):
        ratings = file.cleaned_ratings()
        return (
            file.file_id,
            file.status(),
            len(file.records),
            len(ratings),
            fmean(ratings) if ratings else None,
        )

    assert_same_rows(
        queries.catalog_consolidation(spark, any_dir).collect(),
        map(build_ledger_entry, files),
    )


def test_layout_yield(spark, any_dir, files):
    def compute_metrics(layout_files):
        record_count = sum(len(file.records) for file in layout_files)
        ratings = [rating for file in layout_files for rating in file.cleaned_ratings()]
        yield_ratio = len(ratings) / record_count if record_count else None
        return (
            len(layout_files),
            record_count,
            len(ratings),
            yield_ratio,
            fmean(ratings) if ratings else None,
        )

    files_by_layout = defaultdict(list)
    for file in files:
        columns_json = json.dumps(
            file.columns, ensure_ascii=False, separators=(",", ":")
        )
        files_by_layout[file.file_format, columns_json, file.status()].append(file)
    expected = [
        (*layout, *compute_metrics(layout_files))
        for layout, layout_files in files_by_layout.items()
    ]
    assert_same_rows(queries.catalog_layout_yield(spark, any_dir).collect(), expected)


def test_consolidation_loads_each_file_exactly_once_across_failures_and_reruns(
    spark, odd_dir, tmp_path, monkeypatch
):
    def fail_commit(*_):
        raise InterruptedError

    def load(batch_df):
        return ingest.consolidate(TableStore(spark, str(tmp_path)), batch_df).collect()

    files_df = read_table(spark, odd_dir, "catalog_files")
    load(files_df.where("file_id < 20"))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(TableStore, "commit", fail_commit)
        load(files_df.where("file_id < 40"))
    ledger = load(files_df)

    assert_same_rows(ledger, queries.catalog_consolidation(spark, odd_dir).collect())
    assert_same_rows(load(files_df), ledger)
    movies = TableStore(spark, str(tmp_path)).read(ingest.MOVIES_TABLE)
    assert movies.count() == sum(entry.cleaned_count for entry in ledger)


def test_ingest_logs_rejected_file_counts(spark, tmp_path, caplog):
    contents = [
        "title,rate\na,1",
        "title,rate",
        "label,rate\na,1",
        "title,stars\na,1",
        "title,stars\nb,2",
    ]
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(file_id, "a.csv", content) for file_id, content in enumerate(contents)],
    )
    with caplog.at_level("INFO", "reelmill"):
        assert ingest.ingest_files(files_df, str(tmp_path), "records").count() == 1
    assert " ".join(caplog.text.split()).endswith(
        "loaded empty no_title no_rating 1 1 1 2"
    )


def test_large_file_is_split_across_tasks_with_unique_record_ids(spark):
    files_df = make_df(
        spark, FILES_SCHEMA, [(1, "a.csv", "title,rate\n" + "Night Train,7\n" * 30_000)]
    )
    records = ingest.standard_records(files_df, generate_ids=True)
    assert largest_task_share(records) < 0.3
    assert records.select("movie_id").distinct().count() == 30_000


def test_small_files_are_cleaned_without_a_shuffle(spark):
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(file_id, "a.csv", "title,rate\nNight Train,7") for file_id in range(50)],
    )
    assert (
        shuffled_bytes(spark, lambda: ingest.get_cleaned_records(files_df).collect())
        == 0
    )


def test_cleaning_balances_skewed_files_across_tasks_without_data_loss(spark):
    title = "Night Train " * 10 + "II"
    # The truncated JSON line is synthetic test data.
    small_files = [
        (2, "b.json", '{"name":"b","score":6}\n{"na'),
        (3, None, "title,rate\nc,5\n,5"),
    ]
    empty_files = [(4, "d.csv", None), (5, "e.csv", ""), (6, "f.csv", "title,rate")]
    large_file = (1, "a.csv", "title,rate\n" + f"{title},7\n" * 10_000)
    records = ingest.get_cleaned_records(
        make_df(
            spark, FILES_SCHEMA, [large_file, *small_files, *small_files, *empty_files]
        )
    )
    expected = [
        (1, "a.csv", title, 7.0, 10_000),
        (2, "b.json", "b", 6.0, 2),
        (3, None, "c", 5.0, 2),
    ]
    assert_same_rows(
        records.groupBy("file_id", "path", "title", "rating").count().collect(),
        expected,
    )
    assert largest_task_share(records) < 0.3


def test_only_files_without_an_id_column_get_generated_ids(spark):
    contents = [
        "title,rate\na,1\na,1",
        "title,rate\na,1\na,1",
        "id,title,rate\n007,a,1\n,a,1",
    ]
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(file_id, "a.csv", content) for file_id, content in enumerate(contents)],
    )
    records = ingest.standard_records(files_df, generate_ids=True)
    ids = [
        row.movie_id
        for row in records.orderBy(
            "file_id", records.movie_id.asc_nulls_last()
        ).collect()
    ]
    assert len(set(ids[:4]) - {None}) == 4 and ids[4:] == ["007", None]


def test_json_values_are_cast_from_raw_text(spark):
    line = '{"id":1.50,"name":{"zh": "天", "n":1e2},"score":75e-1,"genres":["a", "b"],"votes":12345678.0}'
    records = ingest.standard_records(
        make_df(spark, FILES_SCHEMA, [(1, "a.json", line)])
    )
    assert collect_tuples(records) == [
        (
            1,
            "json",
            False,
            "1.50",
            '{"zh": "天", "n":1e2}',
            7.5,
            '["a", "b"]',
            None,
            123456780,
        )
    ]


def test_duplicate_column_names_use_last_value(spark):
    contents = {
        "a.csv": "title,rate,title\nfirst,1,last",
        "a.json": '{"title":"first","rate":1,"title":"last"}',
    }
    files_df = make_df(
        spark,
        FILES_SCHEMA,
        [(file_id, *file) for file_id, file in enumerate(contents.items())],
    )
    assert (
        collect_tuples(ingest.standard_records(files_df).select("title", "rating"))
        == [("last", 1.0)] * 2
    )
    assert {row.null_count for row in inspection.infer_schemas(files_df).collect()} == {
        0
    }


def test_read_landing_folder_reads_whole_files_recursively(spark, tmp_path):
    (tmp_path / "b.json").mkdir()
    (tmp_path / "a.csv").write_text(
        '\ufefftitle,rate\n"two\nlines",7\n', encoding="utf-8"
    )
    (tmp_path / "b.json" / "chunk-0").write_text(
        '{"片名":"天","评分":8}', encoding="utf-8"
    )
    records = ingest.standard_records(read_landing_folder(spark, str(tmp_path)))
    assert sorted(collect_tuples(records.select("title", "rating"))) == [
        ("two\nlines", 7.0),
        ("天", 8.0),
    ]


def test_ledger_tracks_every_file_and_modified_files_replace_their_rows(
    spark, tmp_path
):
    def load_and_get_statuses():
        ledger = ingest.consolidate(store, read_landing_folder(spark, str(landing_dir)))
        return sorted(entry.status for entry in ledger.collect())

    landing_dir = tmp_path / "landing 天"
    store = TableStore(spark, str(tmp_path / "store"))
    (landing_dir / ".drafts").mkdir(parents=True)
    for name in ("a é.csv", "_b.csv", ".drafts/c.csv"):
        (landing_dir / name).write_text("title,rate\na,1")
    (landing_dir / "no rows.csv").touch()
    assert (
        load_and_get_statuses()
        == load_and_get_statuses()
        == ["empty", "loaded", "skipped", "skipped"]
    )
    (landing_dir / "a é.csv").write_text("title,rate\ncorrected,2")
    assert load_and_get_statuses() == [
        "empty",
        "loaded",
        "loaded",
        "skipped",
        "skipped",
    ]
    assert collect_tuples(
        ingest.read_current_movies(store).select("title", "rating")
    ) == [("corrected", 2.0)]


@pytest.mark.parametrize(
    "query", [queries.catalog_layout_yield, queries.catalog_file_inventory]
)
def test_files_are_scanned_lazily_and_only_once(spark, odd_dir, query):
    spark.sparkContext.setJobGroup(query.__name__, "planning")
    plan = physical_plan(query(spark, odd_dir))
    # The only Spark job triggered during planning reads the table schema.
    assert (
        len(spark.sparkContext.statusTracker().getJobIdsForGroup(query.__name__)) == 1
    )
    assert plan.count("FileScan") == 1


def test_recovery(spark, any_dir, files, tmp_path):
    def build_recovery_entry(file):
        remapped = replace(
            file, mapping=MOVIES.extended({"title": ["label"], "rating": ["stars"]})
        )
        ratings = remapped.cleaned_ratings()
        schema = "|".join(f"{name}:{file.type_of(name)}" for name in file.columns)
        metrics = len(file.records), len(ratings), fmean(ratings) if ratings else None
        source_columns = remapped.source("title"), remapped.source("rating")
        return (
            file.file_id,
            file.status(),
            remapped.status(),
            *source_columns,
            schema,
            *metrics,
        )

    expected = [
        build_recovery_entry(file)
        for file in files
        if file.status() in ("no_title", "no_rating")
    ]
    assert_same_rows(
        queries.catalog_recovery_job(spark, any_dir, str(tmp_path)).collect(), expected
    )
    expected_count = sum(len(file.cleaned_ratings()) for file in files) + sum(
        row[-2] for row in expected
    )
    assert (
        TableStore(spark, str(tmp_path)).read(ingest.MOVIES_TABLE).count()
        == expected_count
    )


def test_recovery_uses_explicit_format_and_is_idempotent(spark, tmp_path):
    def run_recovery(file_format):
        return collect_tuples(
            queries.catalog_recovery_job(
                spark, data_dir, str(tmp_path / "job"), stated_format=file_format
            )
        )

    file_rows = [
        (1, "a.csv", "title,rate\nkept,1"),
        (2, "b.txt", '{"id":"007","label":"b","stars":7.5}\n' * 2),
    ]
    data_dir = odd_tables.write_all(tmp_path, {"catalog_files": file_rows})
    with pytest.raises(ValueError, match="Unknown format"):
        run_recovery("xml")
    schema = "id:long|label:string|stars:double"
    assert (
        run_recovery("json")
        == run_recovery("json")
        == [(2, "no_title", "loaded", "label", "stars", schema, 2, 2, 7.5)]
    )
    movies = TableStore(spark, str(tmp_path / "job")).read(ingest.MOVIES_TABLE)
    assert sorted(collect_tuples(movies.select("movie_id", "title"))) == [
        ("007", "b"),
        ("007", "b"),
        ("file-1-0", "kept"),
    ]


def test_reconciliation_matches_by_id_then_falls_back_to_year_and_title(
    spark, tmp_path
):
    catalog = [
        ("1", "Night Train", "7", "1994"),
        ("2", "Twin", "6", "2001"),
        ("3", "twin", "5", "2001"),
    ]
    catalog.append(("4", "Old", "5", ""))
    header = "id,title,rate,year\n"
    records = [
        "1,Other,7,",
        "1,Other,7,",
        "2,Twin,8,2001",
        "9,NIGHTTRAIN,6,1994",
        ",Twin,6,2001",
        ",Old,5,",
    ]
    file_rows = [
        (1, "in/acme/a.csv", header + "\n".join(records)),
        (2, "b.csv", header + "01,Night Train,7,1995\n1,dropped,,1994"),
    ]
    raw_rows = [
        (row_id, *fields, None, year, None, None, None)
        for row_id, (*fields, year) in enumerate(catalog)
    ]
    data_dir = odd_tables.write_all(
        tmp_path, {"catalog_files": file_rows, "movies_raw": raw_rows}
    )
    report = queries.supplier_reconciliation_job(spark, data_dir, str(tmp_path / "job"))
    assert_same_rows(
        report.collect(),
        [("acme", 6, 3, 1, 1, 1, 2, 0.75), (None, 1, 0, 0, 0, 1, 0, None)],
    )
    links = spark.read.parquet(str(tmp_path / "job" / "supplier_links"))
    assert collect_tuples(links.where("outcome = 'by_title'")) == [
        (1, "acme", "by_title", "9", "1", 6.0, 7.0)
    ]


def test_reconciliation_accounts_for_every_stored_record(spark, odd_dir, as_if_large):
    rows = queries.supplier_reconciliation_job(spark, odd_dir).collect()
    stored_count = sum(
        entry.cleaned_count
        for entry in queries.catalog_consolidation(spark, odd_dir).collect()
    )
    assert (
        sum(row.record_count for row in rows)
        == sum(sum(row[2:6]) for row in rows)
        == stored_count
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_linking_preserves_duplicates_and_records_with_nulls(spark, request, is_large):
    def collect_links(records, movies):
        schema = "movie_id string, title string, year int, rating double"
        records = make_df(spark, schema, records).selectExpr(
            "*", "1 AS file_id", "'in/acme' AS path"
        )
        return (
            reconciliation.link_records(records, make_df(spark, schema, movies))
            .drop("file_id", "supplier")
            .collect()
        )

    if is_large:
        request.getfixturevalue("as_if_large")
    movies = [
        ("1", "One", 2001, 7.0),
        ("2", "Twin", 2001, 6.0),
        ("3", "twin", 2001, 5.0),
        ("4", " ", 2001, None),
    ]
    cases = 2 * [
        (("1", "Twin", 2001, 1.0), ("by_id", "1", "1", 1.0, 7.0)),
        (("2", None, None, 2.0), ("by_id", "2", "2", 2.0, 6.0)),
        (("4", "One", 2001, 3.0), ("by_id", "4", "4", 3.0, None)),
        ((None, "ONE", 2001, None), ("by_title", None, "1", None, 7.0)),
        (("9", "Twin", 2001, 5.0), ("ambiguous", "9", None, 5.0, None)),
        (("9", "One", 2002, 6.0), ("unmatched", "9", None, 6.0, None)),
        (("", "", 2001, 7.0), ("unmatched", "", None, 7.0, None)),
        ((None, None, None, None), ("unmatched", None, None, None, None)),
    ]
    records, expected_links = zip(*cases)
    assert_same_rows(collect_links(records, movies), expected_links)
    assert [link.outcome for link in collect_links(records, [])] == ["unmatched"] * len(
        records
    )
    assert collect_links([], movies) == []


@pytest.mark.parametrize(("broadcast_bytes", "shuffles"), [(1 << 20, 1), (-1, 2)])
def test_linking_avoids_extra_shuffle_of_unreferenced_titles(
    spark, broadcast_bytes, shuffles
):
    def measure_shuffle_bytes(title_length):
        title_expr = f"left(sha2(string(id), 512), {title_length}) AS title"
        movies = spark.range(5000).selectExpr(
            "string(id) AS movie_id", title_expr, "2001 AS year", "7D AS rating"
        )
        catalog = get_latest_records(
            movies.selectExpr("*", "1 AS crawled_at", "1 AS row_id"),
            fields=movies.columns,
        )
        records = movies.where("movie_id < 50").selectExpr(
            "1 AS file_id",
            "'in/acme' AS path",
            "nullif(movie_id, '7') AS movie_id",
            "title",
            "year",
            "rating",
        )
        with settings(spark, {BROADCAST_BYTES_SETTING: broadcast_bytes}):
            return shuffled_bytes(
                spark, lambda: reconciliation.link_records(records, catalog).collect()
            )

    assert (
        measure_shuffle_bytes(title_length=120) - measure_shuffle_bytes(title_length=20)
        < (shuffles + 0.5) * 5000 * 100
    )
