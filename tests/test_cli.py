"""Tests for the CLI, run in-process against the shared test SparkSession."""

import json
from pathlib import Path

import pytest

from reelmill import cli
from reelmill.definitions import definition
from reelmill.registry import QUERIES
from reelmill.sources.tables import table_path
from tests.support import assert_matches_sql


@pytest.fixture
def run(spark, monkeypatch, caplog):
    monkeypatch.setattr(cli, "create_session", lambda *_: spark)

    def run_command(*args):
        caplog.clear()
        with caplog.at_level("INFO", "reelmill"):
            cli.main(list(map(str, args)))
        return " ".join(caplog.text.split())

    return run_command


def test_list_describes_every_query(run, capsys):
    run("list")
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"`{name}`" not in readme] == []


def test_conf_options_are_passed_to_spark_session(spark, odd_dir, monkeypatch):
    captured_conf = {}

    def fake_create_session(_, settings):
        captured_conf.update(settings)
        return spark

    monkeypatch.setattr(cli, "create_session", fake_create_session)
    cli.main(
        ["--conf", "a=1", "--conf", "b=-Dx=y", "query", "top_movies", "--data", odd_dir]
    )
    assert captured_conf == {"a": "1", "b": "-Dx=y"}


def test_query_infers_output_format_from_path(run, spark, odd_dir, tmp_path):
    run("query", "top_movies", "--data", odd_dir, "--output", tmp_path / "top.parquet")
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "top.parquet")),
        odd_dir,
        definition("top_movies"),
    )


def test_query_does_not_overwrite_existing_output_path(run, odd_dir, tmp_path):
    (tmp_path / "precious.txt").write_text("kept")
    with pytest.raises(SystemExit, match="already exists"):
        run("query", "top_movies", "--data", odd_dir, "--output", tmp_path)
    assert [path.name for path in tmp_path.iterdir()] == ["precious.txt"]


def test_sql_exposes_cleaned_movie_and_genre_views(run, tmp_path):
    (tmp_path / "movies.csv").write_text(
        "title,rating,genres\na,7,x/y/z\nb,8,\ndropped,,x\n"
    )
    statement = "SELECT (SELECT count(*) FROM movies) AS movies, count(DISTINCT genre) AS genres FROM movie_genres"
    assert run("sql", statement, "--input", tmp_path / "movies.csv").endswith(
        "movies genres 2 4"
    )


def test_options_are_read_from_environment_variables(
    run, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setenv("REELMILL_INPUT", table_path(odd_dir, "part"))
    monkeypatch.setenv("REELMILL_EXECUTORS", "3")
    run("benchmark", "--dataset-type", "PARTS", "--metrics", tmp_path / "metrics.json")
    assert json.loads((tmp_path / "metrics.json").read_text())["executors"] == 3


@pytest.mark.parametrize("command", ["analyze", "clean"])
def test_invalid_input_exits_with_error_message(run, odd_dir, command):
    with pytest.raises(SystemExit, match="No title column"):
        run(command, "--input", table_path(odd_dir, "load_runs"))


def test_wordcount_reads_all_files_in_directory(run, tmp_path):
    (tmp_path / "one.txt").write_text("b a\u3000b\n\nA", encoding="utf-8")
    (tmp_path / "two.txt").write_text("a\x1cb", encoding="utf-8")
    assert run("wordcount", "--input", tmp_path, "--top", 2).endswith(
        "word_rank word word_count 1 b 3 2 a 2"
    )


def test_consolidate_picks_up_new_files(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("title,rate\na,1")
    assert run(
        "consolidate", "--input", landing_dir, "--store", tmp_path / "store"
    ).endswith("loaded 1")
    (landing_dir / "b.csv").write_text("title,stars\na,1")
    assert run(
        "consolidate", "--input", landing_dir, "--store", tmp_path / "store"
    ).endswith("loaded 1 no_rating 1")


def test_consolidate_logs_skipped_files_and_recover_loads_rejected_files(run, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for name in ("a.csv", "_b.csv"):
        (landing_dir / name).write_text("label,stars\na,1")
    path_args = ["--input", landing_dir, "--store", tmp_path / "store"]
    assert "_b.csv" in run("consolidate", *path_args)
    assert "no_title loaded label stars" in run(
        "recover", *path_args, "--mapping", "title=label,rating=stars"
    )
    assert run("consolidate", *path_args).endswith("loaded 1 skipped 1")


def test_supports_custom_column_mapping_and_explicit_format(run, tmp_path):
    (tmp_path / "movies.txt").write_text('{"label":"a","stars":7.5}')
    mapping_args = ["--mapping", "title=label,rating=stars"]
    run(
        "clean",
        "--input",
        tmp_path / "movies.txt",
        "--format",
        "json",
        *mapping_args,
        "--output",
        tmp_path,
    )
    input_args = ["--input", tmp_path / "cleaned_parquet", "--format", "parquet"]
    assert run("sql", "SELECT title, rating FROM movies", *input_args).endswith("a 7.5")
    with pytest.raises(SystemExit, match="Unknown field 'colour'"):
        run("clean", *input_args, "--mapping", "colour=red")


def test_analyze_logs_inferred_types_and_untruncated_reports(run, tmp_path):
    records = "".join(f"a,7.5,{year}\n" for year in range(1900, 2050))
    (tmp_path / "movies.csv").write_text(f"title,rating,year\n{records}")
    log_output = run("analyze", "--input", tmp_path / "movies.csv")
    assert (
        "title rating year string double long" in log_output
        and "2049 1 7.5 7.5" in log_output
    )


def test_query_logs_truncation_notice(run, odd_dir):
    assert "the first 20 rows; the others are left out" in run(
        "query", "catalog_standardize", "--data", odd_dir
    )


def test_clean_rejects_mixed_schemas_and_suggests_consolidate(run, tmp_path):
    (tmp_path / "a.csv").write_text("title,rating,votes\na,8,2000\n")
    (tmp_path / "b.csv").write_text("title,votes,rating\nb,2000,8\n")
    with pytest.raises(SystemExit, match="consolidate"):
        run("clean", "--input", tmp_path)


def test_refresh_deduplicates_deliveries_by_path(run, tmp_path):
    (tmp_path / "day.csv").write_text(
        "title,rating,genres,crawled_at\na,7,Drama,2025-03-01T10:00:00\n"
    )
    args = ["refresh", "--input", tmp_path / "day.csv", "--store", tmp_path / "store"]
    assert run(*args).endswith("Drama 2025-03-01 1 1 7.0 None")
    assert "was applied before" in run(*args)


def test_stream_resumes_from_its_store(run, odd_dir, tmp_path):
    args = ["job", "visit_counter_job", "--data", odd_dir, "--store", tmp_path]
    assert run(*args) == run(*args)
    assert len(list((tmp_path / "tables" / "_commits").glob("*.json"))) == 1
