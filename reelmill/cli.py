"""Command-line interface: ``python -m reelmill COMMAND``."""

import argparse
import inspect
import logging
import os
import sys
from collections import defaultdict
from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from reelmill.plans.catalog import jobs
from reelmill.plans.catalog.cleaning import standardize_and_clean
from reelmill.plans.catalog.mapping import DATASET_TYPES, ColumnMapping, resolve_mapping
from reelmill.plans.catalog.summary_history import apply_delivery, read_history
from reelmill.plans.catalog.views import create_views
from reelmill.plans.deliveries.ingest import (
    LEDGER_TABLE,
    consolidate,
    read_current_movies,
    retry_rejected_files,
    find_superseded_files,
)
from reelmill.plans.text.counts import run_word_count
from reelmill.registry import JOBS, QUERIES, STREAM_QUERIES
from reelmill.reporting import log_rows
from reelmill.session import create_session
from reelmill.sources.datasets import (
    HEADER_MISMATCH_MESSAGE,
    FORMATS,
    read_dataset,
    write_dataset,
)
from reelmill.sources.delivered import read_landing_folder, with_format_override
from reelmill.sources.store import TableStore

log = logging.getLogger(__name__)

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. On invalid input, exit with an error message and a non-zero status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(stream=sys.stdout, format="%(message)s\n")
    logging.getLogger(__package__).setLevel(logging.INFO)
    if options.command == "list":
        for name, query in QUERIES.items():
            kind = (
                "streaming job"
                if name in STREAM_QUERIES
                else "job" if name in JOBS else "query"
            )
            print(f"{name:28}{kind:15}{inspect.getdoc(query)}")
        return
    try:
        options.run(
            create_session(f"reelmill {options.command}", dict(options.conf)), options
        )
    except (ValueError, AnalysisException) as exc:
        sys.exit(f"reelmill {options.command}: {exc}")
    except Py4JJavaError as exc:
        if "CSV header" not in str(exc):
            raise
        sys.exit(f"reelmill {options.command}: {HEADER_MISMATCH_MESSAGE}")


def _analyze(spark: SparkSession, options: argparse.Namespace) -> None:
    """Profile and clean a raw catalog, store it, and write the four reports."""
    jobs.run_analysis(
        spark,
        options.input,
        options.output,
        _build_column_mapping(options),
        options.format,
    )


def _clean(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a raw catalog and store it."""
    jobs.run_cleaning(
        spark,
        options.input,
        options.output,
        _build_column_mapping(options),
        options.format,
    )


def _benchmark(spark: SparkSession, options: argparse.Namespace) -> None:
    """Time the genre aggregation on a raw catalog."""
    jobs.run_benchmark(
        spark,
        options.input,
        _build_column_mapping(options),
        options.metrics,
        options.executors,
        options.format,
    )


def _wordcount(spark: SparkSession, options: argparse.Namespace) -> None:
    """Report the most frequent words in plain text files."""
    run_word_count(spark, options.input, options.top)


def _consolidate(spark: SparkSession, options: argparse.Namespace) -> None:
    """Ingest new and changed files from a landing folder into one cleaned table."""
    store = TableStore(spark, options.store)
    ledger_df = consolidate(
        store, _read_landing_files(spark, options), _build_column_mapping(options)
    )
    file_reports = {
        "Skipped, since their names begin with _ or .": store.read(LEDGER_TABLE).where(
            "status = 'skipped'"
        ),
        "Changed, so that their earlier rows no longer count": find_superseded_files(
            store
        ),
    }
    for title, files_df in file_reports.items():
        if not files_df.isEmpty():
            log_rows(log, title, files_df.select("path").distinct().orderBy("path"))
    log_rows(
        log,
        "Files in the ledger",
        ledger_df.groupBy("status").count().orderBy("status"),
    )
    if options.output:
        write_dataset(read_current_movies(store), options.output)


def _recover(spark: SparkSession, options: argparse.Namespace) -> None:
    """Retry rejected files in a landing folder with extra column mappings or an explicit format."""
    _output_result(
        retry_rejected_files(
            TableStore(spark, options.store),
            _read_landing_files(spark, options),
            _build_column_mapping(options),
        ),
        options,
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    """Merge a delivery of raw rows, identified by its path, into the genre summary history."""
    store = TableStore(spark, options.store)
    if not apply_delivery(
        store, options.input, read_dataset(spark, options.input, options.format)
    ):
        log.info("%s was applied before", options.input)
    _output_result(read_history(store), options)


def _sql(spark: SparkSession, options: argparse.Namespace) -> None:
    """Clean a raw catalog and run a Spark SQL statement against its movies and movie_genres views."""
    create_views(
        standardize_and_clean(
            read_dataset(spark, options.input, options.format),
            _build_column_mapping(options),
        )
    )
    _output_result(spark.sql(options.statement), options)


def _query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named query on the tables in a data directory."""
    _output_result(QUERIES[options.name](spark, options.data), options)


def _job(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a named job on a data directory. Streaming jobs resume from stored state and process new data."""
    _output_result(JOBS[options.name](spark, options.data, options.store), options)


def _output_result(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        write_dataset(df, options.output)
    else:
        log_rows(log, "Result", df, limit=20)


def _read_landing_files(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return with_format_override(
        read_landing_folder(spark, options.input), options.format
    )


def _build_column_mapping(options: argparse.Namespace) -> ColumnMapping:
    return resolve_mapping(options.dataset_type).extended(options.mapping)


def _parse_column_mapping(text: str) -> dict[str, list[str]]:
    aliases = defaultdict(list)
    for field, alias in map(_parse_setting, text.split(",")):
        aliases[field].append(alias)
    return aliases


_OPTIONS = {
    "input": {"help": "file or folder to read"},
    "data": {"help": "folder of tables called NAME.parquet"},
    "store": {"help": "shared folder in which the job keeps its tables between runs"},
    "output": {
        "help": "where to write; without it results are only shown",
        "default": "",
    },
    "dataset_type": {
        "help": "kind of catalog",
        "default": "movies",
        "type": str.lower,
        "choices": DATASET_TYPES,
    },
    "mapping": {
        "help": "further column names, as in title=label,rating=stars",
        "default": {},
        "type": _parse_column_mapping,
    },
    "format": {
        "help": "format of the input, if its path does not tell",
        "default": None,
        "choices": FORMATS,
    },
    "metrics": {"help": "JSON file for the measurement", "default": ""},
    "executors": {
        "help": "number of executors to note in the measurement",
        "default": "1",
        "type": int,
    },
    "top": {"help": "number of words", "default": "10", "type": int},
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reelmill", description="Movie-catalog, text and service-log analytics."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_parse_setting,
        metavar="KEY=VALUE",
        help="Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Command, *option_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in option_names:
            _add_option(subparser, option)
        return subparser

    catalog_options = ("input", "format", "dataset_type", "mapping")
    add_command("analyze", _analyze, *catalog_options, "output")
    add_command("clean", _clean, *catalog_options, "output")
    add_command("benchmark", _benchmark, *catalog_options, "metrics", "executors")
    add_command("wordcount", _wordcount, "input", "top")
    add_command("consolidate", _consolidate, *catalog_options, "store", "output")
    add_command("recover", _recover, *catalog_options, "store", "output")
    add_command("refresh", _refresh, "input", "format", "store", "output")
    add_command("sql", _sql, *catalog_options, "output").add_argument(
        "statement", metavar="STATEMENT"
    )
    add_command("query", _query, "data", "output").add_argument(
        "name", choices=QUERIES, metavar="NAME"
    )
    add_command("job", _job, "data", "store", "output").add_argument(
        "name", choices=JOBS, metavar="NAME"
    )
    subparsers.add_parser("list", help="List the named queries and jobs.")
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, got {text!r}")
    return key, value


def _add_option(parser: argparse.ArgumentParser, name: str) -> None:
    """Add an option that can also be set by environment variable, which is convenient for container schedulers."""
    env_var = f"REELMILL_{name.upper()}"
    kwargs = {**_OPTIONS[name], "help": f"{_OPTIONS[name]['help']} (or ${env_var})"}
    if env_var in os.environ:
        kwargs["default"] = os.environ[env_var]
    parser.add_argument(
        "--" + name.replace("_", "-"), required="default" not in kwargs, **kwargs
    )
