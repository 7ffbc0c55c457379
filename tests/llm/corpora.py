"""Small test corpora. All texts are synthetic."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql.functions import create_map, lit

from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "12345 !?",
    "One",
    "two WORDS. That's 'em,'ll",
    "ÉCOLE İstanbul ß 天空 😀 é\x00end",
    "a b　c\x0bd\x1ce f IT'S a.'s x=\u0338 ΑΣ.a <|endoftext|> <|EndOfText|>",
    "x" * 20_000,
]
# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row document text_hash spans found count rank start length ids fingerprint first component _task score vector "
    "shard part speaker conversation"
).split()


def random_text(rng, num_words):
    """Generate a text of ``num_words`` words, each with two to eight random letters."""
    return " ".join(
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 8)))
        for _ in range(num_words)
    )


def edge_case_documents():
    """Return edge-case texts and a long text with unique ids, then a duplicate row, a duplicate id and null ids."""
    rng = random.Random(1)
    duplicate_row = (100, random_text(rng, 60))
    return [
        *enumerate([*EDGE_CASE_TEXTS, random_text(rng, 40_000)]),
        duplicate_row,
        duplicate_row,
        (100, random_text(rng, 60)),
        (None, random_text(rng, 60)),
        (None, random_text(rng, 60)),
    ]


def make_corpus(spark, rows, partitions=3):
    """Build a corpus DataFrame from (id, text) pairs, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.withColumns(
        {
            **dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("other")),
            "a.b": create_map(lit(1), lit(2)),
        }
    )


def read_table_rows(data_dir, name, *columns):
    """Read the given columns of a Parquet table as tuples, without Spark."""
    table = pq.read_table(Path(data_dir, f"{name}.parquet"))
    return list(zip(*(table[column].to_pylist() for column in columns)))
