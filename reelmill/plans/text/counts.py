"""Word counts. Case and punctuation are preserved, and ties are broken by word in ascending code point order."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    explode,
    posexplode,
)

from reelmill.functions.text import words
from reelmill.operators.ranking import (
    SortOrder,
    get_top_n_per_group,
    get_top_n,
    with_global_row_number,
)
from reelmill.operators.sketches import find_frequent_items
from reelmill.operators.staging import checkpointed
from reelmill.reporting import log_rows
from reelmill.sources.datasets import read_lines

log = logging.getLogger(__name__)


def count_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Count occurrences of each word in the ``line`` column, grouped by ``group_cols``."""
    return (
        _explode_words(lines, *group_cols)
        .groupBy(*group_cols, "word")
        .agg(F.count("*").alias("word_count"))
    )


def get_top_words(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent words across all lines."""
    top_words = get_top_n(count_words(lines), _frequency_order(), count, "word_rank")
    return top_words.select("word_rank", "word", "word_count")


def run_word_count(spark: SparkSession, input_path: str, count: int = 10) -> DataFrame:
    """Read plain text files, then log and return their most frequent words."""
    top_words = checkpointed(get_top_words(read_lines(spark, input_path), count))
    log_rows(log, f"Most frequent words in {input_path}", top_words, count)
    return top_words


def top_words_per_file(lines: DataFrame, count: int = 10) -> DataFrame:
    """Return the most frequent words per ``file_name``, with their share of the file's total word count."""
    counts = count_words(lines, "file_name")
    totals = counts.groupBy("file_name").agg(F.sum("word_count").alias("file_words"))
    return (
        get_top_n_per_group(counts, "file_name", _frequency_order(), count, "word_rank")
        .join(totals, "file_name")
        .selectExpr(
            "file_name",
            "word_rank",
            "word",
            "word_count",
            "word_count / file_words AS file_share",
        )
    )


def find_frequent_words(lines: DataFrame, inverse_support: int = 1000) -> DataFrame:
    """Find words that make up at least 1 / ``inverse_support`` of the text, without counting the full vocabulary."""
    return find_frequent_items(
        _explode_words(lines), "word", inverse_support
    ).withColumnRenamed("total_count", "total_words")


def build_vocabulary(documents: DataFrame) -> DataFrame:
    """Return each word in the ``text`` column with its total count, document frequency and consecutive rank."""
    # Emit both the distinct words and all words of each document, so a single aggregation yields both counts.
    word_lists = documents.select(words(col("text")).alias("words")).select(
        posexplode(array(array_distinct("words"), "words")).alias("list_no", "listed")
    )
    is_distinct = col("list_no") == 0
    counts = (
        word_lists.select("list_no", explode("listed").alias("word"))
        .groupBy("word")
        .agg(
            count_if(~is_distinct).alias("word_count"),
            count_if(is_distinct).alias("document_count"),
        )
    )
    return with_global_row_number(counts, _frequency_order(), "word_rank")


def _explode_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    return lines.select(*group_cols, explode(words(col("line"))).alias("word"))


def _frequency_order() -> SortOrder:
    return [desc("word_count"), "word"]
