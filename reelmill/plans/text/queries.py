"""Word frequency queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from reelmill.operators.staging import repartition_across_cores
from reelmill.plans.text import counts
from reelmill.sources.tables import read_table


def word_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the complete vocabulary of the documents, ranked by frequency."""
    return counts.build_vocabulary(
        repartition_across_cores(read_table(spark, data_dir, "documents"))
    )


def top_words_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent words in each text file."""
    return counts.top_words_per_file(
        repartition_across_cores(read_table(spark, data_dir, "text_lines"))
    )


def frequent_words_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up at least 0.1% of the text, with approximate counts."""
    return counts.find_frequent_words(
        repartition_across_cores(read_table(spark, data_dir, "text_lines"))
    )
