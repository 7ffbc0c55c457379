"""Co-occurrence statistics for summary words and labels."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    col,
    count,
    explode,
    lit,
    lower,
    size,
    sqrt,
)

from reelmill.functions.text import find_all
from reelmill.operators.lookup import LookupTable

# A word is a marker for a label if their co-occurrence count reaches both this lift and this z-score.
_MIN_LIFT = 2.0
_MIN_Z_SCORE = 3.0


@dataclass(frozen=True)
class WordLabelCounts:
    """Document counts by label and by word."""

    labels: LookupTable
    """Each ``label`` with its document count (``label_size``) and ``credit``, where a document with n labels counts 1/n."""
    pairs: DataFrame
    """Each ``word`` and ``label`` pair with its ``observed`` co-occurrence count, the label counts and ``word_share``."""


def tokenize_summary(summary: Column) -> Column:
    """Return the distinct lowercase alphanumeric tokens in a summary."""
    return array_distinct(find_all(lower(summary), r"[\p{L}\p{M}\p{N}]+"))


def count_words_and_labels(documents: DataFrame) -> WordLabelCounts:
    """Count labels and word-label co-occurrences in documents with arrays of distinct ``words`` and ``labels``."""
    label_counts = (
        documents.withColumn("label", explode("labels"))
        .groupBy("label")
        .agg(count("*").alias("label_size"), F.sum(1 / size("labels")).alias("credit"))
    )
    label_lookup = LookupTable(label_counts, ["label"])
    # The extra null label yields each word's document frequency. A window partition has only one row per label.
    pair_counts = (
        documents.select(
            "words",
            explode(array_append("labels", lit(None).cast("string"))).alias("label"),
        )
        .select("label", explode("words").alias("word"))
        .groupBy("word", "label")
        .agg(count("*").alias("observed"))
        .withColumn("word_size", F.max("observed").over(Window.partitionBy("word")))
        .where(col("label").isNotNull())
    )
    word_share = col("word_size") / documents.agg(count("*")).scalar()
    return WordLabelCounts(
        label_lookup,
        label_lookup.join_onto(pair_counts)
        .withColumn("word_share", word_share)
        .drop("word_size"),
    )


def expected_count() -> Column:
    """Return the expected co-occurrence count for a row of ``pairs`` if word and label are independent."""
    return col("word_share") * col("label_size")


def is_marker_word() -> Column:
    """Return whether the word and label in a row of ``pairs`` co-occur significantly more often than expected."""
    observed = col("observed")
    return (observed >= _MIN_LIFT * expected_count()) & (
        observed - expected_count() >= _MIN_Z_SCORE * sqrt(expected_count() + 1)
    )
