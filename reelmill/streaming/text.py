"""Streaming word counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmill.operators.staging import repartition_across_cores
from reelmill.plans.text.counts import count_words
from reelmill.sources.store import Table, TableStore
from reelmill.streaming.job import StreamJob


class WordCounts(StreamJob):
    """Maintain running word counts over a stream of lines. Each micro-batch writes only the words it contains."""

    COUNTS = Table(
        "word_counts",
        "word string, word_count bigint",
        lambda counts_df: counts_df.groupBy("word").agg(
            F.sum("word_count").alias("word_count")
        ),
    )

    def apply(self, batch_df: DataFrame, store: TableStore) -> None:
        store.add(self.COUNTS, count_words(repartition_across_cores(batch_df)))

    def result(self) -> DataFrame:
        return self.store().read(self.COUNTS)
