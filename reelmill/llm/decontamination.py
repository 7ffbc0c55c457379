"""Detect and remove training documents that contain benchmark passages.

A benchmark is a DataFrame with ``item_id`` and ``text``. See ``positional_index`` for the definitions of words,
windows and proximity.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    collect_set,
    expr,
    greatest,
    lit,
    sort_array,
    struct,
)

from reelmill.llm.corpus import document_join_key, anti_join_documents
from reelmill.llm.positional_index import (
    PARQUET_OPTIONS,
    build_index,
    find_passages,
    indexed_documents,
)
from reelmill.operators.staging import written


def get_or_build_index(documents: DataFrame) -> DataFrame:
    """Return the corpus index, which is built once and materialized in the shared staging directory."""
    return written(build_index(documents), PARQUET_OPTIONS)


def measure_contamination(
    index: DataFrame, benchmark: DataFrame, *, window_words: int = 10, max_gap: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``n_hit`` and ``item_ids`` for every indexed row.

    ``n_hit`` counts the words covered by any matching window, without double-counting overlaps. ``item_ids`` holds
    the distinct IDs of the matching items as sorted strings; an item with a null ID counts towards ``n_hit`` but is
    not listed. Unmatched rows, including null and empty texts, get 0 and an empty list. Duplicate rows are preserved.
    """
    passages = find_passages(
        index, benchmark, window_words=window_words, max_gap=max_gap
    )
    hits = passages.groupBy(document_join_key().alias("document")).agg(
        _count_covered_words(collect_set(struct("start_word", "end_word"))).alias(
            "n_hit"
        ),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    return (
        indexed_documents(index)
        .withColumn("document", document_join_key())
        .join(hits, "document", "left")
        .select(
            "doc_id",
            "n_words",
            coalesce("n_hit", lit(0)).alias("n_hit"),
            coalesce("item_ids", array()).alias("item_ids"),
        )
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    *,
    window_words: int = 10,
    max_gap: int = 0
) -> DataFrame:
    """Return the rows, unchanged, whose text contains no benchmark window. Null and empty texts are kept."""
    passages = find_passages(
        get_or_build_index(documents),
        benchmark,
        window_words=window_words,
        max_gap=max_gap,
    )
    return anti_join_documents(documents, passages)


def _count_covered_words(spans: Column) -> Column:
    def merge_span(acc: Column, span: Column) -> Column:
        end = greatest(acc["end"], span["end_word"])
        new_words = end - greatest(acc["end"], span["start_word"])
        return struct((acc["words"] + new_words).alias("words"), end.alias("end"))

    return aggregate(
        sort_array(spans), expr("named_struct('words', 0L, 'end', 0L)"), merge_span
    )["words"]
