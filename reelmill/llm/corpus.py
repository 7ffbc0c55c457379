"""Shared helpers for document operators: building document keys and joining findings back to the corpus.

A corpus is a DataFrame with an integer ``doc_id`` and a ``text``. IDs should be unique, but null and duplicate
IDs are tolerated because documents are keyed by both ID and text hash. Other columns are never read,
regardless of their names.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    length,
    make_valid_utf8,
    size,
    struct,
    when,
    xxhash64,
)

from reelmill.llm.batches import limit_arrow_batch_size
from reelmill.operators.lookup import LookupTable

DOCUMENT_KEY_COLUMNS = ["doc_id", "text_hash"]
DOCUMENT_KEY_SCHEMA = "doc_id bigint, text_hash bigint"


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text_hash`` and ``text`` for Python workers, and limit the Arrow batch size."""
    limit_arrow_batch_size(documents.sparkSession)
    return documents.select(*_document_key_columns(), "text")


def document_join_key() -> Column:
    """Combine ``doc_id`` and ``text_hash`` into a null-safe join key."""
    return struct(*DOCUMENT_KEY_COLUMNS)


def semi_join_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the corpus rows, unchanged, that match a finding on ``doc_id`` and ``text_hash``."""
    return _join_findings(
        documents, findings.select(*DOCUMENT_KEY_COLUMNS).distinct(), "semi"
    ).select("row.*")


def anti_join_documents(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Return the corpus rows, unchanged, that match no finding on ``doc_id`` and ``text_hash``."""
    return _join_findings(
        documents, findings.select(*DOCUMENT_KEY_COLUMNS).distinct(), "anti"
    ).select("row.*")


def with_spans_replaced(
    documents: DataFrame,
    findings: DataFrame,
    replacement: str,
    length_column: str | None = None,
) -> DataFrame:
    """Return the corpus with the ``spans`` from each document's findings replaced in ``text``.

    If the corpus has ``length_column``, it is updated to the new length in code points for modified rows.
    """
    edits = (
        findings.where(size("spans") > 0)
        .select(*DOCUMENT_KEY_COLUMNS, "spans")
        .distinct()
    )
    text = replace_spans(col("row.text"), col("spans"), replacement)
    row = col("row").withField("text", text)
    if length_column in documents.columns:
        new_length = when(col("spans").isNotNull(), length(text)).cast(
            documents.schema[length_column].dataType
        )
        row = row.withField(
            length_column, coalesce(new_length, col("row")[length_column])
        )
    return (
        _join_findings(documents, edits, "left")
        .select(row.alias("row"))
        .select("row.*")
    )


def replace_spans(text: Column, spans: Column, replacement: str) -> Column:
    """Replace each span in the text, given as ``start`` and exclusive ``end`` offsets in code points.

    Overlapping spans are merged. Only texts that have spans are sent to the Python UDF.
    """

    @arrow_udf("string")
    def replace(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), span_lists.to_pylist())
        return pa.array(
            [
                doc and _replace_spans_in_text(doc, doc_spans, replacement)
                for doc, doc_spans in rows
            ],
            pa.string(),
        )

    return coalesce(replace(when(size(spans) > 0, make_valid_utf8(text)), spans), text)


def _replace_spans_in_text(text: str, spans: list[dict], replacement: str) -> str:
    parts, cursor = [], 0
    for start, end in sorted((span["start"], span["end"]) for span in spans):
        if start >= cursor:
            parts += [text[cursor:start], replacement]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _join_findings(documents: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join findings to documents, nesting each document in a ``row`` struct to avoid column name collisions."""
    keyed_documents = documents.select(
        struct("*").alias("row"), struct(*_document_key_columns()).alias("document")
    )
    lookup = LookupTable(
        findings.withColumn("document", document_join_key()).drop(
            *DOCUMENT_KEY_COLUMNS
        ),
        ["document"],
    )
    # Document keys are not skewed, so there is no need to scan the corpus for hot keys.
    return lookup.join_onto(keyed_documents, how, keys_from=lookup.table)


def _document_key_columns() -> list[Column]:
    return [
        col("doc_id").cast("bigint").alias("doc_id"),
        xxhash64("text").alias("text_hash"),
    ]
