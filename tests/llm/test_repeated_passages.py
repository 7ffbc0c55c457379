"""Tests for chunking against the Gear hash recurrence, and for deduplication against injected passages and an in-memory reference."""

import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.batches import sizes_to_offsets
from reelmill.llm.gear_chunks import find_chunk_boundaries, gear_hashes
from reelmill.llm.repeated_passages import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, settings


def split_into_chunks(*texts):
    encoded = [text.encode() for text in texts]
    data = b"".join(encoded)
    boundaries = find_chunk_boundaries(
        np.frombuffer(data, np.uint8), sizes_to_offsets([*map(len, encoded)]), 48, 16
    )
    return [data[start:end].decode() for start, end in zip(boundaries, boundaries[1:])]


def reference_deduplicate(documents):
    """Yield each document's ID, deduplicated text and repeated character count, tracking all chunks in memory."""
    chunk_counts = Counter(
        chunk for _, text in documents for chunk in split_into_chunks(text)
    )
    seen = set()
    for doc_id, text in sorted(documents):
        labelled_chunks = []
        for chunk in split_into_chunks(text):
            labelled_chunks.append((chunk in seen, chunk))
            seen.add(chunk)
        runs = [
            (is_duplicate, "".join(chunk for _, chunk in run))
            for is_duplicate, run in groupby(labelled_chunks, lambda pair: pair[0])
        ]
        repeated_runs = [
            "".join(run)
            for is_repeated, run in groupby(
                split_into_chunks(text), lambda c: chunk_counts[c] > 1
            )
            if is_repeated
        ]
        deduplicated_text = "".join(
            run for is_duplicate, run in runs if not is_duplicate or len(run) < 100
        )
        yield doc_id, deduplicated_text, sum(
            len(run) for run in repeated_runs if len(run) >= 100
        )


def test_hashes_match_gear_recurrence():
    data = np.random.default_rng(1).integers(256, size=200, dtype=np.uint8)
    rolling_hash = 0
    for byte, actual in zip(data, gear_hashes(data)):
        rolling_hash = (
            (rolling_hash << 1) + int(gear_hashes(np.array([byte]))[0])
        ) % 2**16
        assert actual == rolling_hash


def test_insertion_changes_only_nearby_chunks():
    text = random_text(random.Random(1), 2000)
    for offset in (0, 1234, 7777):
        changed_chunks = Counter(split_into_chunks(text)) - Counter(
            split_into_chunks(f"{text[:offset]}new words{text[offset:]}")
        )
        assert 1 <= changed_chunks.total() <= 5


def test_chunks_respect_utf8_boundaries_and_are_independent_of_batching():
    rng = random.Random(1)
    texts = [*EDGE_CASE_TEXTS[1:], "".join(rng.choices("天地玄黄😀é", k=900))]
    texts += [random_text(rng, rng.randrange(40)) for _ in range(300)]
    assert split_into_chunks(*texts) == [
        chunk for text in texts for chunk in split_into_chunks(text)
    ]
    assert max(len(chunk.encode()) for chunk in split_into_chunks(*texts)) < 160


@pytest.mark.parametrize(
    "batch_rows", ["1", "10000"], ids=["across slabs", "within slabs"]
)
def test_keeps_repeated_passage_only_in_first_document(spark, batch_rows):
    rng = random.Random(1)
    passages = [random_text(rng, 51).replace("e", "é") for _ in range(10)]
    documents = [
        (
            doc_id,
            f"{random_text(rng, doc_id % 7)} {passages[doc_id % 10]} {random_text(rng, 30)}",
        )
        for doc_id in range(60)
    ]
    documents += [(doc_id, random_text(rng, 200)) for doc_id in range(60, 90)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}):
        rows = remove_repeated_passages(make_corpus(spark, documents[::-1])).collect()
    assert {row.doc_id for row in rows if row.repeated} == set(range(60))
    assert {row.doc_id for row in rows if row.removed} == set(range(10, 60))
    assert_same_rows(
        [row[:2] for row in rows], [row[:2] for row in reference_deduplicate(documents)]
    )


def test_deduplicated_passages_match_reference(spark, small_data_dir):
    result_df = queries.deduplicated_passages(spark, small_data_dir).select(
        "doc_id", "text", "n_repeated_chars"
    )
    assert_same_rows(
        result_df.collect(),
        reference_deduplicate(
            read_table_rows(small_data_dir, "documents", "doc_id", "text")
        ),
    )


def test_preserves_edge_case_texts_without_internal_repeats(spark, as_if_large):
    documents = edge_case_documents()
    repetitive_doc_id = EDGE_CASE_TEXTS.index("x" * 20_000)
    rows = remove_repeated_passages(make_corpus(spark, documents)).collect()
    assert [(row.doc_id, 0 < len(row.text) < 200) for row in rows if row.removed] == [
        (repetitive_doc_id, True)
    ]
    assert_same_rows(
        [row[:2] for row in rows if not row.removed],
        [row for row in documents if row[0] != repetitive_doc_id],
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
