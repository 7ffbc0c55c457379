"""Test the positional index against a brute-force sliding-window search."""

import hashlib
import random

import pytest

from reelmill.llm import queries
from reelmill.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    get_or_build_index,
)
from reelmill.llm.positional_index import build_index, find_passages
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_corpus,
    edge_case_documents,
    read_table_rows,
)
from tests.support import assert_same_rows, make_df, physical_plan, collect_tuples


def make_benchmark(spark, items):
    return make_df(spark, "item_id bigint, text string", items)


def random_repetitive_text(rng, max_words):
    """Generate text from a tiny vocabulary so that windows overlap, repeat and nearly match."""
    return " ".join(rng.choices("aabcd", k=rng.randint(0, max_words)))


def test_sample_benchmark_overlap_matches_brute_force(spark, data_dir):
    windows = brute_force.benchmark_windows(
        read_table_rows(data_dir, "benchmark", "item_id", "text"), 10
    )
    expected = []
    for doc_id, text in read_table_rows(data_dir, "documents", "doc_id", "text"):
        num_words, num_matched, item_ids = brute_force.contamination(text, windows)
        expected.append(
            (
                doc_id,
                num_words,
                num_matched,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                num_matched > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(queries.benchmark_overlap(spark, data_dir).collect(), expected)


@pytest.mark.parametrize("segment_bytes", [1, 100, 10_000])
def test_windows_do_not_cross_document_boundaries(spark, segment_bytes):
    rng = random.Random(1)
    documents = [(doc_id, random_repetitive_text(rng, 30)) for doc_id in range(150)]
    items = [
        (item_id, f"a b {random_repetitive_text(rng, 9)}") for item_id in range(14)
    ]
    windows = brute_force.benchmark_windows(items, 5)
    index = build_index(make_corpus(spark, documents), segment_bytes=segment_bytes)
    result = measure_contamination(index, make_benchmark(spark, items), window_words=5)
    assert_same_rows(
        result.collect(),
        [
            (doc_id, *brute_force.contamination(text, windows))
            for doc_id, text in documents
        ],
    )


@pytest.mark.parametrize("max_gap", [1, 3])
def test_proximity_search_returns_minimal_ordered_spans(spark, max_gap):
    rng = random.Random(2)
    documents = [(doc_id, random_repetitive_text(rng, 25)) for doc_id in range(80)]
    items = [(1, "a b c d b"), (2, "d d a"), (3, "c"), (4, "a a a a")]
    expected = {
        (doc_id, str(item_id), end - start == len(window), pos)
        for doc_id, text in documents
        for window, item_ids in brute_force.benchmark_windows(items, 4).items()
        for start, end in brute_force.find_minimal_spans(text.split(), window, max_gap)
        for item_id in item_ids
        for pos in range(start, end)
    }
    index = build_index(make_corpus(spark, documents), segment_bytes=300)
    passages = find_passages(
        index, make_benchmark(spark, items), window_words=4, max_gap=max_gap
    ).collect()
    actual = {
        (p.doc_id, p.item_id, p.is_exact, pos)
        for p in passages
        for pos in range(p.start_word, p.end_word)
    }
    assert actual == expected


def test_searches_all_items_when_benchmark_exceeds_block_size(spark):
    items = [(i, f"item number {i}") for i in range(8)]
    index = get_or_build_index(
        make_corpus(spark, [(i, f"see ITEM, number {i}!") for i in range(8)])
    )
    passages = find_passages(index, make_benchmark(spark, items), block_bytes=200)
    assert physical_plan(passages).count(
        "MapInArrow"
    ) > 1 and "Exchange" not in physical_plan(passages)
    assert sorted(collect_tuples(passages.drop("text_hash"))) == [
        (i, str(i), 1, 4, True) for i in range(8)
    ]


def test_handles_edge_case_documents_and_items(spark):
    documents = edge_case_documents()
    items = [
        *enumerate(EDGE_CASE_TEXTS),
        (10, "one"),
        (10, "one"),
        (None, documents[-1][1]),
        (2, documents[9][1][-200:]),
    ]
    items += [(30, documents[10][1]), (31, "école")]
    windows = brute_force.benchmark_windows(items, 10)
    expected = [
        (doc_id, *brute_force.contamination(text, windows))
        for doc_id, text in documents
    ]
    assert_same_rows(
        measure_contamination(
            get_or_build_index(make_corpus(spark, documents)),
            make_benchmark(spark, items),
        ).collect(),
        expected,
    )


def test_drops_only_contaminated_rows(spark, as_if_large):
    clean_rows = [
        (1, "the quiet fox"),
        (2, None),
        (3, ""),
        (3, ""),
        (None, "brown quick"),
    ]
    documents = make_corpus(
        spark, [*clean_rows, (1, "The quick, brown fox"), (None, "quick brown")]
    )
    result = drop_contaminated(documents, make_benchmark(spark, [(1, "quick brown")]))
    assert result.dtypes == documents.dtypes
    assert_same_rows(result.select("doc_id", "text").collect(), clean_rows)


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        measure_contamination(
            get_or_build_index(make_corpus(spark, [])),
            make_benchmark(spark, [(1, "a")]),
        ).collect()
        == []
    )
    assert collect_tuples(
        measure_contamination(
            get_or_build_index(make_corpus(spark, [(1, "a b")])),
            make_benchmark(spark, []),
        )
    ) == [(1, 2, 0, [])]
