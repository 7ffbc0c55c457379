"""Tests for the subset-sum solver against brute force, and for sequence packing by round-tripping token IDs."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate, product
from math import ceil

import numpy as np
import pytest
import tokenizers

from reelmill.llm import queries
from reelmill.llm.bin_slack import solve_subset_sum, pack_bins
from reelmill.llm.packing import assemble_sequences, pack_documents
from reelmill.llm.tokens import Tokenizer, tokenize_documents
from tests.llm.corpora import (
    make_corpus,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import assert_same_rows, largest_task_share, settings


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file("word_bpe_49k.json", end_id=2, by_words=True)


def reference_token_ids(tokenizer, texts):
    reference_tokenizer = tokenizers.Tokenizer.from_str(tokenizer.definition)
    return [
        [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            tokenizer.end_id,
        ]
        for text in texts
    ]


def sequence_lengths(segments):
    """Assert that sequence IDs and segment offsets are contiguous, then return the length of each sequence."""
    sequences = defaultdict(list)
    for segment in segments:
        sequences[segment.sequence_id].append((segment.offset, segment.length))
    assert sorted(sequences) == list(range(len(sequences)))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert list(offsets) == [0, *accumulate(lengths)][:-1] and min(lengths) > 0
    return [
        sum(length for _, length in sequences[sequence_id])
        for sequence_id in sorted(sequences)
    ]


def test_subset_sum_matches_brute_force_optimum():
    rng = random.Random(1)
    for _ in range(300):
        length_counts, capacity = {
            rng.randint(1, 40): rng.randint(0, 6) for _ in range(4)
        }, rng.randint(0, 120)
        sums = [
            np.dot(counts, [*length_counts])
            for counts in product(
                *(range(count + 1) for count in length_counts.values())
            )
        ]
        selected = solve_subset_sum(length_counts.items(), capacity)
        assert selected <= Counter(length_counts) and sum(selected.elements()) == max(
            total for total in sums if total <= capacity
        )


def test_fills_bins_where_greedy_packing_fails():
    assert pack_bins({3: 2, 2: 4}, 7, 7) == ([({3: 1, 2: 2}, 2)], {})


def test_packing_plan_stays_small_for_billions_of_segments():
    rng = random.Random(1)
    length_counts = {length: rng.randrange(10**9) for length in range(1, 513)}
    patterns, accounted_counts = pack_bins(length_counts, 512, 2)
    accounted_counts = Counter(accounted_counts)
    for pattern, num_bins in patterns:
        assert 510 <= sum(Counter(pattern).elements()) <= 512
        accounted_counts.update(
            {length: count * num_bins for length, count in pattern.items()}
        )
    assert accounted_counts == length_counts and len(patterns) < 4 * 512


def test_packs_all_tokens_into_near_minimal_sequence_count(spark, data_dir, tokenizer):
    doc_ids, texts = zip(*read_table_rows(data_dir, "documents", "doc_id", "text"))
    tokens_by_doc = dict(zip(doc_ids, reference_token_ids(tokenizer, texts)))
    packed_counts = Counter()
    segments = sorted(queries.packed_sequences(spark, data_dir).collect())
    for segment in segments:
        expected_ids = np.array(
            tokens_by_doc[segment.doc_id][
                segment.start : segment.start + segment.length
            ],
            "<u4",
        )
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(tokens_by_doc[segment.doc_id]),
        )
        assert segment.ids_crc32 == zlib.crc32(expected_ids.tobytes())
        packed_counts[segment.doc_id] += segment.length
    lengths = sequence_lengths(segments)
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
    assert (
        max(lengths) <= 4096 and len(lengths) <= ceil(packed_counts.total() / 4096) + 1
    )


def test_per_word_encoding_matches_full_text_encoding(spark, tokenizer):
    rng = random.Random(1)
    fragments = [
        *"aAbZéÉİΣßK天😀07'.,=<>|_- \t\n\r\x0b\x00\x85\xa0\u0301\u0338\u200b",
        "'s",
        "'LL",
    ]
    fragments += ["<|endoftext|>", "<|ENDOFTEXT|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "300"}):
        rows = tokenize_documents(
            make_corpus(spark, list(enumerate(texts))), tokenizer, 4096
        ).collect()
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sorted(rows)
    ] == reference_token_ids(tokenizer, texts)


@pytest.mark.parametrize(
    ("name", "by_words"), [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def test_edge_case_tokens_round_trip_through_packing(spark, name, by_words):
    tokenizer = Tokenizer.from_file(name, end_id=2, by_words=by_words)
    doc_ids, texts = zip(*edge_case_documents())
    packed_df = pack_documents(
        make_corpus(spark, edge_case_documents()), tokenizer, capacity=256, max_slack=0
    )
    sequence_rows = assemble_sequences(packed_df, capacity=256).collect()
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4") for row in sequence_rows
    }
    segments = packed_df.collect()
    actual = [
        (s.doc_id, s.start + i, sequences[s.sequence_id][s.offset + i])
        for s in segments
        for i in range(s.length)
    ]
    expected = [
        (doc_id, *token)
        for doc_id, ids in zip(doc_ids, reference_token_ids(tokenizer, texts))
        for token in enumerate(ids)
    ]
    assert Counter(actual) == Counter(expected)
    assert (
        set(sequence_lengths(segments)[:-1])
        == set(map(len, sequences.values()))
        == {256}
    )


@pytest.mark.parametrize(("max_slack", "sequences"), [(2, 330), (64, 640)])
def test_splits_documents_over_half_capacity_unless_slack_is_allowed(
    spark, as_if_large, tokenizer, max_slack, sequences
):
    documents_df = make_corpus(spark, [(doc_id, "word " * 32) for doc_id in range(640)])
    packed_df = pack_documents(
        documents_df, tokenizer, capacity=64, max_slack=max_slack
    )
    lengths = sequence_lengths(packed_df.collect())
    assert (len(lengths), sum(lengths)) == (sequences, 640 * 33) and max(lengths) <= 64
    assert largest_task_share(packed_df.where("offset >= 0")) < 0.5


def test_packing_is_independent_of_partitioning(spark, tokenizer):
    rng = random.Random(1)
    documents = [(doc_id, random_text(rng, rng.randrange(30))) for doc_id in range(300)]
    single_partition_df = make_corpus(spark, documents, 1)
    multi_partition_df = make_corpus(spark, documents[::-1], 4)
    assert_same_rows(
        *(
            pack_documents(df, tokenizer, capacity=64).collect()
            for df in (single_partition_df, multi_partition_df)
        )
    )


def test_empty_input_returns_no_rows(spark, tokenizer):
    assert (
        assemble_sequences(pack_documents(make_corpus(spark, []), tokenizer)).collect()
        == []
    )
