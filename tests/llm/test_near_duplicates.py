"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.near_duplicates import drop_near_duplicates, group_near_duplicates
from reelmill.llm.pivot_join import (
    assign_buckets,
    compute_pivot_distances,
    find_spanning_edges,
    find_candidate_pairs,
)
from tests.llm import brute_force
from tests.llm.corpora import (
    make_corpus,
    edge_case_documents,
    random_text,
    read_table_rows,
)
from tests.support import (
    assert_same_rows,
    make_df,
    largest_task_share,
    settings,
    collect_tuples,
)


def random_fingerprint_cluster(rng, size, max_flips, bit_positions=range(64)):
    """Generate signed fingerprints within Hamming distance `max_flips` of a random centre."""
    centre = rng.getrandbits(64)
    flip_masks = [
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, max_flips)))
        for _ in range(size)
    ]
    return {(centre ^ mask) - 2**63 for mask in flip_masks}


def make_fingerprint_df(spark, fingerprints):
    return make_df(spark, "fingerprint bigint", [(value,) for value in fingerprints])


def test_simhash_groups_match_brute_force(spark, small_data_dir):
    fingerprints = {
        doc_id: brute_force.simhash(text)
        for doc_id, text in read_table_rows(
            small_data_dir, "documents", "doc_id", "text"
        )
    }
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", group_id)
        for doc_id, group_id in brute_force.hamming_groups(fingerprints, 3).items()
    ]
    assert_same_rows(queries.simhash_groups(spark, small_data_dir).collect(), expected)


def test_pivot_filter_prunes_most_far_pairs_and_keeps_all_near_pairs():
    rng = random.Random(1)
    fingerprints = np.array(
        [value for _ in range(40) for value in random_fingerprint_cluster(rng, 8, 3)]
    ).astype(np.uint64)
    distances = compute_pivot_distances(
        fingerprints,
        np.random.default_rng(1).integers(1 << 64, size=24, dtype=np.uint64),
    )
    candidates = {
        frozenset(pair)
        for batch in find_candidate_pairs(
            distances, np.zeros(len(fingerprints), int), 3
        )
        for pair in batch.T
    }
    pairs = combinations(range(len(fingerprints)), 2)
    near_pairs = {
        frozenset((a, b))
        for a, b in pairs
        if int(fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    }
    assert near_pairs <= candidates and len(candidates) < 1.5 * len(near_pairs)


@pytest.mark.parametrize(
    ("max_distance", "cell_size"), [(0, 512), (3, 512), (3, 40), (6, 512)]
)
def test_spanning_edge_components_match_brute_force(spark, max_distance, cell_size):
    rng = random.Random(1)
    fingerprints = (
        random_fingerprint_cluster(rng, 400, 8)
        | random_fingerprint_cluster(rng, 200, 6, range(0, 64, 4))
        | {0, -1, 2**63 - 1, -(2**63)}
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}):
        edges = collect_tuples(
            find_spanning_edges(
                make_fingerprint_df(spark, fingerprints),
                max_distance,
                cell_size=cell_size,
            )
        )
    expected = brute_force.hamming_groups(
        {value: value for value in fingerprints}, max_distance
    )
    assert brute_force.label_components(fingerprints, edges) == expected


def test_splits_dense_cluster_into_bounded_buckets(spark):
    buckets_df = assign_buckets(
        make_fingerprint_df(
            spark, random_fingerprint_cluster(random.Random(1), 1500, 4)
        ),
        4,
        cell_size=100,
    )
    assert (
        max(
            row["count"] for row in buckets_df.groupBy("mask", "bits").count().collect()
        )
        <= 100
    )


def test_assigns_fingerprint_and_group_to_edge_case_rows(spark):
    documents = edge_case_documents()
    rows = group_near_duplicates(make_corpus(spark, documents)).collect()
    expected = [(doc_id, brute_force.simhash(text)) for doc_id, text in documents]
    assert_same_rows([(row.doc_id, row.fingerprint % 2**64) for row in rows], expected)
    duplicates = [
        (row.doc_id, row.component_id, row.group_size)
        for row in rows
        if row.group_size > 1
    ]
    assert_same_rows(
        duplicates, [(0, 0, 3), (1, 0, 3), (2, 0, 3), (100, 100, 2), (100, 100, 2)]
    )


def test_heavily_duplicated_text_does_not_skew_partitions(spark, as_if_large):
    rng = random.Random(1)
    documents = [
        (doc_id, "one much copied text" if doc_id % 2 else random_text(rng, 9))
        for doc_id in range(1000)
    ]
    groups_df = group_near_duplicates(make_corpus(spark, documents))
    assert {row.doc_id for row in groups_df.collect() if row.component_id == 1} == set(
        range(1, 1000, 2)
    )
    assert largest_task_share(groups_df) < 0.3


def test_deduplication_keeps_one_row_per_group(spark):
    rng = random.Random(1)
    long_text = random_text(rng, 3000)
    duplicate_text = random_text(rng, 50)
    unique_text = random_text(rng, 50)
    near_duplicates = [
        (7, long_text),
        (3, f"{long_text} more"),
        (None, long_text.upper()),
    ]
    documents_df = make_corpus(
        spark,
        [
            *near_duplicates,
            (5, duplicate_text),
            (5, duplicate_text),
            (None, unique_text),
        ],
    )
    deduplicated_df = drop_near_duplicates(documents_df)
    assert deduplicated_df.dtypes == documents_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text").collect(),
        [(3, f"{long_text} more"), (5, duplicate_text), (None, unique_text)],
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        group_near_duplicates(make_corpus(spark, [])).collect()
        == drop_near_duplicates(make_corpus(spark, [])).collect()
        == []
    )
