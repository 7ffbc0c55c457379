"""Test impact-ordered search against brute-force scoring of every vector."""

import math
import random

import numpy as np
import pytest

from reelmill.llm import queries
from reelmill.llm.impact_search import (
    build_impact_index,
    index_shard,
    quantize_embeddings,
    find_candidates,
    find_top_k_neighbours,
)
from tests.llm import brute_force
from tests.llm.corpora import read_table_rows, with_conflicting_columns
from tests.support import make_df, collect_tuples


def search(spark, embeddings, k, shard_vectors=4096, block_queries=8192):
    vectors = quantize_embeddings(
        with_conflicting_columns(
            make_df(spark, "vec_id bigint, embedding array<double>", embeddings)
        )
    )
    index = build_impact_index(vectors, shard_vectors=shard_vectors)
    return sorted(
        collect_tuples(
            find_top_k_neighbours(index, vectors, k, block_queries=block_queries)
        )
    )


def test_sample_embedding_neighbours_match_brute_force(spark, data_dir):
    embeddings = read_table_rows(data_dir, "embeddings", "vec_id", "embedding")
    expected = brute_force.top_neighbours(
        embeddings, lambda vec_id: vec_id % 50 == 0, 5
    )
    assert (
        sorted(collect_tuples(queries.nearest_embeddings(spark, data_dir))) == expected
    )


def test_handles_ties_duplicates_and_edge_case_vectors_across_shards_and_blocks(spark):
    rng = random.Random(1)
    vectors = [
        [rng.choice([-0.5, -0.001, 0, 0.25, 0.5]) for _ in range(4)] for _ in range(140)
    ]
    vectors += [[0.3, -0.2, 0.1, 0.9]] * 70 + [
        [0.0] * 4,
        [],
        [0.7],
        [0.1] * 9,
        [4e4, -3e4, 0, 1],
    ]
    vectors += [
        None,
        [1.0, None, 1.0, 1.0],
        [math.nan] * 4,
        [math.inf, 0, 0, 0],
        [0, -math.inf, 0, 0],
    ]
    embeddings = list(enumerate(vectors, -50))
    expected = brute_force.top_neighbours(embeddings, lambda _: True, 5)
    assert search(spark, embeddings, 5, shard_vectors=60, block_queries=150) == expected


def test_segments_are_sorted_by_descending_impact_without_duplicate_components():
    vectors = np.random.default_rng(1).integers(-100, 100, size=(200, 8))
    shard = index_shard(np.arange(200), vectors)
    reconstructed = np.zeros(vectors.shape)
    for impact, dimension, start, end in shard.segments:
        reconstructed[shard.postings[start:end], dimension] += impact * shard.step
    assert np.all(np.diff(np.abs(shard.segments[:, 0])) <= 0)
    assert np.abs(reconstructed - vectors).max() <= shard.step / 2 + 1e-9


@pytest.mark.parametrize("noise", [2, 40], ids=["clustered", "diffuse"])
def test_early_termination_retains_true_top_k_in_candidates(noise):
    rng = np.random.default_rng(1)
    centres = rng.laplace(0, 20, size=(200, 32))
    vectors = (
        np.repeat(centres, 10, axis=0) + rng.normal(0, noise, size=(2000, 32))
    ).astype(np.int64)
    results = list(
        find_candidates(
            index_shard(np.arange(2000), vectors), np.arange(100), vectors[:100], 5
        )
    )
    for query_id, _, candidates in results:
        ranking = [
            vec_id
            for vec_id in np.argsort(-vectors @ vectors[query_id], kind="stable")
            if vec_id != query_id
        ]
        assert set(ranking[:5]) <= set(candidates) - {query_id}
    assert len(results) == 100 and np.median([level for _, level, _ in results]) >= (
        2 if noise == 2 else 1
    )


def test_clamps_overflowing_scores_to_int64_range(spark):
    neighbours = search(spark, [(1, [1e30]), (2, [1e30]), (3, [-1e30]), (4, [0.0])], 3)
    assert neighbours[:3] == [(1, 1, 2, 2**63 - 1), (1, 2, 4, 0), (1, 3, 3, -(2**63))]


def test_handles_null_and_duplicate_ids(spark):
    assert search(
        spark, [(1, [1.0]), (1, [1.0]), (2, [2.0]), (2, [1.0]), (None, [3.0])], 5
    ) == [
        (1, 1, 2, 65536),
        (2, 1, 1, 65536),
    ]


@pytest.mark.parametrize("embeddings", [[], [(1, [1.0])], [(1, [])]])
def test_fewer_than_two_vectors_returns_no_rows(spark, embeddings):
    assert search(spark, embeddings, 5) == []
