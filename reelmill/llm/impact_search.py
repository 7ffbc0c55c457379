"""Exact top-k inner product search using score-at-a-time traversal of an impact-ordered index.

Within each shard, vector components are quantized to a few signed levels called impacts. Vectors with the same
impact in the same dimension form a posting segment. The search accumulates segments in descending order of
absolute impact (Anh and Moffat, "Pruned query evaluation using pre-computed impacts", SIGIR 2006).

By the Cauchy-Schwarz inequality, an accumulator differs from the true score by at most the query norm times the
norm of the vector's residual (its unprocessed components plus quantization error). A vector can therefore be
pruned once its upper bound is below the lower bounds of k others. A query terminates when only a few candidates
remain or all segments have been processed, and the remaining candidates are then rescored exactly.
"""

import io
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from reelmill.operators.ranking import get_top_n_per_group
from reelmill.operators.staging import checkpointed

_LEVELS = 32
# Candidates are pruned after processing all segments at or above each of these absolute impacts.
_PRUNING_LEVELS = (16, 8, 4, 2, 1)
_CANDIDATES_PER_RESULT = 16
_QUERY_BATCH_SIZE = 256
_GROUPS_PER_RESULT = 16
_INT64 = np.iinfo(np.int64)


class Shard(NamedTuple):
    """One shard of the index, with its vectors sorted by id."""

    ids: np.ndarray
    vectors: np.ndarray
    step: np.ndarray  # quantization step size
    segments: (
        np.ndarray
    )  # rows of (impact, dimension, postings start, postings end), by descending absolute impact
    postings: np.ndarray
    unread: (
        np.ndarray
    )  # residual norm of each vector at each pruning level, in quantization steps


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Return ``vec_id`` and ``vector``, quantizing each component x of ``embedding`` to floor(scale * x).

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Rows are deduplicated by
    id, keeping the smallest vector.
    """
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vector = transform(components, lambda x: floor(x * scale))
    valid_df = embeddings.where(col("vec_id").isNotNull() & is_finite)
    valid_df = valid_df.select(col("vec_id").cast("bigint"), vector.alias("vector"))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def build_impact_index(vectors: DataFrame, *, shard_vectors: int = 4096) -> DataFrame:
    """Index ``quantize_embeddings`` output as (``shard``, ``index``) rows of about ``shard_vectors`` vectors each."""

    def build_shard(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "shard": [key[0]],
                "index": [_serialize_arrays(index_shard(*_to_padded_matrix(table)))],
            }
        )

    shards = vectors.withColumn(
        "shard", _hash_partition_id(vectors, shard_vectors)
    ).groupBy("shard")
    return checkpointed(shards.applyInArrow(build_shard, "shard bigint, index binary"))


def find_top_k_neighbours(
    index: DataFrame, queries: DataFrame, k: int, *, block_queries: int = 8192
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each query from ``quantize_embeddings``, excluding itself.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``, with fewer than ``k`` rows if there are too few
    vectors. Ties are broken by smallest id. Shorter vectors are zero-padded, and scores are clamped to the int64
    range. Each query block is searched against every shard, and each search emits at most ``k`` rows per query.
    """

    def serialize_block(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(
            {
                "block": [key[0]],
                "queries": [_serialize_arrays(_to_padded_matrix(table))],
            }
        )

    blocks = queries.withColumn(
        "block", _hash_partition_id(queries, block_queries)
    ).groupBy("block")
    blocks = checkpointed(
        blocks.applyInArrow(serialize_block, "block bigint, queries binary")
    )
    last_shard = index.agg(F.max("shard")).first()[0] or 0
    last_block = blocks.agg(F.max("block")).first()[0] or 0

    # There are few rows but each is expensive to process, so partitions must not be coalesced by size.
    num_partitions = min(
        (last_shard + 1) * (last_block + 1),
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    replicated_shards = index.withColumn(
        "block", _explode_range(last_block)
    ).repartition(num_partitions, "shard", "block")
    replicated_blocks = blocks.withColumn(
        "shard", _explode_range(last_shard)
    ).repartition(num_partitions, "shard", "block")
    pairs_df = replicated_shards.join(
        replicated_blocks.hint("merge"), ["shard", "block"]
    ).select("index", "queries")
    scored_df = pairs_df.mapInArrow(
        partial(_search_shard_batches, k=k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    top_k_df = get_top_n_per_group(
        scored_df, "query_id", [desc("score"), "vec_id"], k, "rank"
    )
    return top_k_df.select("query_id", "rank", "vec_id", "score")


def index_shard(ids: np.ndarray, vectors: np.ndarray) -> Shard:
    """Build an index shard from integer vectors sorted by ascending id."""
    float_vectors = vectors.astype(float)
    step = np.array(max(1.0, np.abs(float_vectors).max(initial=0) / _LEVELS))
    impacts = np.rint(float_vectors / step).astype(np.int64)
    rows, dimensions = np.nonzero(impacts)
    keys = np.column_stack([impacts[rows, dimensions], dimensions])
    order = np.lexsort([keys[:, 1], keys[:, 0], -np.abs(keys[:, 0])])
    keys = keys[order]
    segment_starts = np.flatnonzero(np.diff(keys, axis=0, prepend=0).any(axis=1))
    segments = np.column_stack(
        [keys[segment_starts], segment_starts, np.append(segment_starts, len(keys))[1:]]
    )
    residual_norms = [
        np.linalg.norm(
            float_vectors / step - impacts * (np.abs(impacts) >= level), axis=1
        )
        for level in _PRUNING_LEVELS
    ]
    # The rounding error of an n-term float32 dot product is less than n * epsilon times the product of the norms.
    rounding_error = (
        (vectors.shape[1] + 4)
        * np.finfo(np.float32).eps
        * 2
        * np.linalg.norm(float_vectors / step, axis=1)
    )
    return Shard(
        ids,
        vectors,
        step,
        segments,
        rows[order],
        (residual_norms + rounding_error).astype(np.float32),
    )


def find_candidates(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple]:
    """Yield each query's index, the level at which it terminated, and the indices of its top-``k`` candidates.

    Queries are normalized to unit length and processed as a batch. Each uses one column of the accumulator matrix
    until it terminates.
    """
    query_norms = np.maximum(np.linalg.norm(queries.astype(float), axis=1), 1)
    active, weights = np.arange(len(queries)), np.ascontiguousarray(
        queries.T / query_norms, np.float32
    )
    accumulators = np.where(
        shard.ids[:, None] == query_ids, np.float32(-np.inf), np.float32(0)
    )
    magnitudes = np.abs(shard.segments[:, 0])
    prev_level = np.inf
    for level, residual_norms in zip(_PRUNING_LEVELS, shard.unread[:, :, None]):
        for impact, dimension, start, end in shard.segments[
            (magnitudes >= level) & (magnitudes < prev_level)
        ].tolist():
            accumulators[shard.postings[start:end]] += impact * weights[dimension]
        prev_level = level

        is_candidate = accumulators + residual_norms >= _kth_score_lower_bound(
            k, accumulators - residual_norms
        )
        is_done = (is_candidate.sum(axis=0) <= _CANDIDATES_PER_RESULT * k) | (
            level == _PRUNING_LEVELS[-1]
        )
        for query_idx, candidate_mask in zip(active[is_done], is_candidate.T[is_done]):
            yield query_idx, level, np.flatnonzero(candidate_mask)
        if is_done.all():
            return
        active, weights, accumulators = (
            array.compress(~is_done, axis=-1)
            for array in (active, weights, accumulators)
        )


def _kth_score_lower_bound(k: int, lower_bounds: np.ndarray) -> np.ndarray:
    """Return a lower bound on each query's k-th best score: the k-th largest of the maxima over groups of vectors."""
    num_groups = _GROUPS_PER_RESULT * k
    min_score = np.finfo(np.float32).min
    group_maxima = [
        lower_bounds[group::num_groups].max(axis=0, initial=min_score)
        for group in range(num_groups)
    ]
    return np.partition(group_maxima, -k, axis=0)[-k]


def _search_shard_batches(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for index, block in zip(batch["index"], batch["queries"]):
            shard, (query_ids, queries) = Shard(
                *_deserialize_arrays(index)
            ), _deserialize_arrays(block)
            num_dims = shard.vectors.shape[1]
            queries = np.pad(
                queries[:, :num_dims],
                [(0, 0), (0, max(0, num_dims - queries.shape[1]))],
            )
            for start in range(0, len(queries), _QUERY_BATCH_SIZE):
                yield _search_shard(
                    shard,
                    query_ids[start : start + _QUERY_BATCH_SIZE],
                    queries[start : start + _QUERY_BATCH_SIZE],
                    k,
                )


def _search_shard(
    shard: Shard, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> pa.RecordBatch:
    may_overflow = (
        np.abs(queries.astype(float)).sum(axis=1) * shard.step * _LEVELS
        > _INT64.max / 2
    )
    results = []
    for query_idx, _, candidates in find_candidates(shard, query_ids, queries, k):
        if may_overflow[query_idx]:
            scores = shard.vectors[candidates].astype(object) @ queries[
                query_idx
            ].astype(object)
            scores = scores.clip(_INT64.min, _INT64.max).astype(np.int64)
        else:
            scores = shard.vectors[candidates] @ queries[query_idx]
        top_k = np.argsort(~scores, kind="stable")[:k]
        results.append(
            [
                np.full(len(top_k), query_ids[query_idx]),
                shard.ids[candidates[top_k]],
                scores[top_k],
            ]
        )
    return pa.record_batch(
        [*np.concatenate(results, axis=1)], ["query_id", "vec_id", "score"]
    )


def _hash_partition_id(vectors: DataFrame, rows_per_partition: int) -> Column:
    return pmod(
        xxhash64("vec_id"), lit(max(1, ceil(vectors.count() / rows_per_partition)))
    )


def _explode_range(max_value: int) -> Column:
    return explode(sequence(lit(0).cast("bigint"), lit(max_value).cast("bigint")))


def _to_padded_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the ids in ascending order and a matrix of their vectors, zero-padded to equal length."""
    table = table.sort_by("vec_id")
    vectors = table["vector"].combine_chunks()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(table), lengths.max()), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return table["vec_id"].to_numpy(), matrix


def _serialize_arrays(arrays: tuple[np.ndarray, ...]) -> bytes:
    """Serialize arrays in npz format, downcasting integers to the smallest dtype that fits."""

    def downcast(array: np.ndarray) -> np.ndarray:
        return array.astype(
            np.min_scalar_type(min(array.min(initial=-1), ~array.max(initial=0)))
        )

    buffer = io.BytesIO()
    np.savez(
        buffer,
        *(downcast(array) if array.dtype.kind == "i" else array for array in arrays)
    )
    return buffer.getvalue()


def _deserialize_arrays(serialized: pa.Scalar) -> list[np.ndarray]:
    arrays = np.load(io.BytesIO(serialized.as_py())).values()
    return [
        array.astype(np.int64) if array.dtype.kind == "i" else array for array in arrays
    ]
