"""Hamming-distance similarity join on 64-bit fingerprints, using pivot-based filtering.

Each fingerprint is mapped to a vector of Hamming distances to fixed reference fingerprints (pivots). By the
triangle inequality, the largest per-pivot difference is a lower bound on the distance between two fingerprints.
Pairs whose bound exceeds the threshold are pruned, and the exact distance is computed only for the rest.
See Micó, Oncina and Vidal, "A new version of the nearest-neighbour approximating and eliminating search
algorithm" (1994).

A distance table must fit in one task, and pivot distances vary too little to serve as a partition key.
Fingerprints are instead bucketed on d + 1 bands of bits. This misses no pairs, because two fingerprints within
distance d match in at least one band. Oversized buckets, such as those of a heavily duplicated text, are split
again on the bits that vary within them.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    col,
    explode,
    expr,
    lit,
    sequence,
    transform,
)

from reelmill.operators.components import local_connected_components
from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import written

_BUCKET_KEYS = ["mask", "bits"]


def find_spanning_edges(
    fingerprints: DataFrame,
    max_distance: int,
    *,
    pivots: int = 24,
    cell_size: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) spanning the connected components of fingerprints within ``max_distance`` bits.

    The ``fingerprint`` column must be unique. Each task reduces its matching pairs to a spanning forest, so a
    dense component yields about one edge per member. ``cell_size`` limits the bucket size, i.e. how many
    fingerprints are compared at once. Neither it nor the number of ``pivots`` affects the resulting components.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must lie between 0 and 63.")
    # More than 2^d distinct values vary in more than d bits, so each band gets a bit and every split shrinks the bucket.
    buckets = assign_buckets(
        fingerprints, max_distance + 1, max(cell_size, 1 << min(max_distance, 62))
    )
    pivot_values = np.random.default_rng(0).integers(
        1 << 64, size=pivots, dtype=np.uint64
    )
    find_edges = partial(
        _find_bucket_edges, pivots=pivot_values, max_distance=max_distance
    )
    return (
        buckets.repartition(*_BUCKET_KEYS)
        .sortWithinPartitions(*_BUCKET_KEYS)
        .mapInArrow(find_edges, "a bigint, b bigint")
    )


def compute_pivot_distances(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Return the Hamming distance from each value to each pivot."""
    return np.bitwise_count(values[:, None] ^ pivots).astype(np.int8)


def find_candidate_pairs(
    distances: np.ndarray, bucket_ids: np.ndarray, max_distance: int
) -> Iterator[np.ndarray]:
    """Yield 2 x n batches of same-bucket row pairs whose pivot distances all differ by at most ``max_distance``.

    Rows are scanned in order of distance to the first pivot, so pairs that it rules out are never generated.
    """
    sort_keys = bucket_ids * 256 + distances[:, 0]
    order = np.argsort(sort_keys)
    sort_keys = sort_keys[order]
    distances = distances[order]
    window_ends = np.searchsorted(sort_keys, sort_keys + max_distance, side="right")
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < window_ends[rows]]
        if not len(rows):
            return
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        yield order[np.stack([candidates, candidates + offset])]


def assign_buckets(
    fingerprints: DataFrame, num_bands: int, cell_size: int
) -> DataFrame:
    """Assign each fingerprint to several buckets, each keyed by a ``mask`` and the masked ``bits``."""
    initial_masks = [
        sum(1 << bit for bit in range(band, 64, num_bands)) for band in range(num_bands)
    ]
    buckets = _bucket_by_masks(
        fingerprints, lit(np.array(initial_masks, np.uint64).view(np.int64))
    )
    final_buckets = []
    while True:
        varying_bits = (
            bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
        )
        sizes = buckets.groupBy(*_BUCKET_KEYS).agg(
            F.count("*").alias("size"), varying_bits
        )
        oversized = LookupTable(
            sizes.where(col("size") > cell_size).select(
                *_BUCKET_KEYS, _refine_masks(num_bands)
            ),
            _BUCKET_KEYS,
        )
        if not oversized.row_count:
            return reduce(DataFrame.unionByName, final_buckets, buckets)
        final_buckets.append(oversized.join_onto(buckets, "anti"))
        buckets = written(
            _bucket_by_masks(
                oversized.join_onto(buckets), col("finer_masks")
            ).distinct()
        )


def _bucket_by_masks(df: DataFrame, masks: Column) -> DataFrame:
    exploded = df.select("fingerprint", explode(masks).alias("mask"))
    return exploded.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))


def _refine_masks(num_bands: int) -> Column:
    """Split a bucket's ``varying`` bits into bands round-robin and OR each band with the bucket's ``mask``."""
    varying_bits = expr(
        "filter(transform(sequence(0, 63), i -> shiftleft(1L, i)), bit -> (varying & bit) != 0)"
    )

    def build_band_mask(band: Column) -> Column:
        band_bits = F.filter(varying_bits, lambda _, index: index % num_bands == band)
        return aggregate(band_bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(num_bands - 1)), build_band_mask).alias(
        "finer_masks"
    )


def _find_bucket_edges(
    batches: Iterator[pa.RecordBatch], pivots: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for fingerprints, bucket_ids in _iter_complete_buckets(batches):
        values = fingerprints.astype(np.uint64)
        nodes, row_to_node = np.unique(fingerprints, return_inverse=True)
        edges = [np.empty((2, 0), np.int64)]
        for pairs in find_candidate_pairs(
            compute_pivot_distances(values, pivots), bucket_ids, max_distance
        ):
            edges.append(
                row_to_node[
                    pairs[
                        :,
                        np.bitwise_count(values[pairs[0]] ^ values[pairs[1]])
                        <= max_distance,
                    ]
                ]
            )
        roots = nodes[
            local_connected_components(len(nodes), np.concatenate(edges, axis=1))
        ]
        yield pa.record_batch({"a": nodes[roots != nodes], "b": roots[roots != nodes]})


def _iter_complete_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield fingerprints and bucket ids from sorted batches, buffering the last bucket until it is complete."""
    rows = np.empty((0, 3), np.int64)
    for batch in filter(len, batches):
        rows = np.concatenate(
            [
                rows,
                np.column_stack(
                    [batch[name].to_numpy() for name in ["fingerprint", *_BUCKET_KEYS]]
                ),
            ]
        )
        bucket_ids = np.concatenate(
            [[0], np.cumsum((rows[1:, 1:] != rows[:-1, 1:]).any(axis=1))]
        )
        is_complete = bucket_ids < bucket_ids[-1]
        yield rows[is_complete, 0], bucket_ids[is_complete]
        rows = rows[~is_complete]
    yield rows[:, 0], np.zeros(len(rows), np.int64)
