"""Reduce shuffle overhead by packing many narrow rows into a few rows of arrays.

Shuffling a row of two numbers costs several times its payload. Rows are therefore partitioned into numbered blocks
of bounded size, and all rows sent from one block to another are packed into a parcel: a single row with the
destination ``block`` and one array per column. A list column becomes two arrays: flattened values and list lengths.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession

from reelmill.operators.staging import COMPACT_PARQUET_OPTIONS, written

_MAX_PASSES = 8
_SIZES_COLUMN = "_sizes"
# Parcels are large, so Parquet must check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(1 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class Blocks:
    """A layout of zero-indexed blocks, processed in a few ``passes`` with one block per task in each pass."""

    tasks: int
    passes: int

    @classmethod
    def at_least(cls, spark: SparkSession, min_blocks: int) -> "Blocks":
        """Create a layout of at least ``min_blocks`` blocks, rounded up so that every pass uses all cores."""
        num_cores = spark.sparkContext.defaultParallelism
        min_blocks = max(min_blocks, 1)
        num_tasks = num_cores * ceil(min_blocks / num_cores / _MAX_PASSES)
        return cls(num_tasks, ceil(min_blocks / num_tasks))

    @property
    def count(self) -> int:
        """The number of blocks."""
        return self.tasks * self.passes

    def shares(self, blocks_per_task: int = 1) -> list[range]:
        """Return the range of block ids for each pass."""
        step = self.tasks * blocks_per_task
        return [range(start, start + step) for start in range(0, self.count, step)]

    def grouped(self, df: DataFrame) -> GroupedData:
        """Group rows or parcels by ``block``, assigning the same number of blocks to each task."""
        return df.repartitionById(self.tasks, "block").groupBy("block")

    def look_up(
        self, requests: DataFrame, lookup_df: DataFrame, join_key: str
    ) -> DataFrame:
        """Inner join request and lookup parcels on ``join_key``, routing each result back to its ``sender`` block."""

        def join_block(request_table: pa.Table, lookup_table: pa.Table) -> pa.Table:
            senders = np.repeat(
                request_table["sender"].to_numpy(),
                get_list_lengths(request_table[join_key]),
            )
            request_table = unpack_parcels(request_table.drop_columns("sender"))
            lookup_table = unpack_parcels(lookup_table)
            request_indices, lookup_indices = find_matching_indices(
                request_table[join_key], lookup_table[join_key]
            )
            joined = request_table.take(request_indices)
            for name in lookup_table.drop_columns(join_key).column_names:
                joined = joined.append_column(
                    name, lookup_table[name].take(lookup_indices)
                )
            return pack_parcels(joined, senders[request_indices])

        columns = (
            requests.drop("sender").dtypes + lookup_df.drop("block", join_key).dtypes
        )
        schema = ", ".join(f"{name} {dtype}" for name, dtype in columns)
        return (
            self.grouped(requests)
            .cogroup(self.grouped(lookup_df))
            .applyInArrow(join_block, schema)
        )


def parcel_schema(**column_types: str) -> str:
    """Build the parcel DDL schema for rows with the given column types."""
    columns = [
        (
            f"{name}{_SIZES_COLUMN} array<int>, {name} {dtype}"
            if dtype.startswith("array<")
            else f"{name} array<{dtype}>"
        )
        for name, dtype in column_types.items()
    ]
    return ", ".join(["block int", *columns])


def materialize_parcels(parcels: DataFrame) -> DataFrame:
    """Materialize parcels as compressed Parquet with small row groups."""
    return written(parcels, COMPACT_PARQUET_OPTIONS | _SMALL_ROW_GROUP_OPTIONS)


def pack_parcels(
    table: pa.Table, block_ids: np.ndarray | int, sender: int | None = None
) -> pa.Table:
    """Pack rows into one parcel per destination block, preserving row order."""
    block_ids = np.broadcast_to(block_ids, len(table))
    block_sizes = np.bincount(block_ids)
    offsets = sizes_to_offsets(block_sizes[block_sizes > 0])
    sort_indices = np.argsort(
        block_ids.astype(np.min_scalar_type(len(block_sizes))), kind="stable"
    )
    parcels = {"block": pa.array(np.flatnonzero(block_sizes), pa.int32())}
    for name in table.column_names:
        column = table[name].take(sort_indices).combine_chunks()
        if pa.types.is_list(column.type):
            parcels[name + _SIZES_COLUMN] = pa.ListArray.from_arrays(
                offsets, column.value_lengths()
            )
            parcels[name] = pa.ListArray.from_arrays(
                sizes_to_offsets(get_list_lengths(column))[offsets], column.flatten()
            )
        else:
            parcels[name] = pa.ListArray.from_arrays(offsets, column)
    if sender is not None:
        parcels["sender"] = np.full(len(offsets) - 1, sender, np.int32)
    return pa.table(parcels)


def unpack_parcels(parcels: pa.Table) -> pa.Table:
    """Unpack parcels into a table of individual rows."""
    columns = {
        name: parcels[name].combine_chunks().flatten()
        for name in parcels.column_names
        if name != "block"
    }
    for name in [name for name in columns if name + _SIZES_COLUMN in columns]:
        columns[name] = pa.ListArray.from_arrays(
            sizes_to_offsets(columns.pop(name + _SIZES_COLUMN).to_numpy()),
            columns[name],
        )
    return pa.table(columns)


def iter_parcels(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Table]]:
    """Yield the block id and unpacked rows of each parcel."""
    for batch in batches:
        for index, block_id in enumerate(batch["block"].to_pylist()):
            yield block_id, unpack_parcels(
                pa.Table.from_batches([batch.slice(index, 1)])
            )


def find_matching_indices(
    keys: pa.Array, lookup_keys: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``keys`` that have a match, and the corresponding indices in ``lookup_keys``."""
    lookup_indices = pc.index_in(keys, lookup_keys).fill_null(-1).to_numpy()
    matched_indices = np.flatnonzero(lookup_indices >= 0)
    return matched_indices, lookup_indices[matched_indices]


def get_list_lengths(lists: pa.Array) -> np.ndarray:
    """Return the length of each list."""
    return pc.list_value_length(lists).to_numpy()


def flatten_lists(lists: pa.Array) -> np.ndarray:
    """Flatten lists of numbers into a single NumPy array."""
    return pc.list_flatten(lists).to_numpy()


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and its position in that group, given the sizes of consecutive groups."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )


def iter_bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1,
        )
        yield slice(start, end)
        start = end
