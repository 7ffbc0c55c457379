"""Helpers for processing Arrow batches of text as flat byte arrays."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

# Per-task memory usage is a few dozen times this value, regardless of partition size.
SUB_BATCH_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at the size of a few sub-batches, unless the session already sets a limit.

    By default a text batch is tens of megabytes, and each task holds several off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 7 * SUB_BATCH_BYTES // 2)


def slice_by_size(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices with a total size of at most ``max_size``. An oversized element gets its own slice."""
    offsets = sizes_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, side="right")) - 1,
        )
        yield slice(start, end)
        start = end


def split_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SUB_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield sub-batches with at most ``max_bytes`` of ``text``. An oversized row is yielded whole, on its own."""
    for batch in batches:
        _, offsets = flatten_to_bytes(batch["text"])
        for row_slice in slice_by_size(np.diff(offsets), max_bytes):
            yield batch[row_slice]
    # Release unused memory because the Python worker is reused by other operators.
    pa.default_memory_pool().release_unused()


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each one. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and offsets, without copying the data."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def split_words(
    texts: pa.Array, separators: bytes, split_before: bytes = b""
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts in order as a flat binary array, and each text's offsets into that array.

    A byte in ``split_before`` starts a new word when it follows a lowercase ASCII letter.
    """
    data, offsets = flatten_to_bytes(texts)
    in_word = ~byte_isin(data, separators)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = in_word[1:] != in_word[:-1]
    if split_before:
        is_boundary[1:-1] |= (
            (data[:-1] >= ord("a"))
            & (data[:-1] <= ord("z"))
            & byte_isin(data[1:], split_before)
        )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_word = in_word[boundaries[:-1]]
    return to_binary_array(data, boundaries).filter(is_word), np.searchsorted(
        boundaries[:-1][is_word], offsets
    )


def byte_isin(data: np.ndarray, values: bytes) -> np.ndarray:
    """Return a boolean mask indicating which bytes are in ``values``."""
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in values for byte in range(256))), bool
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given the sizes of contiguous groups, return each element's group index and position within its group."""
    group_indices = np.repeat(np.arange(len(sizes)), sizes)
    return (
        group_indices,
        np.arange(len(group_indices)) - sizes_to_offsets(sizes)[group_indices],
    )
