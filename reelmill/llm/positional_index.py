"""Positional inverted index and phrase search over a corpus.

The index is partitioned by document. Each row is a segment covering a few megabytes of text, with its own term
dictionary and a sorted posting list of positions for each term. The postings of a frequent word are therefore
spread across all segments, and neither indexing nor searching requires a shuffle.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    inline,
    lit,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from reelmill.llm.batches import (
    SUB_BATCH_BYTES,
    slice_by_size,
    sizes_to_offsets,
    expand_group_indices,
    split_batches,
    split_words,
)
from reelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
)

# Parquet write options for the index. The defaults assume small rows, but segments are megabytes each.
PARQUET_OPTIONS = {
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_DOCUMENT_TYPE = "struct<doc_id: bigint, text_hash: bigint, n_words: bigint>"
_MATCH_SCHEMA = f"{DOCUMENT_KEY_SCHEMA}, item_id string, start_word bigint, end_word bigint, is_exact boolean"
_CANDIDATE_BATCH_SIZE = 1 << 19
_ITEM_OVERHEAD_BYTES = 32


def build_index(
    documents: DataFrame, *, segment_bytes: int = SUB_BATCH_BYTES
) -> DataFrame:
    """Index every word of every row, returning one row per segment: ``documents``, ``terms`` and ``postings``.

    A null text has no words, and a text longer than ``segment_bytes`` gets its own segment. Write the index
    with ``PARQUET_OPTIONS`` to reuse it across benchmarks without rereading the texts.
    """
    build = partial(_build_segments, segment_bytes=segment_bytes)
    return select_keyed_texts(documents).mapInArrow(
        build, f"documents array<{_DOCUMENT_TYPE}>, terms binary, postings binary"
    )


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``n_words`` for each indexed row."""
    return index.select(inline("documents"))


def find_passages(
    index: DataFrame,
    items: DataFrame,
    *,
    window_words: int = 10,
    max_gap: int = 0,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Find passages in the indexed documents that match sliding windows of each item's ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter; an item with no
    words matches nothing. An exact match requires the words to be consecutive. A proximity match requires them
    to appear in order, with at most ``max_gap`` other words between them in total.

    Returns ``doc_id``, ``text_hash``, ``item_id`` as a string, ``start_word``, exclusive ``end_word`` and
    ``is_exact``. Overlapping matches found in the same batch are merged into one passage. Items are sent to
    the tasks in blocks with a measured size of at most ``block_bytes``, and the index is scanned once per block.
    """
    segments = index.select("documents", "terms", "postings")
    items = items.select(col("item_id").cast("string"), "text").distinct()
    search_fns = (
        partial(
            _search_segments,
            windows=_build_query_windows(block, window_words),
            max_gap=max_gap,
        )
        for block in _partition_items(items, block_bytes)
    )
    return reduce(
        DataFrame.union,
        (segments.mapInArrow(search_fn, _MATCH_SCHEMA) for search_fn in search_fns),
    )


class _QueryWindows(NamedTuple):
    item_ids: pa.Array
    terms: pa.Array
    # One array of distinct windows per window length. Each row is an item index followed by term ids.
    by_length: list[np.ndarray]


def _partition_items(
    items: DataFrame, block_bytes: int, depth: int = 0
) -> Iterator[pa.Table]:
    """Recursively hash-partition items until each partition fits in ``block_bytes`` or holds a single item."""
    item_bytes = octet_length(concat_ws("", "item_id", "text")) + _ITEM_OVERHEAD_BYTES
    row_count, total_bytes = items.agg(count("*"), F.sum(item_bytes)).first()
    if row_count <= 1 or total_bytes <= block_bytes:
        yield items.toArrow()
        return
    num_partitions = min(row_count, ceil(1.25 * total_bytes / block_bytes))
    partition_col = pmod(
        xxhash64(lit(depth), to_json(struct("item_id", "text"))), lit(num_partitions)
    )
    for partition_id in range(num_partitions):
        yield from _partition_items(
            items.where(partition_col == partition_id), block_bytes, depth + 1
        )


def _build_query_windows(items: pa.Table, window_words: int) -> _QueryWindows:
    terms, term_ids, bounds = _dictionary_encode_words(items["text"].combine_chunks())
    word_counts = np.diff(bounds)
    window_lengths = np.minimum(word_counts, window_words)
    by_length = []
    for length in np.unique(window_lengths[window_lengths > 0]):
        item_indices, offsets = expand_group_indices(
            np.where(window_lengths == length, word_counts - length + 1, 0)
        )
        windows = term_ids[
            (bounds[item_indices] + offsets)[:, None] + np.arange(length)
        ]
        by_length.append(
            np.unique(np.column_stack([item_indices.astype(np.int32), windows]), axis=0)
        )
    return _QueryWindows(items["item_id"].combine_chunks(), terms, by_length)


def _dictionary_encode_words(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Tokenize texts and return the term dictionary, each word's term id and each text's word offsets."""
    words, bounds = split_words(pc.ascii_lower(texts), _SEPARATORS)
    encoded = words.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy(), bounds


def _build_segments(
    batches: Iterator[pa.RecordBatch], segment_bytes: int
) -> Iterator[pa.RecordBatch]:
    for sub_batch in split_batches(batches, segment_bytes):
        terms, term_ids, bounds = _dictionary_encode_words(sub_batch["text"])
        postings = np.sort(
            term_ids.astype(np.int64) * len(term_ids) + np.arange(len(term_ids))
        )
        # Deltas are small, so splitting them into byte planes produces runs of zeros that compress well.
        byte_planes = (
            np.diff(postings, prepend=0).astype("<u4").view(np.uint8).reshape(-1, 4).T
        )
        documents = (
            sub_batch.select(DOCUMENT_KEY_COLUMNS)
            .append_column("n_words", pa.array(np.diff(bounds)))
            .to_struct_array()
        )
        joined_terms = pc.binary_join(
            pa.ListArray.from_arrays([0, len(terms)], terms.cast(pa.binary())), b" "
        )
        yield pa.record_batch(
            {
                "documents": pa.ListArray.from_arrays([0, len(documents)], documents),
                "terms": joined_terms,
                "postings": pa.array([byte_planes.tobytes()]),
            }
        )


class _Segment:
    """A decoded index segment. Posting lists are concatenated, with each posting encoded as term * size + position."""

    def __init__(self, row: pa.RecordBatch):
        self.documents = pa.RecordBatch.from_struct_array(row["documents"].flatten())
        self.bounds = sizes_to_offsets(self.documents["n_words"].to_numpy())
        self.size = int(self.bounds[-1])
        self.terms, _ = split_words(row["terms"], b" ")
        byte_planes = np.frombuffer(row["postings"][0].as_py(), np.uint8).reshape(
            4, self.size
        )
        self.postings = np.cumsum(
            np.ascontiguousarray(byte_planes.T).view("<u4"), dtype=np.int64
        )
        self.list_bounds = np.searchsorted(
            self.postings, np.arange(len(self.terms) + 1) * self.size
        )

    def document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.bounds, positions, side="right") - 1

    def next_position(
        self, term_ids: np.ndarray, min_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's first position at or after ``min_positions``, or a value >= ``size`` if there is none."""
        indices = np.searchsorted(
            self.postings, term_ids * self.size + np.maximum(min_positions, 0)
        )
        return np.where(
            indices < self.size,
            self.postings.take(indices, mode="clip") - term_ids * self.size,
            self.size,
        )

    def previous_position(
        self, term_ids: np.ndarray, max_positions: np.ndarray
    ) -> np.ndarray:
        """Return each term's last position at or before ``max_positions``, or a negative value if there is none."""
        indices = (
            np.searchsorted(
                self.postings, term_ids * self.size + max_positions, side="right"
            )
            - 1
        )
        return np.where(indices >= 0, self.postings[indices] - term_ids * self.size, -1)


def _search_segments(
    batches: Iterator[pa.RecordBatch], windows: _QueryWindows, max_gap: int
) -> Iterator[pa.RecordBatch]:
    for segment in (
        _Segment(batch.slice(row, 1)) for batch in batches for row in range(len(batch))
    ):
        segment_term_ids = (
            pc.index_in(windows.terms, segment.terms)
            .fill_null(-1)
            .to_numpy()
            .astype(np.int64)
        )
        for rows in windows.by_length:
            rows = rows[(segment_term_ids >= 0)[rows[:, 1:]].all(axis=1)]
            phrases = segment_term_ids[rows[:, 1:]]
            for phrase_ids, start, end in _find_phrase_matches(
                segment, phrases, max_gap
            ):
                is_exact = end - start == phrases.shape[1]
                group_keys, start, end = _merge_overlapping_spans(
                    2 * rows[phrase_ids, 0] + is_exact, start, end, segment.size
                )
                doc_indices = segment.document_at(start)
                doc_starts = segment.bounds[doc_indices]
                yield pa.record_batch(
                    {
                        **{
                            name: segment.documents[name].take(doc_indices)
                            for name in DOCUMENT_KEY_COLUMNS
                        },
                        "item_id": windows.item_ids.take(group_keys // 2),
                        "start_word": start - doc_starts,
                        "end_word": end - doc_starts,
                        "is_exact": group_keys % 2 == 1,
                    }
                )


def _find_phrase_matches(
    segment: _Segment, phrases: np.ndarray, max_gap: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of (phrase id, start, end) for matches that lie within a single document.

    Candidate starts are the postings of a phrase's rarest term minus that term's offset in the phrase. They are
    intersected with the shifted postings of the other terms, rarest first, so long posting lists are only probed.
    """
    term_frequencies = np.diff(segment.list_bounds)
    offsets = np.argsort(term_frequencies[phrases], axis=1)
    term_ids = np.take_along_axis(phrases, offsets, axis=1)
    for batch_slice in slice_by_size(
        term_frequencies[term_ids[:, 0]], _CANDIDATE_BATCH_SIZE
    ):
        phrase_ids, indices = expand_group_indices(
            term_frequencies[term_ids[batch_slice, 0]]
        )
        phrase_ids += batch_slice.start
        start = (
            segment.postings[segment.list_bounds[term_ids[phrase_ids, 0]] + indices]
            % segment.size
            - offsets[phrase_ids, 0]
        )
        for rank in range(1, phrases.shape[1]):
            expected = start + offsets[phrase_ids, rank]
            has_term = (
                segment.next_position(term_ids[phrase_ids, rank], expected - max_gap)
                <= expected + max_gap
            )
            phrase_ids = phrase_ids[has_term]
            start = start[has_term]
        end = start + phrases.shape[1]
        if max_gap:
            phrase_ids, start, end = _find_minimal_spans(
                segment, phrases, phrase_ids, start, offsets[phrase_ids, 0]
            )
        in_one_document = segment.document_at(start) == segment.document_at(end - 1)
        is_match = in_one_document & (end - start <= phrases.shape[1] + max_gap)
        if is_match.any():
            yield phrase_ids[is_match], start[is_match], end[is_match]


def _find_minimal_spans(
    segment: _Segment,
    phrases: np.ndarray,
    phrase_ids: np.ndarray,
    start: np.ndarray,
    anchor: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the minimal spans containing a phrase's terms in order, regardless of which term was the anchor."""
    length = phrases.shape[1]
    first = start + anchor
    for offset in reversed(range(length - 1)):
        first = np.where(
            offset < anchor,
            segment.previous_position(phrases[phrase_ids, offset], first - 1),
            first,
        )
    last = first
    for offset in range(1, length):
        last = segment.next_position(phrases[phrase_ids, offset], last + 1)
    in_bounds = (first >= 0) & (last < segment.size)
    phrase_ids = phrase_ids[in_bounds]
    last = last[in_bounds]
    first = last
    for offset in reversed(range(length - 1)):
        first = segment.previous_position(phrases[phrase_ids, offset], first - 1)
    return phrase_ids, first, last + 1


def _merge_overlapping_spans(
    group_keys: np.ndarray, start: np.ndarray, end: np.ndarray, size: int
) -> tuple[np.ndarray, ...]:
    """Merge overlapping spans per group key. Adjacent spans stay separate, as they may be in different documents."""
    order = np.lexsort([start, group_keys])
    group_keys = group_keys[order].astype(np.int64)
    start = start[order]
    end = end[order]
    running_max_end = np.maximum.accumulate(group_keys * size + end)
    first_indices = np.flatnonzero(
        group_keys * size + start >= np.concatenate([[0], running_max_end[:-1]])
    )
    return (
        group_keys[first_indices],
        start[first_indices],
        np.maximum.reduceat(end, first_indices),
    )
