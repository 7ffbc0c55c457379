"""Passage-level deduplication using digests of content-defined chunks.

Among chunks with the same digest, the first by document id and position is the original and the rest are copies.
Short chunks repeat by chance, so only runs of repeated chunks count. A detected passage may miss part of a chunk
or two at each end. Detection does not shuffle any text. It also avoids skew: copies within a sub-batch are flagged
locally and salted across tasks, so a very frequent chunk sends only one row per sub-batch to its digest's task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    make_valid_utf8,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from reelmill.llm.batches import (
    sizes_to_offsets,
    flatten_to_bytes,
    to_binary_array,
    split_batches,
)
from reelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    document_join_key,
    replace_spans,
)
from reelmill.llm.gear_chunks import find_chunk_boundaries
from reelmill.operators.lookup import LookupTable

_CHUNK_SCHEMA = (
    f"{DOCUMENT_KEY_SCHEMA}, start int, end int, digest_high bigint, digest_low bigint, "
    "recurs_in_slab boolean, copied_in_slab boolean"
)


def remove_repeated_passages(
    documents: DataFrame,
    *,
    stretch_bytes: int = 48,
    min_chunk_bytes: int = 16,
    min_passage_chars: int = 100,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``text``, removing passages seen earlier in the same or another document.

    ``removed`` lists the removed passages, and ``repeated`` lists all passages that occur more than once, including
    originals. Both use ``start`` and exclusive ``end`` code point offsets into the original text. A passage is a run
    of chunks covering at least ``min_passage_chars``; chunks are about three quarters of ``stretch_bytes`` long.

    Null and empty texts are unchanged. Rows with the same id and text are treated as one document and get the
    same result. Null ids sort first.
    """
    texts = select_keyed_texts(documents)
    chunk_fn = partial(_chunk_batches, stretch=stretch_bytes, min_bytes=min_chunk_bytes)
    # Sorting puts originals before their copies in each sub-batch and keeps sub-batches deterministic on task retries.
    sorted_texts = texts.sortWithinPartitions(*DOCUMENT_KEY_COLUMNS).withColumn(
        "text", make_valid_utf8("text")
    )
    chunks = sorted_texts.mapInArrow(chunk_fn, _CHUNK_SCHEMA)
    sorted_chunks = sort_array(collect_set(struct("start", "end", "is_copy"))).alias(
        "chunks"
    )
    passages = (
        _find_duplicate_chunks(chunks)
        .groupBy(document_join_key().alias("document"))
        .agg(sorted_chunks)
        .select(
            "document",
            _runs(col("chunks"), min_passage_chars).alias("repeated"),
            _runs(
                F.filter("chunks", lambda chunk: chunk.is_copy), min_passage_chars
            ).alias("removed"),
        )
    )
    lookup = LookupTable(passages.where(size("repeated") > 0), ["document"])
    return lookup.join_onto(
        texts.withColumn("document", document_join_key()),
        "left",
        keys_from=lookup.table,
    ).select(
        "doc_id",
        replace_spans(col("text"), col("removed"), "").alias("text"),
        *[coalesce(name, array()).alias(name) for name in ("repeated", "removed")],
    )


def _find_duplicate_chunks(chunks: DataFrame) -> DataFrame:
    """Return chunks whose digest occurs at multiple positions, setting ``is_copy`` on all but the first."""
    position = struct(*DOCUMENT_KEY_COLUMNS, "start")
    salt = when(
        col("copied_in_slab"), xxhash64(*DOCUMENT_KEY_COLUMNS, "start")
    ).otherwise(0)
    digest_window = Window.partitionBy("digest_high", "digest_low", "salt")
    first_position = F.min(position).over(digest_window)
    last_position = F.max(position).over(digest_window)
    flagged_chunks = chunks.withColumn("salt", salt).select(
        *DOCUMENT_KEY_COLUMNS,
        "start",
        "end",
        (col("recurs_in_slab") | (first_position != last_position)).alias("recurs"),
        (col("copied_in_slab") | (position != first_position)).alias("is_copy"),
    )
    return flagged_chunks.where("recurs")


def _runs(chunks: Column, min_chars: int) -> Column:
    """Merge sorted, contiguous chunks into spans and keep those at least ``min_chars`` long."""
    starts, ends = chunks["start"], chunks["end"]
    spans = zip_with(
        array_except(starts, ends),
        array_except(ends, starts),
        lambda start, end: struct(start.alias("start"), end.alias("end")),
    )
    return F.filter(spans, lambda span: span.end - span.start >= min_chars)


def _chunk_batches(
    batches: Iterator[pa.RecordBatch], stretch: int, min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for sub_batch in split_batches(batches):
        sub_batch = _drop_consecutive_duplicates(sub_batch)
        data, text_bounds = flatten_to_bytes(sub_batch["text"])
        if not len(data):
            continue
        chunk_bounds = find_chunk_boundaries(data, text_bounds, stretch, min_bytes)
        rows = np.searchsorted(text_bounds, chunk_bounds[:-1], side="right") - 1
        char_offsets = sizes_to_offsets(
            np.add.reduceat(data & 0xC0 != 0x80, chunk_bounds[:-1], dtype=np.int32)
        )
        text_char_offsets = char_offsets[np.searchsorted(chunk_bounds, text_bounds)]

        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        chunk_ids = chunks.indices.to_numpy()
        occurrences = np.bincount(chunk_ids)
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest, chunks.dictionary.to_numpy(zero_copy_only=False)
            )
        )
        digest_high, digest_low = np.frombuffer(digests, "<i8").reshape(-1, 2).T
        # Chunk ids follow first-occurrence order. Copies need no digest, so adjacent copies are merged into one row.
        is_copy = np.diff(np.maximum.accumulate(chunk_ids), prepend=-1) == 0
        run_starts = np.flatnonzero(
            np.append(True, ~is_copy[1:] | ~is_copy[:-1] | (rows[1:] != rows[:-1]))
        )
        rows, chunk_ids, run_ends = (
            rows[run_starts],
            chunk_ids[run_starts],
            np.append(run_starts[1:], len(chunk_ids)),
        )
        yield pa.record_batch(
            {
                **{name: sub_batch[name].take(rows) for name in DOCUMENT_KEY_COLUMNS},
                "start": (char_offsets[run_starts] - text_char_offsets[rows]).astype(
                    np.int32
                ),
                "end": (char_offsets[run_ends] - text_char_offsets[rows]).astype(
                    np.int32
                ),
                "digest_high": digest_high[chunk_ids],
                "digest_low": digest_low[chunk_ids],
                "recurs_in_slab": occurrences[chunk_ids] > 1,
                "copied_in_slab": is_copy[run_starts],
            }
        )


def _drop_consecutive_duplicates(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = [*zip(*(batch[name].to_pylist() for name in DOCUMENT_KEY_COLUMNS))]
    return batch.filter(
        pa.array(
            [key != previous_key for key, previous_key in zip(keys, [None, *keys])]
        )
    )
