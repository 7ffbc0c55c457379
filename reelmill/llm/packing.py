"""Pack tokenized documents into fixed-length sequences with little padding and few document splits.

Spark computes a histogram of chunk lengths, which has at most one row per length. ``bin_slack`` turns it into a
packing plan for the whole corpus. Each chunk is then assigned a slot in the plan based on its rank among chunks
of the same length.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    inline,
    lit,
    pmod,
    row_number,
    rpad,
    sort_array,
    struct,
    substring,
    xxhash64,
)

from reelmill.llm.bin_slack import PackingPattern, pack_bins
from reelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    document_join_key,
    semi_join_documents,
)
from reelmill.llm.tokens import ID_BYTES, Tokenizer, tokenize_documents
from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import written

_OUTPUT_COLUMNS = [
    "doc_id",
    "start",
    "length",
    "ids",
    "doc_tokens",
    "sequence_id",
    "offset",
]
_SLOT_COLUMNS = ["length", "first_rank", "end_rank", "first_position", "per_window"]
# Chunks of a frequent length are ranked in shards. The shard count is at most this value plus one per length.
_MAX_SHARDS = 1 << 16
_MIN_SHARD_ROWS = 100
# The high bytes of token ids are mostly zero, which only a codec with entropy coding can exploit.
_WRITE_OPTIONS = {"compression": "zstd"}


def pack_documents(
    documents: DataFrame,
    tokenizer: Tokenizer,
    *,
    capacity: int = 4096,
    max_slack: int = 16,
    keep: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    Returns one row per chunk: ``doc_id``; the chunk's ``start`` in the document, ``length`` and ``ids``;
    ``doc_tokens``; and ``sequence_id`` and ``offset``, both contiguous from 0. ``keep`` transforms the binary token
    ids before they are written or shuffled, for callers that only need a reduced form such as a checksum.

    Documents are split only every ``capacity`` tokens, unless the final chunk cannot be packed into a sequence with
    at most ``max_slack`` padding. Such chunks are concatenated and split at sequence boundaries, so only the last
    sequence can exceed ``max_slack``. Set ``max_slack=capacity`` to disable these extra splits.

    Null or empty text produces only the end token. Duplicate rows are each packed. The result does not depend on
    input order or partitioning.
    """
    chunks = written(
        tokenize_documents(documents, tokenizer, capacity).withColumn(
            "ids", keep(col("ids"))
        ),
        _WRITE_OPTIONS,
    )
    length_counts = dict(chunks.groupBy("length").count().collect())
    patterns, leftover_counts = pack_bins(length_counts, capacity, max_slack)

    slots = _create_integer_df(
        chunks.sparkSession,
        [*_allocate_slots([*patterns, PackingPattern(leftover_counts, 1)], capacity)],
        _SLOT_COLUMNS,
    )
    relative_rank = col("rank") - col("first_rank")
    bin_idx, slot_idx = _divmod(relative_rank, col("per_window"))
    sequence_id, offset = _divmod(
        col("first_position") + bin_idx * capacity + slot_idx * col("length"),
        lit(capacity),
    )
    packed_df = (
        _rank_within_length(chunks, length_counts)
        .join(broadcast(slots), "length")
        .where((relative_rank >= 0) & (col("rank") < col("end_rank")))
        .select(
            *chunks.columns, sequence_id.alias("sequence_id"), offset.alias("offset")
        )
    )
    if sum(length * count for length, count in leftover_counts.items()) <= capacity:
        return packed_df.select(_OUTPUT_COLUMNS)

    packed_df = written(packed_df, _WRITE_OPTIONS)
    fits = col("offset") + col("length") <= capacity
    split_df = _split_overflowing_pieces(
        packed_df.where(~fits), documents, tokenizer, capacity
    ).withColumn("ids", keep(col("ids")))
    return packed_df.where(fits).select(_OUTPUT_COLUMNS).unionByName(split_df)


def assemble_sequences(
    chunks: DataFrame, *, capacity: int = 4096, padding_id: int = 0
) -> DataFrame:
    """Assemble packed chunks into training rows of ``sequence_id``, padded ``ids`` and chunk ``lengths``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "length", "ids")))
    ids = aggregate(col("pieces.ids"), lit(b""), lambda acc, x: concat(acc, x))
    padded_ids = rpad(
        ids, capacity * ID_BYTES, lit(padding_id.to_bytes(ID_BYTES, "little"))
    )
    sequences = chunks.groupBy("sequence_id").agg(sorted_chunks.alias("pieces"))
    return sequences.select(
        "sequence_id", padded_ids.alias("ids"), col("pieces.length").alias("lengths")
    )


def _allocate_slots(
    patterns: list[PackingPattern], capacity: int
) -> Iterator[tuple[int, ...]]:
    """Yield the rank range, global token offset and per-sequence count for each chunk length in each pattern."""
    next_rank, first_bin = Counter(), 0
    for length_counts, num_bins in patterns:
        position = first_bin * capacity
        for length, count in length_counts.items():
            yield length, next_rank[length], next_rank[
                length
            ] + num_bins * count, position, count
            next_rank[length] += num_bins * count
            position += length * count
        first_bin += num_bins


def _rank_within_length(chunks: DataFrame, length_counts: dict[int, int]) -> DataFrame:
    """Add each chunk's 0-based ``rank`` among chunks of the same length."""
    rows_per_shard = max(
        _MIN_SHARD_ROWS, ceil(sum(length_counts.values()) / _MAX_SHARDS)
    )
    shard_counts = [
        (length, ceil(count / rows_per_shard))
        for length, count in length_counts.items()
    ]
    sharded_df = chunks.join(
        broadcast(
            _create_integer_df(chunks.sparkSession, shard_counts, ["length", "shards"])
        ),
        "length",
    )
    sharded_df = sharded_df.withColumn(
        "shard", pmod(xxhash64(*DOCUMENT_KEY_COLUMNS, "start"), "shards")
    )

    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded_df.groupBy("length", "shard")
        .count()
        .select("length", "shard", rank_offset.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy(*DOCUMENT_KEY_COLUMNS, "start")
    )
    return sharded_df.join(broadcast(shard_offsets), ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )


def _split_overflowing_pieces(
    overflow_df: DataFrame, documents: DataFrame, tokenizer: Tokenizer, capacity: int
) -> DataFrame:
    """Split chunks in two where they cross a sequence boundary, re-tokenizing their documents to recover the ids."""
    source_df = semi_join_documents(
        documents.select("doc_id", "text"), overflow_df
    ).distinct()
    tokenized_df = tokenize_documents(source_df, tokenizer, capacity).select(
        document_join_key().alias("document"), "start", "ids"
    )
    lookup = LookupTable(
        overflow_df.drop("ids").withColumn("document", document_join_key()),
        ["document", "start"],
    )

    def slice_chunk(
        slice_start: Column, length: Column, sequence_id: Column, offset: Column
    ) -> Column:
        slice_ids = substring(
            "ids",
            (slice_start * ID_BYTES + 1).cast("int"),
            (length * ID_BYTES).cast("int"),
        )
        return struct(
            (col("start") + slice_start).alias("start"),
            length.alias("length"),
            slice_ids.alias("ids"),
            sequence_id.alias("sequence_id"),
            offset.alias("offset"),
        )

    zero = lit(0).cast("bigint")
    remaining_capacity = capacity - col("offset")
    head = slice_chunk(zero, remaining_capacity, col("sequence_id"), col("offset"))
    tail = slice_chunk(
        remaining_capacity,
        col("length") - remaining_capacity,
        col("sequence_id") + 1,
        zero,
    )
    return lookup.join_onto(tokenized_df, keys_from=lookup.table).select(
        "doc_id", "doc_tokens", inline(array(head, tail))
    )


def _divmod(dividend: Column, divisor: Column) -> tuple[Column, Column]:
    return call_function("div", dividend, divisor), dividend % divisor


def _create_integer_df(
    spark: SparkSession, rows: list[tuple[int, ...]], column_names: list[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(column_names)).T
    return spark.createDataFrame(pa.table(dict(zip(column_names, columns))))
