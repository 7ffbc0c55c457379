"""SimHash near-duplicate detection (Charikar, "Similarity estimation techniques from rounding algorithms", 2002).

Texts are scanned once. Later stages operate on one row per distinct fingerprint, so exact duplicates add nothing
to the cost of the similarity search.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from reelmill.llm.corpus import (
    DOCUMENT_KEY_COLUMNS,
    DOCUMENT_KEY_SCHEMA,
    select_keyed_texts,
    semi_join_documents,
    anti_join_documents,
)
from reelmill.llm.pivot_join import find_spanning_edges
from reelmill.operators.components import connected_components
from reelmill.operators.lookup import LookupTable
from reelmill.operators.staging import checkpointed, written

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Compute the 64-bit SimHash of UTF-8 text. A bit is set if it is set in over half the shingles' XXH64 hashes.

    Text is ASCII-lowercased and split on ASCII whitespace. Shingles are space-joined word n-grams, weighted by
    frequency. Text with fewer than ``shingle_words`` words forms a single shingle, and text with no words returns 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingle_size = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(shingle_size)))
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED))
    num_shingles = len(words) - shingle_size + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, num_shingles, _SHINGLE_BATCH_SIZE):
        batch = np.fromiter(
            hashes, "<u8", min(_SHINGLE_BATCH_SIZE, num_shingles - start)
        )
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles, bitorder="little").tobytes(),
        "little",
    )


def compute_fingerprints(documents: DataFrame, *, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``fingerprint`` (the ``simhash`` as a signed integer) for each row."""
    compute = partial(_fingerprint_batches, shingle_words=shingle_words)
    return select_keyed_texts(documents).mapInArrow(
        compute, f"{DOCUMENT_KEY_SCHEMA}, fingerprint bigint"
    )


def group_near_duplicates(
    documents: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    cell_size: int = 512,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row: the columns of ``compute_fingerprints``; ``component_id``, the smallest id in
    the group; ``group_size``, the group's row count; and ``is_first``, whether this is the document with that id.
    Null and blank texts have fingerprint 0 and are grouped like any other. Null ids sort last.
    """
    sort_key = struct(col("doc_id").isNull().alias("lacks_id"), *DOCUMENT_KEY_COLUMNS)
    fingerprints = written(compute_fingerprints(documents, shingle_words=shingle_words))
    distinct_df = written(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("rows")
        )
    )

    components = connected_components(
        find_spanning_edges(distinct_df, max_distance, cell_size=cell_size)
    )
    labelled_df = LookupTable(
        components.toDF("fingerprint", "component"), ["fingerprint"]
    ).join_onto(distinct_df, "left")
    duplicates = labelled_df.where(col("component").isNotNull() | (col("rows") > 1))
    duplicates = checkpointed(
        duplicates.withColumn("component", coalesce("component", "fingerprint"))
    )
    groups = duplicates.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("group_size")
    )
    fingerprint_groups = LookupTable(groups, ["component"]).join_onto(
        duplicates.select("fingerprint", "component")
    )

    canonical_key = coalesce("first", sort_key)
    return (
        LookupTable(fingerprint_groups.drop("component"), ["fingerprint"])
        .join_onto(fingerprints, "left")
        .select(
            *DOCUMENT_KEY_COLUMNS,
            "fingerprint",
            canonical_key["doc_id"].alias("component_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            (canonical_key == sort_key).alias("is_first"),
        )
    )


def drop_near_duplicates(
    documents: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each group found by ``group_near_duplicates``.

    If several rows share that id and text, an arbitrary one is kept.
    """
    groups = group_near_duplicates(
        documents, shingle_words=shingle_words, max_distance=max_distance
    )
    key_counts = (
        groups.where(col("group_size") > 1)
        .groupBy(*DOCUMENT_KEY_COLUMNS, "is_first")
        .count()
    )
    duplicate_keys = checkpointed(
        key_counts.where(~col("is_first") | (col("count") > 1))
    )
    unique_df = anti_join_documents(documents, duplicate_keys)
    repeated_canonical_keys = duplicate_keys.where("is_first")
    if repeated_canonical_keys.isEmpty():
        return unique_df
    return unique_df.union(
        semi_join_documents(documents, repeated_canonical_keys).dropDuplicates(
            ["doc_id", "text"]
        )
    )


def _fingerprint_batches(
    batches: Iterator[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        hashes = [
            simhash(text.as_py() or b"", shingle_words)
            for text in batch["text"].cast(pa.large_binary())
        ]
        yield batch.select(DOCUMENT_KEY_COLUMNS).append_column(
            "fingerprint", pa.array(np.array(hashes, np.uint64).view(np.int64))
        )
