"""Exact similarity self-join for an edit distance of at most one."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    bit_xor,
    ceil,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    inline,
    least,
    left,
    lit,
    monotonically_increasing_id,
    overlay,
    pmod,
    posexplode,
    right,
    sequence,
    split,
    struct,
    when,
    xxhash64,
)

from reelmill.operators.lookup import LookupTable
from reelmill.operators.ranking import get_top_n_per_group
from reelmill.operators.staging import checkpointed

# Pairwise comparison is quadratic in both group size and text length, so both are capped.
_MAX_GROUP_SIZE = 100
_MAX_TEXT_LENGTH = 200

_BLOCKING_KEYS = ["scope", "is_start", "half"]


def pairs_within_one_edit(records: DataFrame, block_size: int = 500) -> DataFrame:
    """Return all record pairs in the same ``scope`` whose ``text`` differs by at most one code point edit.

    ``records`` must have a unique ``id``, a ``scope`` and a non-empty ``text``, and is scanned several times. The
    result has columns ``id_a``, ``id_b``, ``scope`` and ``distance``, with ``id_a < id_b``.

    Matching runs on distinct texts, which are then joined back to their records, so records are never compared
    directly. Records with the same text are salted into blocks of about ``block_size``, which spreads the pairs
    of a very frequent text across many tasks.
    """
    records = records.dropna(subset=["scope", "text"])
    side_structs = [
        struct(
            col(f"text_{side}").alias("text"),
            ceil(col(f"records_{side}") / block_size).alias("blocks"),
        )
        for side in "ab"
    ]
    text_pairs = checkpointed(
        _find_similar_texts(records)
        .select(
            "scope", least(*side_structs).alias("a"), greatest(*side_structs).alias("b")
        )
        .selectExpr(
            "scope",
            "a.text AS text_a",
            "a.blocks AS blocks_a",
            "b.text AS text_b",
            "b.blocks AS blocks_b",
        )
        .distinct()
        .withColumn("distance", (col("text_a") != col("text_b")).cast("int"))
    )

    matched_texts = text_pairs.selectExpr(
        "scope", "stack(2, text_a, blocks_a, text_b, blocks_b) AS (text, blocks)"
    ).distinct()
    salted_records = checkpointed(
        LookupTable(matched_texts, ["scope", "text"])
        .join_onto(records)
        .select(
            "scope", "text", pmod(xxhash64("id"), col("blocks")).alias("block"), "id"
        )
    )
    record_pairs = _join_members(
        _join_members(text_pairs, salted_records, "a"), salted_records, "b"
    )
    return record_pairs.where(
        (col("distance") == 1) | (col("id_a") < col("id_b"))
    ).select(
        least("id_a", "id_b").alias("id_a"),
        greatest("id_a", "id_b").alias("id_b"),
        "scope",
        "distance",
    )


def _find_similar_texts(records: DataFrame) -> DataFrame:
    """Return text pairs one edit apart, plus a self-pair for each duplicated text, with their record counts.

    Texts are blocked on their prefix or suffix half and compared directly, which shuffles each text two or three
    times. Long texts and texts in oversized groups are matched by deletion variants instead, at one row per
    character. A pair may appear more than once and in either order.
    """
    halves = _explode_halves(records.where(F.length("text") <= _MAX_TEXT_LENGTH))
    # One row over the limit is enough to detect an oversized group without collecting a hot key in one task.
    groups = checkpointed(
        get_top_n_per_group(
            halves, _BLOCKING_KEYS, ["rest"], _MAX_GROUP_SIZE + 1, "rank"
        )
        .withColumn(
            "rests", collect_list("rest").over(Window.partitionBy(_BLOCKING_KEYS))
        )
        .where((col("rank") == 1) & (F.size("rests") > 1))
        .select(*_BLOCKING_KEYS, "rests")
    )
    is_oversized = F.size("rests") > _MAX_GROUP_SIZE
    hot_key_rows = LookupTable(
        groups.where(is_oversized).select(_BLOCKING_KEYS), _BLOCKING_KEYS
    ).join_onto(halves, "semi")
    # Texts exactly at the length limit go through both paths, since their matches may be shorter or longer.
    long_records = records.where(F.length("text") >= _MAX_TEXT_LENGTH)
    fallback_texts = checkpointed(
        _count_records_by_text(hot_key_rows, _BLOCKING_KEYS)
        .unionByName(_count_records_by_text(long_records, ["scope"]))
        .distinct()
        .sortWithinPartitions("text", "scope")
        .withColumn("spelling", monotonically_increasing_id())
    )
    matches = _match_within_groups(groups.where(~is_oversized)).unionByName(
        _match_by_deletion_variants(fallback_texts)
    )
    self_pairs = fallback_texts.selectExpr(
        "scope",
        *[f"{name} AS {name}_{side}" for name in ("text", "records") for side in "ab"],
    )
    return matches.unionByName(self_pairs).where("text_a != text_b OR records_a > 1")


def _count_records_by_text(df: DataFrame, keys: list[str]) -> DataFrame:
    """Count the ``records`` for each text. Each record must appear only once per value of ``keys``."""
    return (
        df.groupBy(*keys, "text")
        .agg(count("*").alias("records"))
        .select("scope", "text", "records")
    )


def _explode_halves(records: DataFrame) -> DataFrame:
    """Explode each record into its blocking prefixes and suffixes (``half``) and the remaining text (``rest``).

    A single edit leaves either the first or the second half of the shorter text intact. Each text is therefore
    split using the half sizes for its own length and for one character less, unless no text is that short.
    """
    text, length = col("text"), F.length("text")

    def split_text(size: Column, is_start: bool) -> Column:
        take_half, take_rest = (left, right) if is_start else (right, left)
        parts = take_half(text, size).alias("half"), take_rest(
            text, length - size
        ).alias("rest")
        return struct(lit(is_start).alias("is_start"), *parts)

    lengths = (length, greatest(length - 1, lit(records.agg(F.min(length)).first()[0])))
    sizes = [_half_sizes(size) for size in lengths]
    prefixes = [split_text(prefix_size, is_start=True) for prefix_size, _ in sizes]
    suffixes = [split_text(suffix_size, is_start=False) for _, suffix_size in sizes]
    return records.select("*", inline(array_distinct(array(*prefixes, *suffixes))))


def _half_sizes(length: Column) -> tuple[Column, Column]:
    """Return the prefix and suffix sizes for a text length. Any non-overlapping sizes would be correct.

    For lengths of four or more, both are rounded to even numbers. An odd-length text then has the same half sizes
    as a text one character shorter, which avoids a third row.
    """
    prefix_size = when(length < 4, floor(length / 2)).otherwise(
        2 * floor((length + 2) / 4)
    )
    suffix_size = when(length < 4, ceil(length / 2)).otherwise(2 * floor(length / 4))
    return prefix_size, suffix_size


def _match_within_groups(groups: DataFrame) -> DataFrame:
    """Pair the texts in each group whose ``rests`` are within one edit. Groups must contain all their records."""
    pairs = (
        groups.withColumn("different", array_distinct("rests"))
        .withColumn("rest_a", explode("different"))
        .withColumn("rest_b", explode("different"))
        .where("rest_a <= rest_b AND levenshtein(rest_a, rest_b, 1) >= 0")
    )
    return pairs.selectExpr(
        "scope",
        *[
            f"if(is_start, half || rest_{side}, rest_{side} || half) AS text_{side}"
            for side in "ab"
        ],
        *[
            f"size(rests) - size(array_remove(rests, rest_{side})) AS records_{side}"
            for side in "ab"
        ],
    )


def _match_by_deletion_variants(distinct_texts: DataFrame) -> DataFrame:
    """Match texts on their single-character deletions. Two texts differ by a substitution if deleting the same
    position from both makes them equal, and by an insertion if deleting a character from one gives the other.
    """
    # Distinct texts share a variant only when they are similar, so a frequent text does not cause skew here.
    variants = _hash_deletion_variants(distinct_texts).withColumn(
        "sharers", count("*").over(Window.partitionBy("key"))
    )
    shared_variants = checkpointed(variants.where(col("sharers") > 1).drop("sharers"))
    position = col("position")
    deletions_a = shared_variants.where(position.isNotNull()).withColumnRenamed(
        "spelling", "spelling_a"
    )
    variants_b = shared_variants.withColumnRenamed("spelling", "spelling_b")

    # Force a sort-merge join: the planner ignores exploded rows in its size estimate and would broadcast them.
    substitutions = deletions_a.join(
        variants_b.hint("merge"), ["key", "position"]
    ).where("spelling_a < spelling_b")
    insertions = deletions_a.join(
        variants_b.where(position.isNull()).drop("position").hint("merge"), "key"
    )
    candidates = (
        substitutions.unionByName(insertions)
        .groupBy("spelling_a", "spelling_b")
        .agg(F.min(position).alias("position"))
    )

    # Compare the actual texts to rule out hash collisions.
    variant_text_a, variant_text_b = (
        overlay(text_col, lit(""), position + 1, 1) for text_col in ("text_a", "text_b")
    )
    return (
        candidates.join(_suffix_columns(distinct_texts, "a"), "spelling_a")
        .join(_suffix_columns(distinct_texts, "b"), "spelling_b")
        .where(
            (col("scope_a") == col("scope_b"))
            & ((variant_text_a == variant_text_b) | (variant_text_a == col("text_b")))
        )
        .selectExpr("scope_a AS scope", "text_a", "text_b", "records_a", "records_b")
    )


def _hash_deletion_variants(distinct_texts: DataFrame) -> DataFrame:
    """Compute a hash ``key`` for each text with each ``position`` deleted, and for the full text (null position).

    Uses Zobrist hashing: a text's hash is the XOR of its (index, character) hashes. Deleting a character shifts
    the following ones left by one, so cumulative XORs produce all keys for a text in linear time.
    """
    index = col("index")
    character = col("character")
    chars_with_sentinel = array_append(split("text", ""), lit(None).cast("string"))
    char_hash, shifted_hash = (
        when(character.isNull(), 0).otherwise(xxhash64(pos, character))
        for pos in (index, index - 1)
    )
    window = Window.partitionBy("spelling").orderBy(index)
    shifted_xor = bit_xor(shifted_hash).over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    prefix_correction = bit_xor(shifted_hash.bitwiseXOR(char_hash)).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )
    key = xxhash64(
        "scope", shifted_xor.bitwiseXOR(prefix_correction).bitwiseXOR(char_hash)
    )
    return (
        _repartition_by(distinct_texts, "spelling")
        .select(
            "spelling",
            "scope",
            posexplode(chars_with_sentinel).alias("index", "character"),
        )
        .select(
            key.alias("key"),
            when(character.isNotNull(), index).alias("position"),
            "spelling",
        )
    )


def _join_members(
    text_pairs: DataFrame, salted_records: DataFrame, side: str
) -> DataFrame:
    """Join one ``side`` of each text pair to its records, giving one row per pair and record."""
    join_keys = ["scope", f"text_{side}", f"block_{side}"]
    salted_pairs = text_pairs.withColumn(
        f"block_{side}", explode(sequence(lit(0), col(f"blocks_{side}") - 1))
    )
    return _repartition_by(salted_pairs, *join_keys).join(
        _suffix_columns(salted_records, side).withColumnRenamed(
            f"scope_{side}", "scope"
        ),
        join_keys,
    )


def _repartition_by(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` with an explicit count, so AQE does not coalesce partitions that grow in the next step."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def _suffix_columns(df: DataFrame, side: str) -> DataFrame:
    return df.toDF(*[f"{name}_{side}" for name in df.columns])
