"""Join a lookup table of unknown size to a DataFrame whose join keys may be heavily skewed."""

import re
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import NumericType

from reelmill.operators.staging import checkpointed

BROADCAST_BYTES_SETTING = "spark.reelmill.broadcastBytes"
ROWS_PER_TASK_SETTING = "spark.reelmill.hotKeyRowsPerTask"

_DEFAULT_BROADCAST_BYTES = 64 << 20
_DEFAULT_ROWS_PER_TASK = 1_000_000
_MAX_HOT_KEYS = 10_000
_SAMPLES_PER_TASK = 100
_FIELD_BYTES = 16
_UNHASHABLE_TYPES = re.compile("map<|variant")


class LookupTable:
    """A lookup table with one or a few rows per key, checkpointed and sized on creation.

    A small table is broadcast, which avoids shuffling the other side of the join.
    A larger one uses a shuffle join that salts hot keys to spread their rows across several tasks. Spark's
    built-in skew handling is not sufficient because it skips joins adjacent to an aggregation on the same keys.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = checkpointed(table)
        self.keys = list(keys)
        self.row_count, size_bytes = _estimate_size(self.table)
        self._is_small = size_bytes <= _get_int_setting(
            table, BROADCAST_BYTES_SETTING, _DEFAULT_BROADCAST_BYTES
        )

    def join_onto(
        self, df: DataFrame, how: str = "inner", keys_from: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` with the lookup table; ``how`` is 'inner', 'left', 'semi' or 'anti'.

        The salt is a hash of the row, so rows with the same key should differ, for example by an ID. A row
        with a null join key never matches and may go to any task. Detecting hot keys requires a pass over the
        keys of ``df``; if those are expensive to compute, pass a cheaper DataFrame with the same keys as ``keys_from``.
        """
        if self._is_small:
            return df.join(broadcast(self.table), self.keys, how)
        hot_keys = broadcast(self._hot_keys(df if keys_from is None else keys_from))
        num_salts = coalesce("_tasks", lit(1))
        row_hash = _content_hash(df)
        salt = when(self._has_key(), pmod(row_hash, num_salts)).otherwise(row_hash)
        all_salts = explode(sequence(lit(0), num_salts - 1))
        salted_df = (
            df.join(hot_keys, self.keys, "left")
            .withColumn("_task", salt)
            .drop("_tasks")
        )
        replicated_table = (
            self.table.join(hot_keys, self.keys, "left")
            .withColumn("_task", all_salts)
            .drop("_tasks")
        )
        return salted_df.join(
            replicated_table.hint("merge"), [*self.keys, "_task"], how
        ).drop("_task")

    def _has_key(self) -> Column:
        return reduce(and_, (col(key).isNotNull() for key in self.keys))

    def _hot_keys(self, df: DataFrame) -> DataFrame:
        """Return the keys that need multiple ``_tasks``. Each holds a minimum share of the rows, so few can exist.

        Row counts are estimated from a sample, which avoids shuffling all keys and does not affect the join result.
        """
        rows_per_task = _get_int_setting(
            df, ROWS_PER_TASK_SETTING, _DEFAULT_ROWS_PER_TASK
        )
        sample_fraction = min(1.0, _SAMPLES_PER_TASK / rows_per_task)
        sampled_keys = (
            df.select(*self.keys).where(self._has_key()).sample(sample_fraction, seed=0)
        )
        key_counts = sampled_keys.groupBy(*self.keys).agg(
            (count("*") / sample_fraction).alias("_rows")
        )
        hot_keys = checkpointed(key_counts.where(col("_rows") > rows_per_task))
        rows_per_task = max(
            rows_per_task,
            (hot_keys.agg(F.sum("_rows")).first()[0] or 0) // _MAX_HOT_KEYS,
        )
        return hot_keys.select(
            *self.keys, ceil(col("_rows") / rows_per_task).alias("_tasks")
        ).where("_tasks > 1")


@contextmanager
def broadcasts_up_to(spark: SparkSession, size: int) -> Iterator[None]:
    """Cap the session's broadcast threshold at ``size`` bytes for any ``LookupTable`` created in this context."""
    previous_threshold = spark.conf.get(
        BROADCAST_BYTES_SETTING, str(_DEFAULT_BROADCAST_BYTES)
    )
    spark.conf.set(BROADCAST_BYTES_SETTING, min(size, int(previous_threshold)))
    try:
        yield
    finally:
        spark.conf.set(BROADCAST_BYTES_SETTING, previous_threshold)


def _content_hash(df: DataFrame) -> Column:
    """Hash each row. Spark cannot hash maps or variants, so columns containing them are cast to string first."""
    return xxhash64(
        *[
            col(name).cast("string") if _UNHASHABLE_TYPES.search(dtype) else name
            for name, dtype in df.dtypes
        ]
    )


def _estimate_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and the estimated in-memory size in bytes."""
    row_bytes = lit(_FIELD_BYTES * len(table.columns)).cast("bigint")
    for field in table.schema:
        if not isinstance(field.dataType, NumericType):
            row_bytes += coalesce(octet_length(col(field.name).cast("string")), lit(0))
    row_count, size_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


def _get_int_setting(df: DataFrame, name: str, default: int) -> int:
    return int(df.sparkSession.conf.get(name, str(default)))
