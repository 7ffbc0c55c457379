"""Window functions for skewed groups that may be too large for a single task."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    from_json,
    get,
    last,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType

from reelmill.operators.staging import checkpointed

_SLICE_COLUMN = "_slice"
_SAMPLES_PER_TASK = 100
_MICROSECOND_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into three steps, so a group can be split into consecutive slices."""

    summarize: Callable[[Column], Column]
    """Computes the partial aggregate of one slice, given the sort key."""
    carry: Callable[[Column, WindowSpec], Column]
    """Computes the value carried into a slice, given the partial aggregates and a window over the slices."""
    finish: Callable[[Column, WindowSpec], Column]
    """Computes a row's result, given the carry (null if there is none) and a window over the row's slice."""


def running_sum(value: Column) -> WindowMeasure:
    """Return a measure for the cumulative sum of a non-null value, including the current row."""
    return WindowMeasure(
        summarize=lambda _: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(
            _cumulative_window(window, -1)
        ),
        finish=lambda carry, window: F.sum(value).over(_cumulative_window(window, 0))
        + coalesce(carry, lit(0)),
    )


def group_sum(value: Column) -> WindowMeasure:
    """Return a measure for the sum of a non-null value over the whole group."""
    return WindowMeasure(
        summarize=lambda _: F.sum(value),
        carry=lambda slice_sum, window: F.sum(slice_sum).over(
            _cumulative_window(window, Window.unboundedFollowing)
        ),
        finish=lambda carry, window: coalesce(
            carry,
            F.sum(value).over(_cumulative_window(window, Window.unboundedFollowing)),
        ),
    )


def last_before(value: Column) -> WindowMeasure:
    """Return a measure for the last non-null value in the group's preceding rows."""
    return WindowMeasure(
        summarize=lambda sort_key: max_by(value, when(value.isNotNull(), sort_key)),
        carry=lambda slice_last, window: last(slice_last, ignorenulls=True).over(
            _cumulative_window(window, -1)
        ),
        finish=lambda carry, window: coalesce(
            last(value, ignorenulls=True).over(_cumulative_window(window, -1)), carry
        ),
    )


def next_value(value: Column) -> WindowMeasure:
    """Return a measure for the ``lead`` of a non-null value. It is null for the group's last row."""
    return WindowMeasure(
        summarize=lambda sort_key: min_by(value, sort_key),
        carry=lambda slice_first, window: lead(slice_first).over(window),
        finish=lambda carry, window: coalesce(lead(value).over(window), carry),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Groups partitioned evenly in one shuffle: regular keys by hash, hot keys by range into consecutive slices.

    Windows are evaluated per slice and corrected with carries from the key's other slices. There are at most a few
    hot keys and carries per task, so they are broadcast. Hot keys and range boundaries are estimated from a
    sample and do not affect the result.
    """

    _sliced: DataFrame
    _key: str
    _order: Sequence[str]
    _hot_keys: Sequence[object]

    @classmethod
    def of(cls, df: DataFrame, key: str, order_by: Sequence[str]) -> OrderedGroups:
        """Group by a non-null ``key``. The ascending ``order_by`` columns must uniquely identify a row in its group."""
        df = checkpointed(df)
        sort_key = struct(key, *order_by)
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        sample = df.sample(
            min(1.0, num_partitions * _SAMPLES_PER_TASK / max(df.count(), 1)), seed=0
        ).repartition(1)
        sample = (
            sample.sortWithinPartitions(key, *order_by)
            .select(key, to_json(sort_key, _MICROSECOND_TIMESTAMP_OPTIONS))
            .collect()
        )
        key_counts = Counter(group_key for group_key, _ in sample)
        hot_keys = {
            group_key
            for group_key, count in key_counts.items()
            if count > max(1, len(sample) / num_partitions / 4)
        }

        partition_id = pmod(F.hash(key), lit(num_partitions))
        if hot_keys:
            hot_samples = [
                sort_key_json
                for group_key, sort_key_json in sample
                if group_key in hot_keys
            ]
            boundaries = ",".join(
                hot_samples[i * len(hot_samples) // num_partitions]
                for i in range(1, num_partitions)
            )
            boundaries = from_json(
                lit(f"[{boundaries}]"),
                ArrayType(df.select(key, *order_by).schema),
                _MICROSECOND_TIMESTAMP_OPTIONS,
            )
            partition_id = when(
                col(key).isin(hot_keys),
                _bisect_right(sort_key, boundaries, num_partitions),
            ).otherwise(partition_id)
        return cls(
            df.withColumn(_SLICE_COLUMN, partition_id).repartitionById(
                num_partitions, _SLICE_COLUMN
            ),
            key,
            order_by,
            list(hot_keys),
        )

    @property
    def rows(self) -> DataFrame:
        """The rows, with the measures added so far."""
        return self._sliced.drop(_SLICE_COLUMN)

    def where(self, condition: Column) -> OrderedGroups:
        """Filter the rows. Measures added afterwards are computed over the remaining rows only."""
        return replace(self, _sliced=self._sliced.where(condition))

    def with_measures(self, **measures: WindowMeasure) -> OrderedGroups:
        """Add one column per measure."""
        slice_window = Window.partitionBy(self._key, _SLICE_COLUMN).orderBy(
            *self._order
        )
        measure_cols = [
            measure.finish(col(f"_{name}"), slice_window).alias(name)
            for name, measure in measures.items()
        ]
        with_carries = self._sliced.join(
            broadcast(self._carries(measures)), [self._key, _SLICE_COLUMN], "left"
        )
        return replace(
            self, _sliced=with_carries.select(*self._sliced.columns, *measure_cols)
        )

    def _carries(self, measures: Mapping[str, WindowMeasure]) -> DataFrame:
        sort_key = struct(*self._order)
        partial_aggs = (
            self._sliced.where(col(self._key).isin(list(self._hot_keys)))
            .groupBy(self._key, _SLICE_COLUMN)
            .agg(
                *[
                    measure.summarize(sort_key).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )
        key_window = Window.partitionBy(self._key).orderBy(_SLICE_COLUMN)
        carry_cols = [
            measure.carry(col(name), key_window).alias(f"_{name}")
            for name, measure in measures.items()
        ]
        return partial_aggs.select(self._key, _SLICE_COLUMN, *carry_cols)


def _bisect_right(value: Column, boundaries: Column, limit: int) -> Column:
    """Count the ascending ``boundaries`` that are <= ``value`` by binary search. There must be fewer than ``limit``."""
    strides = lit([1 << power for power in reversed(range(limit.bit_length()))])

    def advance(index: Column, stride: Column) -> Column:
        return when(
            get(boundaries, index + stride - 1) <= value, index + stride
        ).otherwise(index)

    return aggregate(strides, lit(0), advance)


def _cumulative_window(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)
