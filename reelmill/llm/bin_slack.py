"""Minimum bin slack packing over a histogram of item lengths.

Each bin takes the longest remaining item, then the multiset of remaining lengths that minimizes slack
(Gupta and Ho, 1999; Fleszar and Hindi, 2002). A pattern is repeated while enough items remain, which at least
halves the count of one of its lengths. Runtime therefore depends on the capacity rather than the number of items.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple


class PackingPattern(NamedTuple):
    """Item counts by length for one bin (``pieces``) and the number of bins that use this pattern (``windows``)."""

    pieces: dict[int, int]
    windows: int


def solve_subset_sum(
    length_counts: Iterable[tuple[int, int]], capacity: int
) -> Counter:
    """Given (length, count) pairs, return the multiset of lengths with the largest sum not exceeding ``capacity``.

    Uses a bitset in which bit s marks sum s as reachable. Each count is binary-split into groups of 1, 2, 4, ...,
    which can combine to form any smaller count. Ties are broken in favor of the earliest pairs.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in length_counts:
        count = min(count, capacity // length)
        group_size = 1
        while count:
            history.append((length, group_size, reachable))
            reachable |= (reachable << length * group_size) & capacity_mask
            count -= group_size
            group_size = min(2 * group_size, count)
        if reachable >> capacity:
            break

    selected = Counter()
    total = reachable.bit_length() - 1
    for length, group_size, reachable_before in reversed(history):
        if not (reachable_before >> total) & 1:
            selected[length] += group_size
            total -= length * group_size
    return selected


def pack_bins(
    counts: Mapping[int, int], capacity: int, max_slack: int
) -> tuple[list[PackingPattern], dict[int, int]]:
    """Return packing patterns with at most ``max_slack`` unused capacity, and the counts of unplaced items by length."""
    remaining = dict(counts)
    lengths = sorted(length for length, count in remaining.items() if count)
    patterns, unplaced = [], {}
    while lengths:
        longest = lengths[-1]
        candidates = (
            lengths[idx]
            for idx in reversed(range(bisect_right(lengths, capacity - longest)))
        )
        selected = solve_subset_sum(
            (
                (length, remaining[length] - (length == longest))
                for length in candidates
            ),
            capacity - longest,
        )
        bin_items = Counter([longest]) + selected
        if capacity - sum(bin_items.elements()) > max_slack:
            unplaced[longest] = remaining[lengths.pop()]
            continue
        num_bins = min(
            remaining[length] // count for length, count in bin_items.items()
        )
        patterns.append(PackingPattern(dict(bin_items), num_bins))
        for length, count in bin_items.items():
            remaining[length] -= num_bins * count
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
    return patterns, unplaced
