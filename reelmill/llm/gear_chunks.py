"""Content-defined chunking with the gear rolling hash (Xia et al., "Ddelta", 2014).

For each byte, the hash is shifted by one bit and a random value is added, so it depends only on the last 16 bytes.
Chunk boundaries are placed where the hash is the minimum of a sliding window. Unlike a fixed-mask test, this finds
a boundary in every window, so the boundaries of two texts resynchronize within a bounded distance of any insertion.
"""

import numpy as np
import xxhash

from reelmill.llm.batches import byte_isin

_GEAR = np.array(
    [xxhash.xxh32_intdigest(bytes([byte])) >> 16 for byte in range(256)], np.uint16
)
_HASH_BYTES = 16
# The top two bits of a position's rank are penalties that favour word boundaries first, then character boundaries.
_INSIDE_WORD = np.uint16(1 << 14)
_INSIDE_CHARACTER = np.uint16(1 << 15)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Return the rolling hash after each byte. Each pass doubles the number of bytes covered."""
    hashes, covered = _GEAR[data], 1
    while covered < _HASH_BYTES:
        hashes[covered:] += hashes[:-covered] << covered
        covered *= 2
    return hashes


def find_chunk_boundaries(
    data: np.ndarray, text_offsets: np.ndarray, stretch: int, min_bytes: int
) -> np.ndarray:
    """Return chunk start offsets and the final end offset for concatenated UTF-8 texts delimited by ``text_offsets``.

    A candidate boundary is skipped if it is less than ``min_bytes`` after the previous candidate, unless the run of
    such candidates spans a full window of ``stretch`` bytes, as in periodic text. These rules use only nearby bytes
    of the same text, so a text's chunks do not depend on adjacent texts.
    """
    ranks = np.zeros(len(data), np.uint16)
    ranks[1:] = (
        gear_hashes(data)[:-1] >> 2 | ~byte_isin(data[:-1], b" \t\r\n") * _INSIDE_WORD
    )
    ranks |= (data & 0xC0 == 0x80) * _INSIDE_CHARACTER

    # At the start of a text, the hash still covers bytes of the previous text. Give those positions and the end of
    # the text rank 0, so that they are the minimum of every window that crosses into another text.
    is_edge = np.zeros(len(data) + _HASH_BYTES, bool)
    is_edge[text_offsets[:, None] + np.arange(_HASH_BYTES)] = True
    is_edge = is_edge[: len(data)]
    ranks = np.where(is_edge, 0, np.maximum(ranks, 1))

    padded = np.pad(ranks, stretch - 1)
    is_minimum = (
        _sliding_window_reduce(
            np.maximum, _sliding_window_reduce(np.minimum, padded, stretch), stretch
        )
        == ranks
    )
    is_candidate = np.append(is_minimum & ~is_edge & (ranks < _INSIDE_CHARACTER), True)
    is_candidate[text_offsets] = True
    candidates = np.flatnonzero(is_candidate)
    is_run_start = np.diff(candidates, prepend=0) >= min_bytes
    is_run_start[np.searchsorted(candidates, text_offsets)] = True
    run_starts = np.flatnonzero(is_run_start)
    is_long_run = (
        np.maximum.reduceat(candidates, run_starts) - candidates[run_starts] >= stretch
    )
    return candidates[is_run_start | is_long_run[np.cumsum(is_run_start) - 1]]


def _sliding_window_reduce(
    combine: np.ufunc, values: np.ndarray, width: int
) -> np.ndarray:
    """Return the minimum or maximum of each sliding window of ``width`` values."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = combine(values[:-step], values[step:])
        covered += step
    return values
