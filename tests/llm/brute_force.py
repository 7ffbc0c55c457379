"""Brute-force reference implementations of the LLM operators."""

import math
import re
from collections import defaultdict
from itertools import combinations

import xxhash

_ASCII_LOWER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWER))
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def label_components(nodes, edges):
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def hamming_groups(fingerprints, max_distance):
    """Cluster an {id: fingerprint} dict by Hamming distance and map each id to the smallest id in its cluster."""
    pairs = combinations(fingerprints.items(), 2)
    edges = [
        (a, b)
        for (a, x), (b, y) in pairs
        if ((x ^ y) % 2**64).bit_count() <= max_distance
    ]
    return label_components(fingerprints, edges)


def index_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_ASCII_LOWER)
    )


def benchmark_windows(items, size):
    windows = defaultdict(set)
    for item_id, text in items:
        words = index_words(text)
        for start in range(max(1, len(words) - size + 1) if words else 0):
            windows[tuple(words[start : start + size])].add(item_id)
    return windows


def contamination(text, windows):
    """Return the word count, the matched word count and the sorted ids of the matching benchmark items."""
    words, matched_positions, matched_ids = index_words(text), set(), set()
    for size in {len(window) for window in windows}:
        for start in range(len(words) - size + 1):
            if item_ids := windows.get(tuple(words[start : start + size])):
                matched_positions.update(range(start, start + size))
                matched_ids |= item_ids
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in matched_ids if item_id is not None),
    )


def find_minimal_spans(words, window, max_gap):
    """Return the minimal spans that contain ``window`` as a subsequence with at most ``max_gap`` extra words."""

    def matches(start, end):
        remaining = iter(words[start:end])
        return all(word in remaining for word in window)

    spans = [
        (start, start + len(window) + gap)
        for start in range(len(words))
        for gap in range(max_gap + 1)
    ]
    return [
        (s, e)
        for s, e in spans
        if e <= len(words)
        and matches(s, e)
        and not matches(s + 1, e)
        and not matches(s, e - 1)
    ]


def find_pattern_secrets(text):
    """Return (kind, start, end) for each secret matched by regex, ordered by start and then by kind."""
    assignment = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [
        ("assign", *m.span())
        for m in re.finditer(assignment, text or "", re.I | re.A)
        if len(m[2]) >= 6
    ]
    spans += [
        ("access", *m.span())
        for m in re.finditer("AKIA[A-Z0-9]+", text or "")
        if len(m[0]) >= 20
    ]
    spans += [
        ("hex", *m.span())
        for m in re.finditer("[0-9a-f]+", text or "")
        if len(m[0]) >= 24
    ]
    return sorted(spans, key=lambda span: span[1])


def top_neighbours(embeddings, is_query, k):
    """Return (query id, rank, vector id, score) rows for each query's top-k neighbours by quantized dot product."""
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in embeddings
        if vector is not None
        and all(x is not None and math.isfinite(x) for x in vector)
    }
    rows = []
    for query_id in filter(is_query, vectors):
        candidates = [vec_id for vec_id in vectors if vec_id != query_id]
        ranking = sorted(
            (-sum(x * y for x, y in zip(vectors[query_id], vectors[vec_id])), vec_id)
            for vec_id in candidates
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranking[:k], 1)
        ]
    return sorted(rows)
