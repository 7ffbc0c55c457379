"""Brute-force reference implementations for verifying the library's results."""

import csv
import io
import json
import math
import re
from collections import defaultdict

import numpy as np


def edit_distance(source, target):
    previous = list(range(len(target) + 1))
    for row, a in enumerate(source, 1):
        current = [row]
        for column, b in enumerate(target, 1):
            current.append(
                min(
                    previous[column] + 1,
                    current[-1] + 1,
                    previous[column - 1] + (a != b),
                )
            )
        previous = current
    return previous[-1]


def connected_components(edges):
    """Return the connected components as sets of nodes."""
    components = {}
    for a, b in edges:
        smaller, larger = sorted(
            (components.setdefault(node, {node}) for node in (a, b)), key=len
        )
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in components.values()}.values()
    }


def ridge_effects(rows, penalty):
    """Fit a ridge regression on (factors, target) pairs and return each factor's row count and coefficient."""
    names = sorted({name for factors, _ in rows for name in factors})
    if not names:
        return {}
    design = np.array(
        [[name in factors for name in names] for factors, _ in rows], dtype=float
    )
    targets = np.array([target for _, target in rows])
    normal_matrix = design.T @ design + penalty * np.eye(len(names))
    effects = np.linalg.lstsq(normal_matrix, design.T @ (targets - targets.mean()))[0]
    return {
        name: (int(count), float(effect))
        for name, count, effect in zip(names, design.sum(axis=0), effects)
    }


def parse_file(path, content):
    """Parse JSON Lines or CSV content into (format, columns, record dicts, per-record malformed flags)."""
    content = content.removeprefix("\ufeff")
    if path.lower().endswith(".json") or ".json/" in path.lower():
        objects = [
            _parse_json_object(line) for line in re.split("\r?\n", content) if line
        ]
        records = [obj or {} for obj in objects]
        return (
            "json",
            sorted(set().union(*records)),
            records,
            [obj is None for obj in objects],
        )
    header, *rows = [
        row for row in csv.reader(io.StringIO(content, newline="")) if row
    ] or [[]]
    columns = [name or f"_c{position}" for position, name in enumerate(header)]
    records = [
        {name: value or None for name, value in zip(columns, row)} for row in rows
    ]
    return "csv", columns, records, [len(row) != len(columns) for row in rows]


def parse_standard_fields(movie_id, title, score, genres, date, votes):
    """Parse the six standard fields from their raw strings."""
    year_match = re.search("(19|20)[0-9][0-9]", date or "")
    digits = "".join(
        character for character in votes or "" if character in "0123456789"
    )
    vote_count = int(digits) if digits and int(digits) < 2**63 else None
    return (
        movie_id,
        title,
        _parse_rating(score or ""),
        genres,
        year_match and int(year_match[0]),
        vote_count,
    )


def _parse_rating(text):
    text = text.strip(" \t\n\v\f\r").lower()
    if text == "nan":
        return math.nan
    try:
        rating = float(re.sub("[fd]$", "", text))
    except ValueError:
        return None
    return rating if text.isascii() and math.isfinite(rating) else None


def _parse_json_object(line):
    try:
        parsed = json.loads(line, parse_int=str, parse_float=str)
    except ValueError:
        return None
    if not isinstance(parsed, dict):
        return None
    return {
        name: value if isinstance(value, str | None) else _reserialize_field(line, name)
        for name, value in parsed.items()
    }


def _reserialize_field(line, name):
    return json.dumps(json.loads(line)[name])


def pairwise_cosine_similarities(word_sets):
    """Yield each word set's cosine similarity to every set, using IDF weights ln(1 + N / d). Self-similarity is 0."""
    postings = defaultdict(list)
    for index, words in enumerate(word_sets):
        for word in words:
            postings[word].append(index)
    postings = {word: np.array(indices) for word, indices in postings.items()}
    squared_idf = {
        word: math.log1p(len(word_sets) / len(indices)) ** 2
        for word, indices in postings.items()
    }
    norms = np.sqrt([sum(map(squared_idf.get, words)) for words in word_sets])
    for index, words in enumerate(word_sets):
        dot_products = np.zeros(len(word_sets))
        for word in words:
            dot_products[postings[word]] += squared_idf[word]
        dot_products[index] = 0
        yield dot_products / norms / norms[index]
