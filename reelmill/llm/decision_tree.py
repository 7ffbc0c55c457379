"""A small classification tree (Breiman et al., 1984) that tasks can apply to arrays of features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np


class DecisionTree(NamedTuple):
    """One entry per node. A row goes ``above`` if its feature exceeds the threshold; a leaf leads to itself."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    above: np.ndarray
    verdict: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """The verdict of the leaf that each row reaches."""
        rows = np.arange(len(features))
        nodes = np.zeros(len(features), int)
        while np.any(self.below[nodes] != nodes):
            is_above = features[rows, self.feature[nodes]] > self.threshold[nodes]
            nodes = np.where(is_above, self.above[nodes], self.below[nodes])
        return self.verdict[nodes]

    def describe(self, names: Sequence[str], node: int = 0, indent: str = "") -> str:
        """The tree as nested rules."""
        if self.below[node] == node:
            return f"{indent}{self.verdict[node]}\n"
        below, above = (
            self.describe(names, child[node], indent + "  ")
            for child in (self.below, self.above)
        )
        return f"{indent}if {names[self.feature[node]]} <= {self.threshold[node]:.3g}:\n{below}{indent}else:\n{above}"


def fit_tree(
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
    leaf_cost: float = 0.0,
) -> DecisionTree:
    """Split by entropy, and prune where a further leaf puts right less than ``leaf_cost`` of all rows.

    A leaf says what most of its rows are; with a tie or no rows that is true.
    """
    nodes: list[tuple] = []

    def grow(rows: np.ndarray, depth: int) -> tuple[int, float]:
        """The number of the new node, and the errors and leaves below it as one cost."""
        number = len(nodes)
        verdict = 2 * labels[rows].sum() >= len(rows)
        nodes.append((0, 0.0, number, number, verdict))
        cost = np.sum(labels[rows] != verdict) + leaf_cost * len(labels)
        if depth < max_depth and (
            split := _find_best_split(features[rows], labels[rows], min_leaf)
        ):
            is_above = features[rows, split[0]] > split[1]
            (below, cost_below), (above, cost_above) = grow(
                rows[~is_above], depth + 1
            ), grow(rows[is_above], depth + 1)
            if cost_below + cost_above < cost:
                nodes[number] = (*split, below, above, verdict)
                return number, cost_below + cost_above
        del nodes[number + 1 :]
        return number, cost

    grow(np.arange(len(labels)), 0)
    return DecisionTree(*map(np.array, zip(*nodes)))


def _find_best_split(
    features: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[int, float] | None:
    size, true = len(labels), labels.sum()
    if true in (0, size):
        return None
    order = np.argsort(features, axis=0)
    values = np.take_along_axis(features, order, axis=0)
    size_below = np.arange(1, size)[:, None]
    true_below = np.cumsum(labels[order], axis=0)[:-1]
    size_above = size - size_below
    true_above = true - true_below
    impurity = _entropy(true_below, size_below) + _entropy(true_above, size_above)
    is_allowed = (values[:-1] < values[1:]) & (
        np.minimum(size_below, size_above) >= min_leaf
    )
    if not is_allowed.any():
        return None
    place, feature = np.unravel_index(
        np.where(is_allowed, impurity, np.inf).argmin(), impurity.shape
    )
    return int(feature), float(values[place : place + 2, feature].mean())


def _entropy(true: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Of all labels of groups with this size and this many true ones."""
    return sum(
        count * np.log(size / np.maximum(count, 1)) for count in (true, size - true)
    )
