"""Regression trees for one group's rows.

Each node sorts all its columns at once and reads every split's error from
running sums, so a split costs one pass over the node.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Errors closer than this share of the node's error count as equal.
TIE = 1e-9


@dataclass
class Node:
    """``feature`` and ``threshold`` are None in a leaf; node k splits into 2k (up to the threshold) and 2k + 1."""

    number: int
    n: int
    value: float
    feature: int | None = None
    threshold: float | None = None


@dataclass
class Tree:
    nodes: dict[int, Node]

    def predict(self, x: np.ndarray) -> np.ndarray:
        found = np.empty(len(x))
        for i, row in enumerate(x):
            node = self.nodes[1]
            while node.feature is not None:
                node = self.nodes[2 * node.number + int(row[node.feature] > node.threshold)]
            found[i] = node.value
        return found

    def terms(self, n_features: int) -> list[dict]:
        """Each leaf's value, times the tests that lead to it (see :mod:`panelfit.operators.registry`)."""
        found = []
        for leaf in (n for n in self.nodes.values() if n.feature is None):
            tests, number = [], leaf.number
            while number > 1:
                parent = self.nodes[number // 2]
                low, high = (parent.threshold, None) if number % 2 else (None, parent.threshold)
                tests.append({"feature": parent.feature, "low": low, "high": high})
                number //= 2
            found.append({"coef": leaf.value, "factors": tests})
        return found

    intercept = 0.0


def best_split(x: np.ndarray, y: np.ndarray, min_leaf: int) -> tuple[int, float] | None:
    """The feature and threshold with the least summed squared error of both sides.

    Thresholds lie midway between neighbouring values. Ties go to the first
    feature, then to the lowest threshold. None if no split lowers the error.
    """
    n, centred = len(y), y - y.mean()
    error = float(centred @ centred)
    order = np.argsort(x, axis=0, kind="stable")
    values = np.take_along_axis(x, order, axis=0)
    below = np.arange(1, n)[:, None]
    # The deviations add up to 0, so one side's sum tells the other's.
    errors = error - np.cumsum(centred[order], axis=0)[:-1] ** 2 * (1 / below + 1 / (n - below))
    allowed = (values[1:] > values[:-1]) & (below >= min_leaf) & (n - below >= min_leaf)
    errors = np.where(allowed, errors, np.inf)
    least = errors.min(initial=np.inf)
    if not least < error * (1 - TIE):
        return None
    feature, at = np.argwhere(errors.T <= least + TIE * error)[0]
    return int(feature), float((values[at, feature] + values[at + 1, feature]) / 2)


def fit_tree(x: np.ndarray, y: np.ndarray, max_depth: int = 3, min_leaf: int = 2) -> Tree:
    """Grow a tree on all rows, splitting ``max_depth`` times at most on the way to a leaf."""
    nodes, waiting = {}, [(1, np.arange(len(y)))]
    while waiting:
        number, rows = waiting.pop()
        own = y[rows]
        node = nodes[number] = Node(number, len(rows), float(own.mean()))
        if number.bit_length() > max_depth or np.all(own == own[0]):
            continue
        if split := best_split(x[rows], own, min_leaf):
            node.feature, node.threshold = split
            above = x[rows, node.feature] > node.threshold
            waiting += [(2 * number, rows[~above]), (2 * number + 1, rows[above])]
    return Tree(nodes)
