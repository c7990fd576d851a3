"""Nearest neighbours by cosine through a forest of hash-prefix trees.

Each tree gives every vector a string of 64 hash bits, the sides of 64 random
planes on which it lies, and keeps the strings as one sorted array: vectors that
share a prefix stand together, so any prefix is a stretch of the array. A query
first descends in every tree to the longest prefixes that match it. The nearest
vectors found there bound how far away a better one can be. With that bound the
query ascends in all trees at once, to the prefix length at which a vector within
the bound would be missed in every tree at most with the chosen probability.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.vectors import best, is_finite, matrix, search_blocks

BITS = 64


class HashForest:
    """Sorted hash strings of the rows of ``unit`` (vectors of length 1), one array per tree."""

    def __init__(self, unit: np.ndarray, trees: int, seed: int = 11):
        self.unit = unit
        self.planes = np.random.default_rng(seed).normal(size=(trees, unit.shape[1], BITS))
        strings = self._strings(unit)
        self.order = [np.argsort(s, kind="stable") for s in strings]
        self.sorted = [s[o] for s, o in zip(strings, self.order)]

    def _strings(self, unit: np.ndarray) -> list[np.ndarray]:
        """Each tree's hash strings, as numbers whose first bit is the highest."""
        return [np.concatenate([np.packbits(unit[i: i + 8192] @ p > 0, axis=1).view(">u8")[:, 0].astype(np.uint64)
                                for i in range(0, len(unit), 8192)]) for p in self.planes]

    def search(self, queries: np.ndarray, k: int, missed: float, nearby: int = 8) -> list[np.ndarray]:
        """For each query the rows found that may be among its ``k`` nearest, in no order."""
        strings = self._strings(queries)
        prefix = self._ascent(self._bound(queries, strings, k, nearby), missed)
        found: list[list[np.ndarray]] = [[] for _ in queries]
        near: list[list[np.ndarray]] = [[] for _ in queries]
        for length in np.unique(prefix).tolist():
            asking = np.flatnonzero(prefix == length)
            # All trees have the same root.
            for order, ordered, own in list(zip(self.order, self.sorted, strings))[: len(self.order) if length else 1]:
                free = np.uint64((1 << BITS - length) - 1)
                starts = np.searchsorted(ordered, own[asking] & ~free, "left")
                ends = np.searchsorted(ordered, own[asking] | free, "right")
                for start in np.unique(starts[starts < ends]).tolist():
                    at = (starts == start) & (starts < ends)
                    rows = order[start: ends[at][0]]
                    unit = self.unit[rows].T
                    for some in np.array_split(asking[at], -(-len(rows) * int(at.sum()) // (1 << 22))):
                        for q, cosines in zip(some.tolist(), queries[some] @ unit):
                            # Rounding may part equal vectors, so what lies within it of the last place stays.
                            least = np.partition(cosines, -k)[-k] - 1e-9 if len(rows) > k else -2.0
                            kept = np.flatnonzero(cosines >= least)
                            found[q].append(rows[kept])
                            near[q].append(cosines[kept])
        return [self._nearest(f, c, k) for f, c in zip(found, near)]

    @staticmethod
    def _nearest(found: list[np.ndarray], near: list[np.ndarray], k: int) -> np.ndarray:
        if not found:
            return np.zeros(0, np.int64)
        rows, first = np.unique(np.concatenate(found), return_index=True)
        cosines = np.concatenate(near)[first]
        return rows[cosines >= np.partition(cosines, -k)[-k] - 1e-9] if len(rows) > k else rows

    def _bound(self, queries: np.ndarray, strings: list[np.ndarray], k: int, nearby: int) -> np.ndarray:
        """Cosine of each query's ``k``-th nearest among the longest matches of every tree."""
        bound = np.empty(len(queries))
        around = np.arange(-nearby, nearby)
        for start in range(0, len(queries), 64):
            part = slice(start, start + 64)
            rows = np.concatenate([order[np.clip(np.searchsorted(ordered, own[part])[:, None] + around, 0, len(order) - 1)]
                                   for order, ordered, own in zip(self.order, self.sorted, strings)], axis=1)
            rows.sort(axis=1)
            cosines = np.einsum("qrd,qd->qr", self.unit[rows], queries[part])
            cosines[:, 1:][rows[:, 1:] == rows[:, :-1]] = -1.0
            bound[part] = np.sort(cosines, axis=1)[:, -k] if cosines.shape[1] >= k else -1.0
        return bound

    def _ascent(self, bound: np.ndarray, missed: float) -> np.ndarray:
        """Prefix length at which a vector within the bound is missed by all trees with that probability."""
        trees = len(self.order)
        alike = 1 - np.arccos(np.clip(bound, -1, 1)) / np.pi  # chance that one bit agrees
        with np.errstate(divide="ignore"):
            length = np.log(1 - missed ** (1 / trees)) / np.log(np.clip(alike, 1e-12, 1 - 1e-12))
        length = np.clip(length, 0, BITS).astype(int)
        # Where the trees' stretches together are as long as the whole array, the root costs less and finds all.
        return np.where(2.0 ** length <= trees, 0, length)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 5, trees: int = 32, missed: float = 0.05,
                       id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest vectors of each query, as ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    ``score`` is the cosine of the original vectors in double precision; ties go
    to the smaller id. ``missed`` is the accepted chance of missing a neighbour.
    A row is never its own neighbour. Vectors that are null, empty, zero or hold
    a null, infinite or undefined component take no part, and neither do rows
    without an id; vectors of different lengths never meet. A repeated row counts
    once. Copies under many ids are searched as one: only the smallest ids, which
    win every tie, stand for them, so nothing is lost. Other columns are ignored.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col(id_column).cast("long").alias("id"), F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & is_finite("vector") & F.exists("vector", lambda x: x != 0))

    def search(rows: pa.Table, asking: pa.Table) -> pa.Table:
        raw, ids = matrix(rows, "vector"), rows.column("id").to_numpy()
        # Ids ascend, so the first places of equal vectors hold their smallest ids.
        distinct, inverse = np.unique(raw, axis=0, return_inverse=True)
        copies = np.split(np.argsort(inverse, kind="stable"), np.cumsum(np.bincount(inverse.ravel()))[:-1])
        members = [np.unique(ids[c])[: k + 1] for c in copies]
        wanted = matrix(asking, "vector")
        norms, own_norms = np.sqrt((distinct ** 2).sum(1)), np.sqrt((wanted ** 2).sum(1))
        forest = HashForest(distinct / norms[:, None], trees)
        query_ids, columns = asking.column("id").to_numpy(), ([], [], [])
        # A place more than asked for, since the query itself is among the rows.
        for i, near in enumerate(forest.search(wanted / own_norms[:, None], k + 1, missed)):
            cosines = (distinct[near] * wanted[i]).sum(1) / (norms[near] * own_norms[i])
            found = sorted((-c, v) for c, row in zip(cosines.tolist(), near.tolist())
                           for v in members[row].tolist() if v != query_ids[i])[:k]
            columns[0].extend([query_ids[i]] * len(found))
            columns[1].extend(v for _, v in found)
            columns[2].extend(-c for c, _ in found)
        return pa.table([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                         pa.array(columns[2], pa.float64())], ["query_id", "vec_id", "score"])

    found = search_blocks(usable(vectors), usable(queries), "vector", search, "query_id long, vec_id long, score double")
    return best(found, ["query_id"], [F.col("score").desc(), F.col("vec_id")], k).select(
        "query_id", "rank", "vec_id", "score")
