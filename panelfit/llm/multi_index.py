"""Hard negatives by inner product, through an inverted multi-index.

Vectors are cut into two halves, and a small codebook for each half divides the
rows into cells, one for every pair of codewords. No member of a cell can score
more than its two half-scores: the query's half times the codeword, plus the
query half's length times the radius of the codeword's members. A heap visits
the cells from the highest such bound down (the multi-sequence order), and a
search ends once no cell left can change its result. Results are exact.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.llm.vectors import best, is_finite, matrix, search_blocks

#: Rows of a block from which its codebooks are learned; all rows are indexed.
SAMPLE = 4096


def _codebook(half: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codewords by a few rounds of k-means, each row's codeword, and the radius around each."""
    sample = half[np.linspace(0, len(half) - 1, min(SAMPLE, len(half))).astype(int)]
    words = sample[np.linspace(0, len(sample) - 1, size).astype(int)].copy()

    def assign(rows):
        return (((words ** 2).sum(1) / 2)[None] - rows @ words.T).argmin(1)

    for _ in range(8):
        code = assign(sample)
        for i in np.unique(code):
            words[i] = sample[code == i].mean(0)
    code = np.concatenate([assign(half[i: i + 8192]) for i in range(0, len(half), 8192)])
    radius = np.zeros(size)
    np.maximum.at(radius, code, np.sqrt(((half - words[code]) ** 2).sum(1)))
    return words, code, radius


class MultiIndex:
    """Rows of integer vectors in the cells of two codebooks."""

    def __init__(self, rows: np.ndarray, cell_rows: int = 256):
        self.middle = rows.shape[1] // 2
        size = int(np.clip(np.sqrt(len(rows) / cell_rows), 1, 64))
        first, second = (_codebook(h, size) for h in (rows[:, : self.middle], rows[:, self.middle:]))
        self.books = [(w, r) for w, _, r in (first, second)]
        cell = first[1] * size + second[1]
        self.order = np.argsort(cell, kind="stable")
        self.rows = rows[self.order]
        self.ends = np.searchsorted(cell[self.order], np.arange(size * size + 1))
        self.size = size

    def visit(self, query: np.ndarray) -> Iterator[tuple[float, np.ndarray, np.ndarray]]:
        """Cells by descending bound: a bound on all scores from here on, the cell's rows and their scores."""
        halves = []
        for part, (words, radius) in zip((query[: self.middle], query[self.middle:]), self.books):
            bounds = words @ part + np.sqrt(part @ part) * radius
            order = np.argsort(-bounds, kind="stable")
            halves.append((bounds[order].tolist(), order.tolist()))
        (top, i_of), (low, j_of) = halves
        heap, seen = [(-top[0] - low[0], 0, 0)], {(0, 0)}
        while heap:
            bound, i, j = heapq.heappop(heap)
            for at in ((i + 1, j), (i, j + 1)):
                if at not in seen and max(at) < self.size:
                    seen.add(at)
                    heapq.heappush(heap, (-top[at[0]] - low[at[1]], *at))
            cell = i_of[i] * self.size + j_of[j]
            part = slice(self.ends[cell], self.ends[cell + 1])
            # Scores are integers: half a unit more than covers what rounding took from the bound.
            yield 0.5 - bound, self.order[part], self.rows[part] @ query

    def windows(self, query: np.ndarray, allowed: np.ndarray, ids: np.ndarray, windows: list[tuple[float, float]],
                k: int) -> list[list[tuple[float, int]]]:
        """The first ``k`` allowed rows with a score in each window (both ends in it), as (-score, id)."""
        found: list[list[tuple[float, int]]] = [[] for _ in windows]
        open_windows = set(range(len(windows)))
        for bound, rows, scores in self.visit(query):
            # Certified: ``k`` are found and none to come reaches the last, or none reaches the window at all.
            open_windows = {w for w in open_windows if bound >= windows[w][0]
                            and (len(found[w]) < k or bound >= -found[w][-1][0])}
            if not open_windows:
                break
            usable = allowed[rows]
            for w in open_windows:
                low, high = windows[w]
                least = max(low, -found[w][-1][0]) if len(found[w]) == k else low
                hits = np.flatnonzero(usable & (scores >= least) & (scores <= high))
                if len(hits) > k:
                    hits = hits[np.lexsort((ids[rows[hits]], -scores[hits]))[:k]]
                if len(hits):
                    found[w] = sorted([*found[w], *zip((-scores[hits]).tolist(), ids[rows[hits]].tolist())])[:k]
        return found


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        least_percent: int = 80, scale: int = 256, id_column: str = "vec_id",
                        vector: str = "embedding", label: str = "label") -> DataFrame:
    """Rows of other labels that score almost as high as an anchor's best rows of its own label.

    Each component becomes ``floor(scale * x)``, and a score is the integer inner
    product. An anchor's positives are its first ``positives`` other rows of its
    label. Each positive gets the first ``negatives`` rows of other labels that
    score at least ``least_percent`` of it and no more than it: ``anchor_id``,
    ``positive_id``, ``rank`` (from 1), ``negative_id``, ``positive_score`` and
    ``negative_score``. Higher scores come first, then smaller ids.

    Rows without an id or a label, or whose vector is null, empty or holds a null,
    infinite or undefined component, take no part; vectors of different lengths
    never meet, and a repeated row counts once. Scores are exact up to 2^53.
    Other columns are ignored.
    """
    def usable(table: DataFrame) -> DataFrame:
        return table.select(F.col(id_column).cast("long").alias("id"), F.col(label).alias("label"),
                            F.col(vector).alias("vector")).where(
            F.col("id").isNotNull() & F.col("label").isNotNull() & is_finite("vector"))

    def search(rows: pa.Table, asking: pa.Table, same_label: bool, k: int):
        """Per query and window, the rows found: (query's place, window, -score, id)."""
        whole = np.floor(scale * matrix(rows, "vector"))
        ids = rows.column("id").to_numpy()
        labels = np.array(rows.column("label").to_pylist(), object)
        once = np.ones(len(ids), bool)  # ids ascend, so repeated rows are neighbours
        once[1:] = (ids[1:] != ids[:-1]) | (labels[1:] != labels[:-1]) | (whole[1:] != whole[:-1]).any(1)
        whole, ids, labels = whole[once], ids[once], labels[once]
        index, of_label = MultiIndex(whole), {v: labels == v for v in set(labels.tolist())}
        none = np.zeros(len(ids), bool)
        scores = asking.column("positive_scores").to_pylist()
        for q, (query, own, name) in enumerate(zip(np.floor(scale * matrix(asking, "vector")),
                                                   asking.column("id").to_pylist(), asking.column("label").to_pylist())):
            same = of_label.get(name, none)
            asked = [(-np.inf, np.inf)] if same_label else [(-(-least_percent * s // 100), s) for s in scores[q]]
            for w, found in enumerate(index.windows(query, same & (ids != own) if same_label else ~same, ids, asked, k)):
                for minus, other in found:
                    yield q, w, int(-minus), other

    def find_positives(rows: pa.Table, asking: pa.Table) -> pa.Table:
        own, found = asking.column("id").to_pylist(), list(search(rows, asking, True, positives))
        return pa.table([pa.array([own[q] for q, *_ in found], pa.int64()), pa.array([f[3] for f in found], pa.int64()),
                         pa.array([f[2] for f in found], pa.int64())], ["anchor_id", "positive_id", "positive_score"])

    def find_negatives(rows: pa.Table, asking: pa.Table) -> pa.Table:
        own, listed = asking.column("id").to_pylist(), asking.column("positive_ids").to_pylist()
        scores, found = asking.column("positive_scores").to_pylist(), list(search(rows, asking, False, negatives))
        return pa.table([pa.array(c, pa.int64()) for c in (
            [own[q] for q, *_ in found], [listed[q][w] for q, w, *_ in found], [scores[q][w] for q, w, *_ in found],
            [f[3] for f in found], [f[2] for f in found])],
            ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    rows, asking = usable(vectors), usable(anchors).dropDuplicates(["id"])
    unasked = F.array().cast("array<long>")
    first = search_blocks(rows, asking.withColumn("positive_scores", unasked), "vector", find_positives,
                          "anchor_id long, positive_id long, positive_score long")
    chosen = best(first, ["anchor_id"], [F.col("positive_score").desc(), F.col("positive_id")], positives)
    listed = (chosen.groupBy(F.col("anchor_id").alias("id"))
              .agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("p"))
              .select("id", F.col("p.positive_id").alias("positive_ids"), F.col("p.positive_score").alias("positive_scores")))
    second = search_blocks(rows, asking.join(listed, "id"), "vector", find_negatives,
                           "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return best(second, ["anchor_id", "positive_id"], [F.col("negative_score").desc(), F.col("negative_id")],
                negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
