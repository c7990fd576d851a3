"""Nearest neighbours, hard negatives and collocations against brute force on made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from panelfit.llm.collocations import find_collocations
from panelfit.llm.hash_forest import HashForest, nearest_neighbours
from panelfit.llm.multi_index import MultiIndex, mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string, score string"


def _vectors():
    """Two clusters, copies, scaled copies, a repeated row, and vectors that cannot be compared."""
    draw = np.random.default_rng(3)
    centres = draw.normal(size=(2, 12))
    rows = [(i, (centres[i % 2] + 0.3 * draw.normal(size=12)).round(3).tolist(), i % 3) for i in range(150)]
    rows += [(200 + i, rows[0][1], i % 3) for i in range(40)]
    rows += [(300, [2 * x for x in rows[0][1]], 1), (301, rows[4][1], 1), (301, rows[4][1], 1)]
    rows += [(400, None, 1), (401, [], 1), (402, [0.0] * 12, 1), (403, [float("nan")] * 12, 1),
             (404, [None] * 12, 1), (405, [float("inf")] + [0.0] * 11, 1), (None, rows[1][1], 1),
             (406, rows[2][1], None), (407, [1.0, 2.0], 1), (408, [1.0, 2.5], 1)]
    return [(*r, "clash", "clash") for r in rows]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(_vectors(), SCHEMA).repartition(3)


def _comparable(zero):
    rows = {(i, tuple(np.float32(v).astype(float).tolist()), label) for i, v, label, *_ in _vectors()
            if i is not None and v and all(x is not None and np.isfinite(x) for x in v)}
    return [r for r in rows if zero or any(r[1])]


def test_neighbours_equal_brute_force_with_copies_and_odd_vectors(vectors):
    found = defaultdict(list)
    for r in sorted(nearest_neighbours(vectors, vectors.where("vec_id % 5 = 0"), k=4, missed=1e-4).collect()):
        found[r["query_id"]].append((r["vec_id"], r["score"]))
        assert r["rank"] == len(found[r["query_id"]])
    rows = _comparable(zero=False)
    asked = [r for r in rows if r[0] % 5 == 0]
    assert set(found) == {r[0] for r in asked}
    for own, v, _ in asked:
        v = np.array(v)
        near = sorted((-round(float(v @ w / np.sqrt((v @ v) * (w @ w))), 12), i)
                      for i, w in ((i, np.array(w)) for i, w, _ in rows if len(w) == len(v)) if i != own)[:4]
        assert [-round(s, 12) for _, s in found[own]] == [s for s, _ in near]
        if own >= 200:  # copies: exact ties go to the smallest ids
            assert [i for i, _ in found[own]][:3] == [i for _, i in near][:3]


def test_neighbours_in_dense_groups_are_found_without_reading_all_rows():
    draw = np.random.default_rng(5)
    unit = np.repeat(draw.normal(size=(50, 48)), 100, axis=0) + 0.05 * draw.normal(size=(5_000, 48))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    forest = HashForest(unit, trees=16)
    asked = unit[::100]
    lengths = forest._ascent(forest._bound(asked, forest._strings(asked), 5, 8), 0.05)
    assert lengths.min() > 8
    hits = sum(len(set(np.argsort(-(unit @ q))[:5]) & set(f.tolist())) for q, f in zip(asked, forest.search(asked, 5, 0.05)))
    assert hits >= 0.9 * 5 * len(asked)


def test_cells_are_visited_by_bounds_that_hold():
    rows = np.floor(256 * np.random.default_rng(2).normal(size=(3_000, 8)))
    index = MultiIndex(rows, cell_rows=20)
    last, seen = np.inf, []
    for bound, at, scores in index.visit(rows[7]):
        assert bound <= last and (scores == rows[at] @ rows[7]).all() and (not len(scores) or scores.max() <= bound)
        last = bound
        seen.extend(at.tolist())
    assert index.size > 4 and sorted(seen) == list(range(3_000))


def test_hard_negatives_equal_brute_force(vectors):
    got = {tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id % 5 = 0"), positives=3, negatives=4).collect()}
    rows = [(i, np.floor(256 * np.array(v)), label) for i, v, label in _comparable(zero=True) if label is not None]
    want = set()
    for own, v, label in rows:
        if own % 5:
            continue
        scored = sorted((-int(w @ v), i, other) for i, w, other in rows if len(w) == len(v) and i != own)
        for p, positive, _ in [s for s in scored if s[2] == label][:3]:
            window = [s for s in scored if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p][:4]
            want |= {(own, positive, n + 1, i, -p, -s) for n, (s, i, _) in enumerate(window)}
    assert want and got == want


def test_no_vectors_and_no_documents_give_no_rows(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert nearest_neighbours(none, none).count() == 0
    assert mine_hard_negatives(none, none).count() == 0
    assert find_collocations(spark.createDataFrame([], "text string, lang string")).count() == 0


def _collocations(rows, longest, least, top):
    counts, words_of = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            words_of[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, c in counts.items():
        frequent = {p: a for p, a in c.items() if len(p) > 1 and a >= least}
        longer = Counter()
        for p, a in frequent.items():
            for m in range(2, len(p)):
                for i in range(len(p) - m + 1):
                    longer[p[i:i + m]] = max(longer[p[i:i + m]], a)
        ranked = []
        for p, a in frequent.items():
            if 100 * longer[p] < 50 * a:
                s, _, left, right = min((1_000_000 * a * a // (c[p[:k]] * c[p[k:]]), k, c[p[:k]], c[p[k:]])
                                        for k in range(1, len(p)))
                ranked.append((-s, -a, " ".join(p).encode(), left, right))
        for i, (s, a, p, left, right) in enumerate(sorted(ranked)[:top]):
            yield lang, i + 1, p.decode(), -a, left, right, words_of[lang], -s


@pytest.mark.parametrize("longest,least,top", [(3, 3, 2000), (4, 2, 7), (2, 3, 2000)])
def test_collocations_equal_brute_force(spark, longest, least, top):
    draw = np.random.default_rng(4)
    words = ["New", "york", "city", "ünder", "a b", "\U0001F600", "�", "x$1", "null", "the", "the"]
    rows = [(" ".join(draw.choice(words, 9)) + draw.choice([". ", "\n", "\t"]) + " ".join(draw.choice(words, 4)),
             draw.choice(["en", "de"]).item()) for _ in range(120)]
    rows += [(None, "en"), ("", "de"), (" \t . ", "fr"), ("New York City " * 30, None)] + rows[:5]
    got = find_collocations(spark.createDataFrame([(*r, "clash", 1) for r in rows], "text string, lang string, rank string, n int"),
                            longest=longest, least=least, top=top)
    assert {tuple(r) for r in got.collect()} == set(_collocations(rows, longest, least, top))
