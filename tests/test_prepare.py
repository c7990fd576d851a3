"""Preparation rules on small panels built here."""

from pyspark.sql import functions as F

from helpers import dictionary, typed
from panelfit.operators import prepare as P
from panelfit.sources import dictionaries as D


def _prep(spark, rows, pairs, t=0.5):
    d = dictionary(spark, pairs)
    routed = P.route_observations(typed(spark, rows), D.model_routes(d))
    return P.prepare(routed, t), d


def test_threshold_keeps_only_dense_inputs(spark):
    rows = []
    for i in range(1, 12):
        rows.append(("AAA", i, "a", 1.0 if i <= 5 else None, None, None, 10 * i))
        rows.append(("AAA", i, "b", 1.0 if i <= 4 else None, None, None, 10 * i + 1))
        rows.append(("AAA", i, "c", None, None, None, 10 * i + 2))
        rows.append(("AAA", i, "T", None, float(i), float(i), 10 * i + 3))
    prep, _ = _prep(spark, rows, [("T", "a"), ("T", "b"), ("T", "c")])
    cov = {r.field: (r.non_null, r.threshold, r.kept) for r in prep.coverage.collect()}
    assert cov["a"] == (5, 5, True) and cov["b"] == (4, 5, False) and cov["c"] == (0, 5, False)
    assert [r.feature_names for r in prep.kept_features.collect()] == [["a"]]


def test_float_threshold(spark):
    rows = [("AAA", i, "a", 1.0 if i <= 62 else None, None, None, 2 * i) for i in range(1, 91)]
    rows += [("AAA", i, "T", None, 1.0, 2.0, 2 * i + 1) for i in range(1, 91)]
    prep, _ = _prep(spark, rows, [("T", "a")], t=0.7)
    (r,) = prep.coverage.where("field = 'a'").collect()
    assert (r.n_in, r.threshold, r.kept) == (90, 62, True)


def test_bound_reads_second_value(spark):
    rows = [("AAA", 1, "a", 3.0, None, None, 1), ("AAA", 1, "X", None, 2.0, 9.0, 2)]
    prep, _ = _prep(spark, rows, [("X_Max", "a"), ("X", "a")])
    ys = {r.model: r.y for r in prep.matrices.collect()}
    assert ys == {"X_Max": 9.0, "X": 2.0}


def test_alignment_keeps_common_dates(spark):
    rows = [("AAA", d, "a", 1.0, None, None, d) for d in (1, 2, 3)]
    rows += [("AAA", d, "T", None, 5.0, 5.0, 10 + d) for d in (2, 3, 4)]
    prep, _ = _prep(spark, rows, [("T", "a")])
    assert sorted(r.date.day for r in prep.matrices.collect()) == [2, 3]
    sides = {r.date.day: r.side for r in P.unmatched_dates(prep).collect()}
    assert sides == {1: "input_only", 4: "target_only"}


def test_duplicates_last_input_first_target(spark):
    rows = [("AAA", 1, "a", 5.0, None, None, 1), ("AAA", 1, "a", None, None, None, 2),
            ("AAA", 1, "T", None, 1.0, 1.0, 3), ("AAA", 1, "T", None, 2.0, 2.0, 4),
            ("AAA", 2, "a", 4.0, None, None, 5), ("AAA", 2, "T", None, 3.0, 3.0, 6)]
    prep, _ = _prep(spark, rows, [("T", "a")])
    got = {r.date.day: (r.features, r.y) for r in prep.matrices.collect()}
    assert got == {1: ([0.0], 1.0), 2: ([4.0], 3.0)}


def test_field_both_input_and_target_is_input(spark):
    rows = [("AAA", 1, "T", 7.0, 1.0, 2.0, 1)]
    d = dictionary(spark, [("T", "T")])
    routed = P.route_observations(typed(spark, rows), D.model_routes(d)).collect()
    assert [(r.role, r.value) for r in routed] == [("input", 7.0)]


def test_group_status_and_split(spark):
    rows = []
    for n, tick in [(3, "A3"), (6, "A6"), (7, "A7"), (10, "B10"), (21, "C21")]:
        for i in range(1, n + 1):
            rows.append((tick, i, "a", float(i % 3), None, None, 2 * i))
            rows.append((tick, i, "T", None, float(i), float(i), 2 * i + 1))
    rows.append(("NOIN", 1, "T", None, 1.0, 1.0, 1))
    rows.append(("NOTG", 1, "a", 1.0, None, None, 1))
    prep, d = _prep(spark, rows, [("T", "a")])
    tickers = typed(spark, rows).select("ticker")
    status = {r.ticker: (r.status, r.n_test) for r in
              P.group_status(prep, tickers, D.models(d)).collect()}
    assert status == {"A3": ("too_few_rows", None), "A6": ("too_few_rows", None), "A7": ("ok", 2),
                      "B10": ("ok", 3), "C21": ("ok", 6), "NOIN": ("no_inputs", None),
                      "NOTG": ("no_target", None)}
    split = P.chronological_split(prep.matrices).groupBy("ticker").agg(
        F.count_if(F.col("split") == "test").alias("t")).collect()
    assert {r.ticker: r.t for r in split} == {"A3": 0, "A6": 1, "A7": 2, "B10": 3, "C21": 6}


def test_raising_threshold_never_adds_a_feature(spark):
    rows = []
    for i in range(1, 21):
        for j, f in enumerate("abcde"):
            v = 1.0 if (i * (j + 1)) % 7 != 0 and i <= 20 - 3 * j else None
            rows.append(("AAA", i, f, v, None, None, 10 * i + j))
        rows.append(("AAA", i, "T", None, float(i), float(i), 10 * i + 9))
    prep, _ = _prep(spark, rows, [("T", f) for f in "abcde"])
    sweep = sorted((r.t, r.kept) for r in P.threshold_sweep(prep).collect())
    kept = [k for _, k in sweep]
    assert kept == sorted(kept, reverse=True)
