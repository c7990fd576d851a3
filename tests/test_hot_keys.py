"""A ticker holding a third of all rows, as repeated copies, changes no result and is folded before the shuffle."""

import numpy as np

from helpers import dictionary, typed
from panelfit.operators import fitting
from panelfit.operators import prepare as P
from panelfit.sources import dictionaries as D


def _rows(tickers, days, copies_of_hot=1):
    rng = np.random.default_rng(5)
    rows = []
    for t in tickers:
        reps = copies_of_hot if t == "HOT" else 1
        for d in range(1, days + 1):
            a, b = float(rng.integers(0, 6)), float(rng.integers(0, 4))
            y = 1.5 * a - b + float(rng.normal())
            for _ in range(reps):
                rows.append((t, d, "a", a, None, None, 3 * d))
                rows.append((t, d, "b", b, None, None, 3 * d + 1))
                rows.append((t, d, "T", None, y, y, 3 * d + 2))
    return rows


def test_hot_ticker_copies_change_nothing(spark):
    d = dictionary(spark, [("T", "a"), ("T", "b")])
    tickers = ["HOT", "C1", "C2", "C3", "C4", "C5", "C6", "C7", "C8", "C9", "C10"]
    plain = _rows(tickers, 25)
    hot = _rows(tickers, 25, copies_of_hot=6)
    share = sum(1 for r in hot if r[0] == "HOT") / len(hot)
    assert share > 1 / 3

    def fits(rows):
        routed = P.route_observations(typed(spark, rows).repartition(6), D.model_routes(d))
        out = fitting.fitted(fitting.fit_groups(P.prepare(routed).matrices)).collect()
        return {(r.ticker, r.model): (r.coefs, r.score) for r in out}

    a, b = fits(plain), fits(hot)
    assert a.keys() == b.keys()
    for k in a:
        assert np.allclose(a[k][0], b[k][0], atol=1e-12) and abs(a[k][1] - b[k][1]) < 1e-12


def test_resolution_aggregates_before_its_shuffle(spark):
    d = dictionary(spark, [("T", "a"), ("T", "b")])
    routed = P.route_observations(typed(spark, _rows(["HOT", "C1"], 10, 5)), D.model_routes(d))
    resolved = P.resolve_duplicates(routed)
    plan = resolved._jdf.queryExecution().executedPlan().toString()
    below_shuffle = plan.split("Exchange hashpartitioning")[1]
    assert "partial_max_by" in below_shuffle and "partial_min_by" in below_shuffle
