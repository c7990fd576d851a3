"""Small hand-checkable cases for extraction, planning, ranking, common fields and the search."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from helpers import dictionary, typed
from panelfit.operators import extract, fitting, linear
from panelfit.operators import prepare as P
from panelfit.operators.registry import score_rows
from panelfit.sources import dictionaries as D

PAGE_SCHEMA = "page_id bigint, ticker string, snap_date date, requested_at timestamp_ntz, url string, " \
              "status int, html string"

# Page bodies below are made up for the test, in the layout of the stored snapshot pages.
BODY = ("<html><body><table>"
        "<tr><td>1,204</td><td></td><td>click</td><td></td></tr>\n"
        "<tr>\n  <td>Value</td>\n  <td></td>\n  <td>0.5</td>\n  <td>1,310.25</td>\n  <td></td>\n</tr>"
        "<tr><td>Value Today</td><td></td><td>7</td><td><a href=\"#\">more</a></td><td></td></tr>"
        "<tr><td>heading</td><td>ignored</td></tr>"
        "<tr><td>3</td><td></td><td>unlisted &amp; odd</td><td></td></tr>"
        "<tr><td>n/a</td><td></td><td>view</td><td></td></tr>"
        "</table></body></html>")


def _pages(spark, rows):
    return spark.createDataFrame(rows, PAGE_SCHEMA)


def test_page_rows_to_alerts_and_filters(spark):
    t0 = dt.datetime(2024, 6, 2, 1, 0)
    pages = _pages(spark, [(1, "AAA", dt.date(2024, 6, 1), t0, "u", 200, BODY)])
    rows = extract.html_rows(pages)
    got = [(r.row_pos, r.n_cells, r.cells, r.cell3_link) for r in rows.orderBy("row_pos").collect()]
    assert got[0] == (1, 4, ["1,204", "", "click", ""], False)
    assert got[1] == (2, 5, ["Value", "", "0.5", "1,310.25", ""], False)
    assert got[2] == (3, 5, ["Value Today", "", "7", "more", ""], True)
    assert got[3] == (4, 2, ["heading", "ignored"], None)
    assert got[4][2][2] == "unlisted & odd"
    wl = spark.createDataFrame([("click",), ("view",), ("click",)], "field string")
    alerts = {r.field: r.alert_value for r in extract.extract_alerts(rows, wl).collect()}
    assert alerts == {"click": 1204.0, "view": None}
    filters = {r.field: (r.min_value, r.max_value) for r in extract.extract_filters(rows).collect()}
    assert filters == {"Value": (0.5, 1310.25), "Value Today": (7.0, None)}
    misses = {r.name: r.rows for r in extract.alert_whitelist_misses(rows, wl).collect()}
    assert misses == {"unlisted & odd": 1}


def test_failed_or_superseded_fetch_breaks_the_month(spark):
    t = dt.datetime(2024, 6, 3)
    june = [(i, "AAA", dt.date(2024, 6, i), t + dt.timedelta(days=i), "u", 200, BODY) for i in range(1, 31)]
    # A later fetch of day 5 failed: the month is no longer complete.
    rows = june + [(100, "AAA", dt.date(2024, 6, 5), t + dt.timedelta(days=40), "u", 500, None)]
    cm = extract.complete_months(_pages(spark, rows), dt.date(2024, 6, 30)).collect()
    assert [(r.month, r.days_planned, r.days_usable, r.complete, r.first_missing) for r in cm] == \
        [("202406", 30, 29, False, dt.date(2024, 6, 5))]
    wl = spark.createDataFrame([("click",)], "field string")
    assert extract.collect_observations(_pages(spark, rows), wl, dt.date(2024, 6, 30)).count() == 0
    assert extract.collect_observations(_pages(spark, june), wl, dt.date(2024, 6, 30)).count() == 30 * 3


def test_snapshot_epoch(spark):
    tickers = spark.createDataFrame([("AAA",)], "ticker string")
    plan = extract.snapshot_plan(tickers, dt.date(2021, 9, 1)).collect()
    assert [(r.day, r.epoch) for r in plan] == [(dt.date(2021, 9, 1), 1630479600)]
    assert plan[0].url.endswith("symbol=AAA&start_date=1630479600&start_hours=10&start_minutes=30&time=60")


def _panel(spark, n_days=30, tickers=("AAA", "BBB")):
    rng = np.random.default_rng(11)
    rows = []
    for t in tickers:
        for d in range(1, n_days + 1):
            a, b = float(rng.integers(0, 5)), float(rng.integers(0, 3))
            rows.append((t, d, "a", a, None, None, 3 * d))
            rows.append((t, d, "b", b, None, None, 3 * d + 1))
            rows.append((t, d, "T", None, 2 * a - b + float(rng.normal()), 0.0, 3 * d + 2))
    return rows


def test_search_is_repeatable_and_scores_its_choice(spark):
    d = dictionary(spark, [("T", "a"), ("T", "b")])
    routed = P.route_observations(typed(spark, _panel(spark)), D.model_routes(d))
    m = P.prepare(routed).matrices
    one = fitting.fitted(fitting.fit_groups(m, "search")).collect()
    two = fitting.fitted(fitting.fit_groups(m.repartition(3), "search")).collect()
    assert {(r.ticker, r.candidate, r.score) for r in one} == {(r.ticker, r.candidate, r.score) for r in two}
    stored = fitting.fitted(fitting.fit_groups(m, "search"))
    split = P.chronological_split(m).where("split = 'test'").select("ticker", "model", "date")
    rescored = score_rows(stored, m.join(split, ["ticker", "model", "date"])).collect()
    for r in one:
        assert r.score <= 1.0
        assert r.candidate in {c[0] for c in linear.CANDIDATES}
        rows = [x for x in rescored if x.ticker == r.ticker]
        actual = np.array([x.actual for x in rows])
        pred = np.array([x.prediction for x in rows])
        r2 = 1 - ((actual - pred) ** 2).sum() / ((actual - actual.mean()) ** 2).sum()
        assert np.sign(r2) * np.sqrt(abs(r2)) == pytest.approx(r.score, abs=1e-9)


def test_row_order_and_other_tickers_do_not_change_fits(spark):
    d = dictionary(spark, [("T", "a"), ("T", "b")])
    rows = _panel(spark)
    base = {(r.ticker, r.model): (r.coefs, r.score) for r in fitting.fitted(fitting.fit_groups(
        P.prepare(P.route_observations(typed(spark, rows), D.model_routes(d))).matrices)).collect()}
    more = _panel(spark, tickers=("CCC",))
    shuffled = list(reversed(rows)) + more
    other = {(r.ticker, r.model): (r.coefs, r.score) for r in fitting.fitted(fitting.fit_groups(
        P.prepare(P.route_observations(typed(spark, shuffled).repartition(5), D.model_routes(d))).matrices))
        .collect()}
    for k, (coefs, score) in base.items():
        assert other[k][0] == pytest.approx(coefs, abs=1e-12)
        assert other[k][1] == pytest.approx(score, abs=1e-12)


def test_positive_rescaling_of_an_input_changes_nothing(spark):
    d = dictionary(spark, [("T", "a"), ("T", "b")])
    rows = _panel(spark, tickers=("AAA",))
    scaled = [(t, dd, f, a * 3.5 if (f == "a" and a is not None) else a, lo, hi, s)
              for t, dd, f, a, lo, hi, s in rows]
    fits = []
    for r in (rows, scaled):
        m = P.prepare(P.route_observations(typed(spark, r), D.model_routes(d))).matrices
        fits.append(fitting.fitted(fitting.fit_groups(m)).first())
    assert fits[0].coefs == pytest.approx(fits[1].coefs, abs=1e-9)
    assert fits[0].score == pytest.approx(fits[1].score, abs=1e-9)


def test_character_references(spark):
    df = spark.createDataFrame([("a &amp; b",), ("x&#8594;y",), ("&#x2191; up",), ("&#65;&#66;",), ("no refs",),
                                ("&lt;tag&gt; &quot;q&quot; &nbsp;",), ("&#;",)], "t string")
    got = [r[0] for r in df.select(extract.decode_entities(F.col("t"))).collect()]
    assert got == ["a & b", "x→y", "↑ up", "AB", "no refs", '<tag> "q"  ', "&#;"]
