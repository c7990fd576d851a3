"""Cross-ticker reports against plain pandas over the same fit output."""

import os

import numpy as np
import pandas as pd
import pytest

from panelfit import jobs
from panelfit.operators import reports


@pytest.fixture(scope="module")
def results(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    return jobs.fit_ols_panel(spark, root), root


def test_feature_importance(spark, results):
    res, _ = results
    got = reports.feature_importance(res).toPandas().set_index(["model", "feature"]).sort_index()
    pdf = res.toPandas()
    pdf["good"] = (pdf.score > 0) & (pdf.score < 1)
    for (model, feature), g in pdf.groupby(["model", "feature"]):
        row = got.loc[(model, feature)]
        good = g[g.good]
        assert row.tickers == g.ticker.nunique()
        assert row.good_tickers == len(good)
        if len(good):
            assert row.mean_coef == pytest.approx(good.coef.mean())
            assert row.mean_abs_coef == pytest.approx(good.coef.abs().mean())
            assert row.positive_share == pytest.approx((good.coef > 0).mean())
        else:
            assert pd.isna(row.mean_coef) and pd.isna(row.best_rank)
    for model, g in got.reset_index().groupby("model"):
        ranked = g.dropna(subset=["mean_abs_coef"])
        expect = ranked.mean_abs_coef.rank(method="min", ascending=False).astype(int)
        assert ranked.best_rank.astype(int).tolist() == expect.tolist()


def test_prediction_errors(spark, results):
    _, root = results
    preds = jobs.predict_holdout(spark, root)
    got = reports.prediction_errors(preds).toPandas().set_index(["ticker", "model"])
    pdf = preds.toPandas()
    for key, g in pdf.groupby(["ticker", "model"]):
        err = g.prediction - g.actual
        row = got.loc[key]
        assert row.n_test == len(g)
        assert row.mae == pytest.approx(err.abs().mean())
        assert row.rmse == pytest.approx(np.sqrt((err ** 2).mean()))
        assert row.bias == pytest.approx(err.mean())
        assert row.scale == pytest.approx(g.actual.abs().mean())


def test_score_distribution(spark, results):
    _, root = results
    status = jobs.group_status(spark, root)
    scores = jobs.holdout_score(spark, root)
    got = reports.score_distribution(status, scores).toPandas().set_index("model")
    merged = status.toPandas().merge(scores.toPandas(), on=["ticker", "model"], how="left")
    for model, g in merged.groupby("model"):
        row = got.loc[model]
        s = g.score.dropna()
        assert (row.groups, row.fitted) == (len(g), len(s))
        assert row.admitted == ((s > 0) & (s < 1)).sum()
        assert row.negative == (s < 0).sum()
        if len(s):
            assert row.mean_score == pytest.approx(s.mean())


def test_month_over_month_change(spark, results):
    _, root = results
    monthly = jobs.fit_ols_all_months(spark, root).select("ticker", "model", "month", "score").distinct()
    got = reports.score_change(monthly).toPandas()
    pdf = monthly.toPandas()
    index = {(r.ticker, r.model, r.month): r.score for r in pdf.itertuples()}
    expect = []
    for (t, m, month), score in index.items():
        prev = (pd.Period(f"{month[:4]}-{month[4:]}", "M") - 1).strftime("%Y%m")
        if (t, m, prev) in index:
            expect.append((t, m, month, index[(t, m, prev)], score))
    assert sorted((r.ticker, r.model, r.month) for r in got.itertuples()) == sorted(e[:3] for e in expect)
    for r in got.itertuples():
        assert r.delta == pytest.approx(r.score - r.prev_score)


def test_cv_scores_explain_each_search_choice(spark, results):
    _, root = results
    cv = jobs.model_search_cv_scores(spark, root).toPandas()
    chosen = jobs.search_models_panel(spark, root).toPandas().set_index(["ticker", "model"]).candidate
    for key, g in cv.groupby(["ticker", "model"]):
        assert g.chosen.sum() == 1
        pick = g[g.chosen].iloc[0]
        assert pick.candidate == chosen.loc[key]
        if g.cv_r2.notna().any():
            assert pick.cv_r2 == g.cv_r2.max()


def test_run_summary_counts(spark, data_dir):
    import duckdb

    from panelfit.sources.dictionaries import SCAN_UNIVERSE_SQL
    from panelfit.sources.observations import NUMBER_SQL, TYPED_OBSERVATIONS_CTE

    root = os.path.join(data_dir, "odd")
    got = {r.metric: r.value for r in jobs.run_summary(spark, root).collect()}
    con = duckdb.connect()
    for t in ("observations", "watchlists"):
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")

    def one(sql):
        return con.sql(sql).fetchall()[0][0]

    typed = f"WITH {TYPED_OBSERVATIONS_CTE} "
    bad = " + ".join(
        f"CASE WHEN trim({c}) <> '' AND lower(trim({c})) <> 'nan' AND ({NUMBER_SQL.format(c=c)}) IS NULL "
        f"THEN 1 ELSE 0 END" for c in ("alert_value", "filter_value1", "filter_value2"))
    want = {
        "universe_tickers": one(f"SELECT count(*) FROM ({SCAN_UNIVERSE_SQL})"),
        "observation_lines": one(typed + "SELECT count(*) FROM typed"),
        "invalid_dates": one(typed + "SELECT count(*) FROM typed WHERE date IS NULL"),
        "superseded_lines": one("SELECT count(*) FROM observations o JOIN (SELECT source_file, max(loaded_at) m "
                                "FROM observations GROUP BY 1) l USING (source_file) WHERE o.loaded_at < l.m"),
        "unparsable_values": one(typed + f"SELECT coalesce(sum({bad}), 0) FROM current_line"),
        "listed_without_data": one(typed + f"SELECT count(*) FROM ({SCAN_UNIVERSE_SQL}) u "
                                           "WHERE u.ticker NOT IN (SELECT ticker FROM typed)"),
        "leaderboard_rows": jobs.leaderboard(spark, root).count(),
    }
    for r in jobs.group_status(spark, root).groupBy("status").count().collect():
        want[f"status_{r['status']}"] = r["count"]
    assert got == want


def test_approximate_sizing_within_bounds(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    typed = jobs.typed_observations(spark, root).toPandas()
    dated = typed[typed.date.notna()]

    any_value = dated[dated[["alert_value", "min_value", "max_value"]].notna().any(axis=1)]
    est = jobs.approx_distinct_fields_per_ticker(spark, root).toPandas().set_index("ticker")
    for ticker, g in any_value.groupby("ticker"):
        assert est.loc[ticker, "rows"] == len(g)
        assert abs(est.loc[ticker, "fields_est"] - g.field.nunique()) <= 0.05 * g.field.nunique()

    active = dated[dated.alert_value > 0]
    est = jobs.approx_active_tickers_per_alert(spark, root).toPandas().set_index(["month", "field"])
    for key, g in active.groupby(["month", "field"]):
        assert est.loc[key, "rows"] == len(g)
        assert abs(est.loc[key, "tickers_est"] - g.ticker.nunique()) <= 0.05 * g.ticker.nunique()

    filters = dated[dated.min_value.notna()]
    est = jobs.approx_filter_quantiles(spark, root).toPandas().set_index(["field", "column"])
    for field, g in filters.groupby("field"):
        for column in ("min_value", "max_value"):
            values = np.sort(g[column].dropna().to_numpy())
            row = est.loc[(field, column)]
            assert row.n == len(values)
            for q, name in ((0.05, "p05"), (0.5, "p50"), (0.95, "p95")):
                lo = np.searchsorted(values, row[name], side="left")
                hi = np.searchsorted(values, row[name], side="right")
                target = q * len(values)
                assert lo - 0.01 * len(values) - 1 <= target <= hi + 0.01 * len(values) + 1


def test_out_of_period_scoring(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    stored = {(r.ticker, r.model): r for r in jobs.model_registry(spark, root, "202405").collect()}
    june = jobs.prepare_model_matrices(spark, root, "202406").collect()
    got = {(r.ticker, r.model, r.date): (r.actual, r.prediction)
           for r in jobs.score_with_registry(spark, root).collect()}
    expect = {}
    for r in june:
        m = stored.get((r.ticker, r.model))
        if m is None:
            continue
        values = dict(zip(r.feature_names, r.features))
        x = np.array([values.get(name, 0.0) for name in m.feature_names])
        z = (x - np.array(m.means)) / np.array(m.sds)
        expect[(r.ticker, r.model, r.date)] = (r.y, (m.intercept + z @ np.array(m.coefs)) * m.y_sd + m.y_mean)
    assert got.keys() == expect.keys() and got
    for k, (actual, pred) in expect.items():
        assert got[k][0] == actual
        assert got[k][1] == pytest.approx(pred, rel=1e-9, abs=1e-9)


def test_correlation_is_null_for_a_constant_side(spark):
    rows = [("A", "M", ["up", "flat"], [float(i), 0.1], 2.0 * i) for i in range(5)] + \
        [("B", "M", ["up", "flat"], [float(i), 3.0], 7.0) for i in range(5)]
    matrices = spark.createDataFrame(
        rows, "ticker string, model string, feature_names array<string>, features array<double>, y double")
    got = {(r.ticker, r.feature): (r.n, r.r) for r in reports.input_target_correlation(matrices).collect()}
    assert got.pop(("A", "up")) == (5, pytest.approx(1.0))
    assert got == {("A", "flat"): (5, None), ("B", "up"): (5, None), ("B", "flat"): (5, None)}
