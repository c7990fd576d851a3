"""Champions, registries over time, versions of the history, boards per watch list and combined files."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from panelfit import jobs
from panelfit.operators.history import compare_versions
from panelfit.operators.registry import score_rows
from panelfit.plans import refresh
from panelfit.sources.observations import type_lines
from panelfit.sources.tables import Tables


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_champions_are_chosen_and_score_without_a_new_fit(spark, root, out_dir):
    found = defaultdict(dict)
    for r in jobs.champion_models(spark, root, out_dir=out_dir).collect():
        found[r.ticker, r.model][r.method] = r
    actual = defaultdict(list)
    for r in jobs.score_with_registry(spark, root).collect():
        actual[r.ticker, r.model].append(r)
    assert found and set(found) == set(actual)
    rows = jobs.preparation(spark, root).matrices
    stored = spark.read.parquet(out_dir)
    again = defaultdict(list)
    for r in score_rows(stored, rows).collect():
        again[r.ticker, r.model].append(r)
    assert {(r.ticker, r.model): r.method for r in stored.collect()} == {
        key: r.method for key, methods in found.items() for r in methods.values() if r.champion}

    def r2(rows):
        mean = sum(r.actual for r in rows) / len(rows)
        total = sum((r.actual - mean) ** 2 for r in rows)
        return 1 - sum((r.actual - r.prediction) ** 2 for r in rows) / total if total > 1e-12 else None

    for key, methods in found.items():
        assert set(methods) == {"ols", "ridge", "quadratic"} and sum(r.champion for r in methods.values()) == 1
        champion = next(r for r in methods.values() if r.champion)
        assert champion.r2 >= max(r.r2 for r in methods.values()) - 1e-9 * abs(champion.r2) - 1e-15
        assert methods["ols"].n_new == len(actual[key])
        for method, scored in (("ols", actual[key]), (champion.method, again[key])):
            if (want := r2(scored)) is not None:
                assert methods[method].r2 == pytest.approx(want, rel=1e-6, abs=1e-6)


def test_drift_compares_neighbouring_months_only(spark, root):
    months = ["202401", "202402", "202403", "202404", "202405", "202406", "202407"]
    coefs = {}
    for month in months:
        for r in jobs.model_registry(spark, root, month).collect():
            coefs[r.ticker, r.model, month] = dict(zip(r.feature_names, r.coefs))
    want = {}
    for (ticker, model, month), now in coefs.items():
        before = coefs.get((ticker, model, str(int(month) - 1)))
        for f in (set(now) | set(before)) if before is not None else ():
            want[ticker, model, month, f] = before.get(f), now.get(f)
    found = {(r.ticker, r.model, r.month, r.feature): r for r in jobs.registry_drift(spark, root).collect()}
    assert want and set(found) == set(want)
    for key, (a, b) in want.items():
        r = found[key]
        assert (r.prev_coef, r.coef) == (pytest.approx(a, abs=1e-9), pytest.approx(b, abs=1e-9))
        assert r.delta == (None if a is None or b is None else pytest.approx(b - a, abs=1e-9))


def test_value_history_follows_every_load(spark, root):
    t = Tables(spark, root).observations
    loads, cells = defaultdict(set), defaultdict(dict)
    for r in t.select("source_file", "loaded_at").distinct().collect():
        loads[r.source_file].add(r.loaded_at)
    for r in sorted(type_lines(t).where("date is not null").collect(), key=lambda r: r.row_seq):
        cells[r.source_file, r.ticker, r.date, r.field][r.loaded_at] = r.alert_value, r.min_value, r.max_value
    want = set()
    for (file, *rest), values in cells.items():
        run = None
        for at in [*sorted(loads[file]), None]:
            now = values.get(at)
            if run and now != run[1]:
                want.add((file, *rest, run[0], at, run[2], *run[1]))
                run = None
            if now:
                run = (at, now, 1) if not run else (run[0], now, run[2] + 1)
    found = [tuple(r) for r in jobs.observation_value_history(spark, root).collect()]
    assert len(found) == len(set(found)) and set(found) == want


def test_merge_preview_lists_differences_and_none_after_the_merge(spark, root):
    found = {(r.ticker, r.month, r.date, r.field): r for r in refresh.reconcile_pages_with_history(spark, root).collect()}
    values = ("alert_value", "min_value", "max_value")
    new = {(r.ticker, r.month, r.date, r.field): tuple(r[v] for v in values)
           for r in sorted(refresh.collected_pages(spark, root).collect(), key=lambda r: r.row_pos)}
    months = {key[:2] for key in new}
    old = {(r.ticker, r.month, r.date, r.field): tuple(r[v] for v in values)
           for r in sorted(jobs.typed_observations(spark, root).where("date is not null").collect(), key=lambda r: r.row_seq)
           if (r.ticker, r.month) in months}
    differing = {k for k in old.keys() | new.keys() if old.get(k) != new.get(k)}
    assert differing and set(found) == differing
    for key, r in found.items():
        assert r.change == ("added" if key not in old else "removed" if key not in new else "changed")
        assert (r.old_alert, r.old_min, r.old_max) == old.get(key, (None,) * 3)
        assert (r.new_alert, r.new_min, r.new_max) == new.get(key, (None,) * 3)
    pages = refresh.collected_pages(spark, root).withColumnRenamed("row_pos", "order")
    merged = refresh.upsert_ticker_months(spark, root).withColumnRenamed("row_seq", "order")
    columns = ["ticker", "month", "date", "field", *values, "order"]
    assert compare_versions(merged.select(*columns), pages.select(*columns)).count() == 0


def test_each_watch_list_has_the_board_of_its_tickers(spark, root):
    lists = defaultdict(set)
    for r in Tables(spark, root).watchlists.collect():
        ticker = (r.ticker or "").strip(" \t\r")
        if ticker and ticker != "Ticker":
            lists[r.list_file].add(ticker)
    whole = sorted(jobs.leaderboard(spark, root).collect(), key=lambda r: r["rank"])
    found = defaultdict(list)
    for r in jobs.watchlist_leaderboards(spark, root).collect():
        found[r.list_file].append(r)
    assert found
    for name, tickers in lists.items():
        want = [r for r in whole if r.ticker in tickers]
        rows = sorted(found.pop(name, []), key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(want) + 1))
        assert [(r.ticker, r.model, r.feature) for r in rows] == [(r.ticker, r.model, r.feature) for r in want]
        assert [r.score for r in rows] == pytest.approx([r.score for r in want])
    assert not found


def test_combined_files_hold_each_period_and_are_replaced(spark, root, out_dir):
    jobs.export_combined_csv(spark, root, out_dir).count()
    found = defaultdict(list)
    for r in jobs.export_combined_csv(spark, root, out_dir).collect():
        found[r.file].append(r)
    files = [f for f in os.listdir(out_dir) if f.endswith(".csv")]
    assert files and set(found) <= set(files)
    for file in files:
        board = sorted(jobs.combine_period_results(spark, root, file[:6]).collect(), key=lambda r: r["rank"])
        rows = sorted(found[file], key=lambda r: r.line_no)
        assert [r.line_no for r in rows] == list(range(2, len(board) + 2))
        assert [tuple(r)[2:] for r in rows] == [
            (b.ticker, b.period, b.target_field, b.score, b.feature, b.coef, b.coef_abs) for b in board]
        with open(os.path.join(out_dir, file), encoding="utf-8") as fh:
            assert fh.readline().rstrip("\n") == ("﻿Ticker,Ticker_Date,Target_Field,R2_Value,Coefficient Field,"
                                                  "Coefficient Value,Coeff_Abs")


def test_a_month_that_nobody_can_be_fitted_for_has_an_empty_board(spark, data_dir, out_dir):
    stages = refresh.run_monthly_refresh(spark, os.path.join(data_dir, "sf0.001"), out_dir, "202312")
    assert stages["observations"].count() > 0
    assert [stages[s].count() for s in ("prepared", "fits", "results", "predictions", "leaderboard")] == [0] * 5


def test_shown_scores_come_from_the_files_of_the_period(spark, data_dir, out_dir):
    """A file's own name tells its period, whatever its lines say."""
    root = os.path.join(data_dir, "sf0.001")
    shown = jobs.attach_scores(spark, root)
    best = shown.where("has_result").first()
    for name in ("prediction_rows", "model_fields", "result_rows"):
        table = spark.read.parquet(f"{root}/{name}.parquet")
        if name == "result_rows":
            table = table.withColumn("ticker_date", F.lit("202401"))
        table.write.parquet(f"{out_dir}/{name}.parquet")
    assert best is not None
    assert sorted(map(tuple, jobs.attach_scores(spark, out_dir).collect())) == sorted(map(tuple, shown.collect()))
