"""Required outputs are written, read back equal to what went in, and limited to a watch list if one is given."""

import json
import os

import pytest
from pyspark.sql import functions as F

from panelfit import jobs
from panelfit.operators import extract
from panelfit.plans import sinks
from panelfit.sources import dictionaries
from panelfit.sources.tables import read_table


def rows(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=str)


def test_feature_lists_are_two_json_files(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    returned = {r.role: json.loads(r.names_json) for r in jobs.export_feature_lists(spark, root, out_dir).collect()}
    written = {}
    for role in ("input", "target"):
        with open(os.path.join(out_dir, f"common_{role}_features.txt"), encoding="utf-8") as fh:
            written[role] = json.load(fh)
    assert returned == written
    common = jobs.find_common_features(spark, root).collect()
    assert sum(map(len, written.values())) == len(common)


def test_prepared_rows_spread_over_more_files_than_models(spark, data_dir, out_dir):
    matrices = jobs.preparation(spark, os.path.join(data_dir, "sf0.01")).matrices
    path = os.path.join(out_dir, "prepared")
    sinks.write_prepared(matrices, path)
    stored = sinks.read_prepared(spark, path)
    columns = ["ticker", "model", "date", "feature_names", "features", "y"]
    assert rows(stored, *columns) == rows(matrices, *columns)
    models = [r.model for r in matrices.select("model").distinct().collect()]
    assert stored.select(F.input_file_name()).distinct().count() > len(models)
    assert {r.model for r in sinks.read_prepared(spark, path, models[:1]).collect()} == set(models[:1])


def test_result_rows_by_method_and_period(spark, data_dir, out_dir):
    results = jobs.fit_ols_panel(spark, os.path.join(data_dir, "sf0.001"))
    sinks.write_results(results, out_dir)
    stored = spark.read.parquet(out_dir).where("method = 'ols' and period = 202406")
    columns = ["ticker", "model", "feature", "feature_pos", "coef", "score"]
    assert rows(stored, *columns) == rows(results, *columns) != []


def test_quarantined_lines(spark, data_dir, out_dir):
    bad = jobs.quarantine_bad_observations(spark, os.path.join(data_dir, "sf0.01"))
    path = os.path.join(out_dir, "bad")
    sinks.write_quarantine(bad, path)
    assert rows(spark.read.parquet(path), *bad.columns) == rows(bad, *bad.columns)


def test_watch_list_leaves_out_other_tickers_and_changes_no_result(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    every = jobs.fit_ols_panel(spark, root)
    listed = [r.ticker for r in every.select("ticker").distinct().orderBy("ticker").limit(2).collect()]
    some = jobs.fit_ols_panel(spark, root, tickers=spark.createDataFrame([(t,) for t in listed], "ticker string"))
    columns = ["ticker", "model", "feature", "coef", "score"]
    assert rows(some, *columns) == rows(every.where(F.col("ticker").isin(listed)), *columns)


def test_result_ranks_follow_score_then_target(spark, data_dir):
    ranked = {}
    for r in jobs.rank_results(spark, os.path.join(data_dir, "sf0.01")).collect():
        ranked.setdefault(r.ticker, []).append(r)
    assert ranked
    for lines in ranked.values():
        lines.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in lines] == list(range(1, len(lines) + 1))
        assert [r.score for r in lines] == sorted((r.score for r in lines), reverse=True)
        for a, b in zip(lines, lines[1:]):
            assert a.score > b.score or a.target_field >= b.target_field


def test_pooled_fits_use_the_dates_of_all_months(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    fitted = {(r.ticker, r.model) for r in jobs.pooled_month_universe_fits(spark, root).collect()}
    days = {(r.ticker, r.model): r.n for r in jobs.period_label(spark, root).collect()}
    month = {(r.ticker, r.model): r["count"] for r in
             jobs.preparation(spark, root).matrices.groupBy("ticker", "model").count().collect()}
    assert fitted and fitted <= days.keys()
    assert any(days[g] > month.get(g, 0) for g in fitted)


def test_page_bodies_are_parsed_once(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    names = dictionaries.alert_whitelist(read_table(spark, root, "alert_names"))
    found = extract.collect_observations(read_table(spark, root, "snapshot_pages"), names)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    # One scan tells the usable pages, another reads the chosen bodies.
    assert plan.count("html#") and plan.count("Relation [") <= 3
    assert plan.count("posexplode(") == 1
