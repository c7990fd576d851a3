"""Sinks replace only what they write; legacy files have the legacy shape."""

import os

from pyspark.sql import functions as F

from panelfit import jobs
from panelfit.operators import extract, fitting
from panelfit.plans import refresh, sinks
from panelfit.sources import dictionaries
from panelfit.sources.tables import read_table


def test_observation_sink_replaces_only_written_ticker_months(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.01")
    path = os.path.join(out_dir, "obs")
    merged = refresh.upsert_ticker_months(spark, root)
    sinks.write_observations(merged, path)
    schema = merged.schema.simpleString()[len("struct<"):-1].replace(":", " ")
    before = sinks.read_partitioned(spark, path, schema)
    n_before = before.count()
    (tick, month) = before.select("ticker", "month").orderBy("ticker", "month").first()
    one = merged.where((F.col("ticker") == tick) & (F.col("month") == month)).limit(1)
    sinks.write_observations(one, path)
    after = sinks.read_partitioned(spark, path, schema)
    replaced = merged.where((F.col("ticker") == tick) & (F.col("month") == month)).count()
    assert after.count() == n_before - replaced + 1
    # Writing the same rows again changes nothing.
    sinks.write_observations(one, path)
    assert sinks.read_partitioned(spark, path, schema).count() == n_before - replaced + 1


def test_merge_is_idempotent(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    t_pages = read_table(spark, root, "snapshot_pages")
    wl = dictionaries.alert_whitelist(read_table(spark, root, "alert_names"))
    new = extract.collect_observations(t_pages, wl)
    once = refresh.upsert_ticker_months(spark, root)
    history_again = once.where("origin = 'history'").select(
        "ticker", "month", "date", "field", "alert_value", "min_value", "max_value",
        F.col("row_seq"), F.lit(None).cast("timestamp_ntz").alias("loaded_at"),
        F.lit("x").alias("source_file"))
    twice = refresh.merge_ticker_months(history_again.unionByName(
        once.where("origin = 'pages'").select(
            "ticker", "month", "date", "field", "alert_value", "min_value", "max_value", "row_seq",
            F.lit(None).cast("timestamp_ntz").alias("loaded_at"), F.lit("x").alias("source_file"))), new)
    cols = ["ticker", "month", "date", "field", "alert_value", "min_value", "max_value", "origin"]
    assert sorted(map(tuple, once.select(cols).collect()), key=str) == \
        sorted(map(tuple, twice.select(cols).collect()), key=str)


def test_observation_csv_shape(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    back = jobs.export_observation_csv(spark, root, out_dir)
    rows = back.collect()
    typed = jobs.typed_observations(spark, root).where("date IS NOT NULL")
    assert len(rows) == typed.count()
    first = sorted({r.path for r in rows})[0]
    with open(os.path.join(out_dir, first), "rb") as fh:
        head = fh.readline()
    assert head.startswith(b"\xef\xbb\xbf\"Ticker_Date\",\"Alert_Filter_Name\"")
    with open(os.path.join(out_dir, first), encoding="utf-8-sig") as fh:
        lines = fh.read().splitlines()
    assert all(line.startswith('"') and line.endswith('"') for line in lines)
    days = [r.ticker_date[-8:] for r in sorted((r for r in rows if r.path == first), key=lambda r: r.line_no)]
    assert days == sorted(days, reverse=True)


def test_matrix_csv_cells(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    back = jobs.export_matrices_csv(spark, root, out_dir).collect()
    m = jobs.prepare_model_matrices(spark, root).collect()
    assert len(back) == sum(len(r.features) + 1 for r in m)
    assert all(" " in r.file or r.file.isalnum() or r.file.endswith(".csv") for r in back)
    assert not any(ch in r.file[:-4] for r in back for ch in "_()%/$,")


def test_registry_rescoring_reproduces_predictions(spark, data_dir, out_dir):
    from panelfit.operators.registry import score_rows
    root = os.path.join(data_dir, "sf0.01")
    prep = jobs.preparation(spark, root)
    fits = fitting.fit_groups(prep.matrices)
    path = os.path.join(out_dir, "registry")
    sinks.write_registry(fits, path)
    stored = spark.read.parquet(path)
    split = jobs.prep_ops.chronological_split(prep.matrices).where("split = 'test'")
    test_rows = prep.matrices.join(split.select("ticker", "model", "date"), ["ticker", "model", "date"])
    rescored = {(r.ticker, r.model, r.date): r.prediction for r in score_rows(stored, test_rows).collect()}
    direct = {(r.ticker, r.model, r.date): r.prediction for r in fitting.holdout_rows(fits).collect()}
    assert rescored.keys() == direct.keys()
    for k, v in direct.items():
        assert abs(rescored[k] - v) <= 1e-9 * max(1.0, abs(v))


def test_staged_refresh_restarts_from_written_stages(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    first = refresh.run_monthly_refresh(spark, root, out_dir)
    board = sorted(map(tuple, first["leaderboard"].collect()))
    again = refresh.run_monthly_refresh(spark, root, out_dir)
    assert sorted(map(tuple, again["leaderboard"].collect())) == board
    lazy = refresh.monthly_refresh_end_to_end(spark, root)
    cols = ["ticker", "model", "feature"]
    assert sorted(map(tuple, lazy.select(cols).collect())) == \
        sorted(map(tuple, again["leaderboard"].select(cols).collect()))


def test_refit_replaces_only_changed_tickers(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.01")
    path = os.path.join(out_dir, "results")
    sinks.write_ticker_results(jobs.fit_ols_panel(spark, root), path)
    refresh.refit_changed_tickers(spark, root, path)
    stored = spark.read.parquet(path).where("method = 'ols'")
    want = refresh.incremental_refit(spark, root)
    cols = ["ticker", "model", "feature"]
    got = {tuple(r[c] for c in cols): (round(r.score, 9), round(r.coef, 9)) for r in stored.collect()}
    exp = {tuple(r[c] for c in cols): (round(r.score, 9), round(r.coef, 9)) for r in want.collect()}
    assert got == exp


def test_collection_report_counts(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    pages = read_table(spark, root, "snapshot_pages")
    wl = dictionaries.alert_whitelist(read_table(spark, root, "alert_names"))
    report = {r.metric: r.value for r in extract.collection_report(pages, wl).collect()}
    assert report["rows_written"] == extract.collect_observations(pages, wl).count()
    usable = extract.latest_page_per_day(pages).where("usable AND snap_date <= DATE'2024-07-12'").count()
    assert report["pages_kept"] + report["pages_dropped"] == usable


def test_search_outputs(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    fits = jobs.fits(spark, root, method="search")
    sinks.write_search_results(fits, os.path.join(out_dir, "results"))
    sinks.write_registry(fits, os.path.join(out_dir, "registry"))
    sinks.write_predictions(fits, os.path.join(out_dir, "predictions"))
    res = spark.read.parquet(os.path.join(out_dir, "results")).collect()
    assert res and all(r.method == "search" and r.feature is None and r.coef is None for r in res)
    reg = spark.read.parquet(os.path.join(out_dir, "registry")).collect()
    assert {r.ticker for r in reg} == {r.ticker for r in res}
    assert all(r.candidate and r.method == "search" for r in reg)
    preds = spark.read.parquet(os.path.join(out_dir, "predictions"))
    assert preds.count() == fitting.holdout_rows(fits).count()


def test_stored_results_take_few_partitions_and_replace_by_ticker(spark, out_dir):
    def results(tickers, score):
        return tickers.select(F.concat(F.lit("T"), "id").alias("ticker"), F.lit("202406").alias("period"), F.lit(score).alias("score"))

    path = os.path.join(out_dir, "results")
    sinks.write_ticker_results(results(spark.range(500), 0.1), path)
    sinks.write_ticker_results(results(spark.range(3), 0.9), path)
    stored = {r.ticker: r.score for r in spark.read.parquet(path).collect()}
    assert stored == {f"T{i}": 0.9 if i < 3 else 0.1 for i in range(500)}
    assert spark.read.parquet(path).count() == 500
    assert len(os.listdir(os.path.join(path, "method=ols", "period=202406"))) <= 64
