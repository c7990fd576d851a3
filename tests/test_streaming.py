"""Streams reach the batch results, whatever the arrival order and with a restart."""

import os
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelfit.functions.parsing import is_unparsable
from panelfit.operators import extract
from panelfit.sources import dictionaries
from panelfit.sources.tables import read_table
from panelfit.streaming import streams


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _split_pages(spark, src_root, dst, parts):
    pages = read_table(spark, src_root, "snapshot_pages")
    ranked = pages.withColumn("_b", F.ntile(parts).over(Window.orderBy("requested_at", "page_id")))
    for i in range(1, parts + 1):
        ranked.where(F.col("_b") == i).drop("_b").coalesce(1).write.parquet(f"{dst}/_b{i}")
        (f,) = [x for x in os.listdir(f"{dst}/_b{i}") if x.endswith(".parquet")]
        os.rename(f"{dst}/_b{i}/{f}", f"{dst}/snapshot_pages-{i:03d}.parquet")
    return pages


def test_page_stream_with_restart_matches_batch(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.01")
    staged = os.path.join(out_dir, "arrivals")
    pages = _split_pages(spark, root, staged, 4)
    wl = dictionaries.alert_whitelist(read_table(spark, root, "alert_names"))
    work = os.path.join(out_dir, "work")
    # First run stops after two files; the second resumes from saved progress.
    q = streams.start_pages_stream(streams.table_stream(spark, staged, "snapshot_pages", 1), wl, work,
                                   available_now=False)
    while len(q.recentProgress) < 2 or q.lastProgress["numInputRows"] == 0:
        q.awaitTermination(1)
        if len([p for p in q.recentProgress if p["numInputRows"] > 0]) >= 2:
            break
    q.stop()
    q = streams.start_pages_stream(streams.table_stream(spark, staged, "snapshot_pages", 1), wl, work)
    q.awaitTermination()
    want_c = _rows(extract.complete_months(pages))
    assert _rows(streams.read_completeness(spark, work)) == want_c
    want_o = _rows(extract.collect_observations(pages, wl))
    assert _rows(streams.read_observations(spark, work)) == want_o


def test_page_batch_replayed_after_a_stop_between_its_writes(spark, data_dir, out_dir, monkeypatch):
    root = os.path.join(data_dir, "sf0.01")
    pages = read_table(spark, root, "snapshot_pages")
    late, month = pages.agg(F.max("ticker"), F.date_format(F.min("snap_date"), "yyyyMM")).first()
    known = pages.where(F.col("ticker") != late)
    # A ticker that is new to the stream, with pages of one month only.
    new = pages.where((F.col("ticker") == late) & (F.date_format("snap_date", "yyyyMM") == month))
    paths = streams.PageStreamPaths(out_dir)
    apply = streams._pages_batch(dictionaries.alert_whitelist(read_table(spark, root, "alert_names")), paths,
                                 extract.DEFAULT_AS_OF)
    apply(known, 0)

    def stop(*_):
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(extract, "complete_months", stop)
        with pytest.raises(InterruptedError):
            apply(new, 1)
    apply(new, 1)
    want = _rows(extract.complete_months(known.union(new)))
    assert len({row[1] for row in want if row[0] == late}) > 1
    assert _rows(streams.read_completeness(spark, out_dir)) == want


def test_load_stream_matches_batch(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "odd")
    work = os.path.join(out_dir, "loads")
    q = streams.start_loads_stream(streams.table_stream(spark, root, "observations"), work)
    q.awaitTermination()
    got = {r.source_file: (r.loaded_at, r.loads, r.lines, r.unparsable)
           for r in streams.read_load_summary(spark, work).collect()}
    obs = read_table(spark, root, "observations")
    latest = obs.groupBy("source_file").agg(F.max("loaded_at").alias("loaded_at"),
                                            F.countDistinct("loaded_at").alias("loads"))
    bad = is_unparsable("alert_value") | is_unparsable("filter_value1") | is_unparsable("filter_value2")
    cur = (obs.join(latest.select("source_file", "loaded_at"), ["source_file", "loaded_at"], "left_semi")
           .groupBy("source_file", "line_no").agg(F.max(bad).alias("bad"))
           .groupBy("source_file").agg(F.count(F.lit(1)).alias("lines"), F.count_if("bad").alias("unparsable")))
    want = {r.source_file: (r.loaded_at, r.loads, r.lines, r.unparsable)
            for r in latest.join(cur, "source_file").collect()}
    assert got == want


def test_page_stream_keeps_a_bounded_number_of_partitions(spark, out_dir):
    # Pages made up for the test: one filter row on each day of June, of many tickers.
    html = "<html><table><tr><td>Price</td><td></td><td>1</td><td>2</td><td></td></tr></table></html>"
    pages = spark.range(100 * 30).select(
        F.col("id").alias("page_id"), F.concat(F.lit("T"), F.floor(F.col("id") / 30)).alias("ticker"),
        F.date_add(F.lit("2024-06-01"), (F.col("id") % 30).cast("int")).alias("snap_date"),
        F.lit("2024-07-01 00:00:00").cast("timestamp_ntz").alias("requested_at"), F.lit("").alias("url"),
        F.lit(200).alias("status"), F.lit(html).alias("html"))
    apply = streams._pages_batch(spark.createDataFrame([], "field string"), streams.PageStreamPaths(out_dir), extract.DEFAULT_AS_OF)
    apply(pages, 0)
    assert streams.read_observations(spark, out_dir).count() == 3000
    failed = pages.where("page_id = 31").withColumns({
        "page_id": F.lit(9999).cast("bigint"), "status": F.lit(500), "requested_at": F.col("requested_at") + F.expr("INTERVAL 1 DAY")})
    apply(failed, 1)
    left = streams.read_observations(spark, out_dir)
    assert left.count() == 2970 and left.where("ticker = 'T1'").count() == 0
    assert len(os.listdir(os.path.join(out_dir, "observations", "month=202406"))) <= 64
