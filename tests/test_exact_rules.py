"""Ranks, constants and text rules on rows where rounding, size or odd text matter."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelfit.functions.parsing import parse_number
from panelfit.operators import extract, linear
from panelfit.plans import refresh
from panelfit.streaming.streams import table_stream


@pytest.mark.parametrize("n", [6, 20])
def test_constants_are_told_by_raw_values(n):
    y = np.full(n, 0.1)
    mean, sd = linear.zscore_stats(y.reshape(-1, 1))
    assert (mean[0], sd[0]) == (0.1, 1.0)
    assert linear.holdout_r2(y, y) == 1.0
    assert linear.holdout_r2(y, y + 1) == 0.0
    x = np.arange(n, dtype=float).reshape(-1, 1)
    fit = linear.fit_ols((x - x.mean()) / x.std(), y - mean[0], x, y)
    assert fit.intercept == 0.0


def test_number_text_may_not_end_in_a_line_break(spark):
    df = spark.createDataFrame([("12",), ("12\n",), ("12\r",), (" 1,200 ",)], "t string")
    assert [r[0] for r in df.select(parse_number("t")).collect()] == [12.0, None, None, 1200.0]


def test_references_are_decoded_once(spark):
    df = spark.createDataFrame([("caf&eacute; &#128512; &#38;lt; &amp;amp; &nosuch; a&b",)], "t string")
    assert df.select(extract.decode_entities(F.col("t"))).first()[0] == "café 😀 &lt; &amp; &nosuch; a&b"


def test_stream_reads_files_and_folders(spark, data_dir, out_dir):
    pages = spark.read.parquet(os.path.join(data_dir, "sf0.001", "snapshot_pages.parquet"))
    pages.repartition(3).write.parquet(out_dir + "/snapshot_pages.parquet")
    for root in (out_dir, os.path.join(data_dir, "sf0.001")):
        seen = []
        query = (table_stream(spark, root, "snapshot_pages").writeStream.trigger(availableNow=True)
                 .foreachBatch(lambda df, _, seen=seen: seen.append(df.count())).start())
        query.awaitTermination()
        assert sum(seen) == pages.count()


def test_two_months_refreshed_into_one_folder(spark, data_dir, out_dir):
    root = os.path.join(data_dir, "sf0.001")
    both = refresh.staged_monthly_refresh(spark, root, out_dir=out_dir).collect()
    for month in ("202405", "202406"):
        fresh = refresh.monthly_refresh_end_to_end(spark, root, month).collect()
        key = ("ticker", "model", "feature")
        assert sorted(tuple(r[k] for k in key) for r in both if r["period"] == month) == \
            sorted(tuple(r[k] for k in key) for r in fresh)
