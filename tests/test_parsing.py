"""Scalar column rules."""

import datetime as dt

from pyspark.sql import functions as F

from panelfit.functions import parsing as P


def test_parse_number(spark):
    texts = ["1,204", " 7", "-0.41", "NaN", "nan", "n/a", "", None, "−1.5", "5d", "1e3", "+2."]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(P.parse_number("t")).collect()]
    assert got == [1204.0, 7.0, -0.41, None, None, None, None, None, None, None, 1000.0, 2.0]
    bad = [r[0] for r in df.select(P.is_unparsable("t")).collect()]
    assert bad == [False, False, False, False, False, True, False, False, True, True, False, False]


def test_day_of_key(spark):
    keys = ["AAA_20240601", "AAA_2024061", "AAA_20240231", "x", "B_C_20240105"]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = [r[0] for r in df.select(P.day_of_key("k")).collect()]
    assert got == [dt.date(2024, 6, 1), None, None, None, dt.date(2024, 1, 5)]
    tick = [r[0] for r in df.select(P.ticker_of_key("k")).collect()]
    assert tick == ["AAA", "AAA", "AAA", "", "B_C"]


def test_model_suffix(spark):
    df = spark.createDataFrame([("Put/Call Ratio (Ratio)_Max",), ("Wiggle ($)",), ("X_MAX",)], "m string")
    rows = df.select(P.target_field_of("m"), P.bound_of("m")).collect()
    assert [tuple(r) for r in rows] == [("Put/Call Ratio (Ratio)", "max"), ("Wiggle ($)", "min"), ("X_MAX", "min")]


def test_artifact_name(spark):
    df = spark.createDataFrame([("AAA", "Put/Call Ratio (Ratio)_Max")], "t string, m string")
    got = df.select(P.artifact_name("t", "m", F.lit("_Input_Var"))).first()[0]
    assert got == "AAAPutCall Ratio RatioMaxInputVar"
    df2 = spark.createDataFrame([("a\\b→c",)], "s string")
    assert df2.select(P.artifact_name("s")).first()[0] == "a\\b→c"


def test_month_of_path(spark):
    df = spark.createDataFrame([("AAA/AAA_202406.csv",), ("AAA/AAA.csv",), ("AAA/AAA_202406.txt",)], "p string")
    assert [r[0] for r in df.select(P.month_of_path("p")).collect()] == ["202406", None, None]


def test_score_admission(spark):
    df = spark.createDataFrame([(-0.2,), (0.0,), (0.4,), (1.0,), (None,), (float("nan"),)], "s double")
    assert [r[0] for r in df.where(P.in_open_unit_interval("s")).collect()] == [0.4]
