"""Builders of small typed panels for tests."""

import datetime as dt

from pyspark.sql import functions as F

TYPED = ("ticker string, date date, field string, alert_value double, min_value double, "
         "max_value double, row_seq int")


def day(i: int) -> dt.date:
    return dt.date(2024, 6, 1) + dt.timedelta(days=i - 1)


def typed(spark, rows):
    """rows: (ticker, day number, field, alert, min, max, row_seq)."""
    data = [(t, day(d), f, a, lo, hi, s) for t, d, f, a, lo, hi, s in rows]
    df = spark.createDataFrame(data, TYPED)
    return df.select("*", F.date_format("date", "yyyyMM").alias("month"),
                     F.concat("ticker", F.lit("/"), "ticker", F.lit("_"), F.date_format("date", "yyyyMM"),
                              F.lit(".csv")).alias("source_file"))


def dictionary(spark, pairs):
    """pairs: (model, input) in file order."""
    return spark.createDataFrame([(i + 2, m, f) for i, (m, f) in enumerate(pairs)],
                                 "line_no int, targets string, inputs string")
