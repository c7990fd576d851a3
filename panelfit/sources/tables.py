"""Readers for the stored tables, with explicit schemas.

Each table is one Parquet dataset below a root folder. Reading with the
schema declared here (instead of inferring it) keeps every job's types
stable and lets Spark push filters and column selections into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()

SCHEMAS: dict[str, T.StructType] = {
    # Ticker list files, one row per data line; ticker text is raw.
    "watchlists": T.StructType([
        T.StructField("list_file", S), T.StructField("line_no", I), T.StructField("ticker", S)]),
    # Model dictionary edge list: a model (target) and one of its input alerts.
    "model_fields": T.StructType([
        T.StructField("line_no", I), T.StructField("targets", S), T.StructField("inputs", S)]),
    # Role dictionary: Input or Target per field name.
    "field_roles": T.StructType([T.StructField("field_name", S), T.StructField("role", S)]),
    # Alert whitelist.
    "alert_names": T.StructType([T.StructField("alert", S)]),
    # Stored responses of the daily snapshot request.
    "snapshot_pages": T.StructType([
        T.StructField("page_id", L), T.StructField("ticker", S), T.StructField("snap_date", T.DateType()),
        T.StructField("requested_at", T.TimestampNTZType()), T.StructField("url", S),
        T.StructField("status", I), T.StructField("html", S)]),
    # Loaded ticker-month observation files, one row per data line, values as text.
    "observations": T.StructType([
        T.StructField("ticker_date", S), T.StructField("alert_filter_name", S),
        T.StructField("alert_value", S), T.StructField("filter_value1", S), T.StructField("filter_value2", S),
        T.StructField("source_file", S), T.StructField("line_no", I),
        T.StructField("loaded_at", T.TimestampNTZType())]),
    # Stored per-ticker regression result files.
    "result_rows": T.StructType([
        T.StructField("source_file", S), T.StructField("line_no", I), T.StructField("ticker", S),
        T.StructField("ticker_date", S), T.StructField("target_field", S), T.StructField("r2_value", D),
        T.StructField("coefficient_field", S), T.StructField("coefficient_value", D)]),
    # Stored per-ticker hold-out prediction files.
    "prediction_rows": T.StructType([
        T.StructField("source_file", S), T.StructField("line_no", I), T.StructField("date", S),
        T.StructField("actual", D), T.StructField("predictions", D)]),
    # Shared tables used to derive panels of other shapes.
    "events": T.StructType([
        T.StructField("event_id", L), T.StructField("ts", T.TimestampNTZType()), T.StructField("user_id", L),
        T.StructField("event_type", S), T.StructField("value", D), T.StructField("props", S)]),
    "lineitem": T.StructType([
        T.StructField("l_orderkey", L), T.StructField("l_partkey", L), T.StructField("l_suppkey", L),
        T.StructField("l_linenumber", I), T.StructField("l_quantity", D), T.StructField("l_extendedprice", D),
        T.StructField("l_discount", D), T.StructField("l_tax", D), T.StructField("l_returnflag", S),
        T.StructField("l_linestatus", S), T.StructField("l_shipdate", T.TimestampNTZType())]),
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` below ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the tables below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.root, name)
        raise AttributeError(name)
