"""Named table sinks.

Every sink writes Parquet partitioned by its natural keys with dynamic
partition overwrite: a run replaces exactly the partitions it writes and
leaves all others, so rerunning a stopped job rewrites the same partitions
with the same rows. Paths should lie in a shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators import fitting
from panelfit.plans.export import write_partitioned
from panelfit.session import materialize
from panelfit.streaming.state import path_exists, ticker_bucket


def write_prepared(matrices: DataFrame, path: str) -> None:
    """Prepared rows, one partition per model, each file in (ticker, date) order.

    Tasks take ranges of (model, ticker), so a model's rows spread over many of them.
    """
    sc = matrices.sparkSession.sparkContext
    n = max(int(matrices.sparkSession.conf.get("spark.sql.shuffle.partitions")), sc.defaultParallelism)
    write_partitioned(matrices.repartitionByRange(n, "model", "ticker").sortWithinPartitions("model", "ticker", "date"),
                      path, ["model"])


def read_prepared(spark, path: str, models: list[str] | None = None) -> DataFrame:
    """Prepared rows written by :func:`write_prepared`; a model list prunes partitions."""
    df = spark.read.schema("ticker string, date date, feature_names array<string>, features array<double>, "
                           "y double, model string").parquet(path)
    return df.where(F.col("model").isin(models)) if models else df


def write_results(results: DataFrame, path: str, method: str = "ols") -> None:
    """Result rows (one per group and kept feature), partitioned by method and period."""
    write_partitioned(results.withColumn("method", F.lit(method)), path, ["method", "period"])


def write_ticker_results(results: DataFrame, path: str, method: str = "ols") -> None:
    """Result rows partitioned by method, period and a hash bucket of the ticker.

    What is stored of the same method, period and ticker is replaced. Rows of other
    tickers stay; those that share a bucket with a new one are written again.
    """
    parts = ["method", "period", "bucket"]
    rows = results.withColumn("method", F.lit(method)).withColumn("bucket", ticker_bucket())
    if path_exists(rows.sparkSession, path):
        rows = materialize(rows)
        stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
        kept = (stored.join(F.broadcast(rows.select(*parts).distinct()), parts, "left_semi")
                .join(rows.select("method", "period", "ticker").distinct(), ["method", "period", "ticker"], "left_anti"))
        rows = materialize(kept.unionByName(rows))
    write_partitioned(rows.repartition(*parts), path, parts)


def write_predictions(fits: DataFrame, path: str, keys: tuple[str, ...] = ("ticker", "model")) -> None:
    """Hold-out actuals and predictions in original units, partitioned by method and period."""
    rows = (fitting.fitted(fits)
            .select(*keys, "method", "period",
                    F.explode(F.arrays_zip("test_dates", "test_actual", "test_pred")).alias("r"))
            .select(*keys, "method", "period", F.col("r.test_dates").alias("date"),
                    F.col("r.test_actual").alias("actual"), F.col("r.test_pred").alias("prediction")))
    write_partitioned(rows, path, ["method", "period"])


def write_registry(fits: DataFrame, path: str) -> None:
    """Stored models (scaling, coefficients, score, chosen candidate), partitioned by method and period."""
    rows = fitting.fitted(fits).select(
        "ticker", "model", "method", "period", "candidate", "feature_names", "means", "sds", "coefs",
        "terms", "intercept", "y_mean", "y_sd", "score")
    write_partitioned(rows, path, ["method", "period"])


def write_search_results(fits: DataFrame, path: str) -> None:
    """Search results in the result layout: one row per group, null coefficient columns, method 'search'."""
    rows = fitting.fitted(fits).select(
        "ticker", "model", "period", "r2", "score", F.lit(None).cast("string").alias("feature"),
        F.lit(None).cast("int").alias("feature_pos"), F.lit(None).cast("double").alias("coef"),
        F.lit("search").alias("method"))
    write_partitioned(rows, path, ["method", "period"])


def write_quarantine(quarantined: DataFrame, path: str) -> None:
    """Quarantined observation lines, partitioned by reason."""
    write_partitioned(quarantined, path, ["reason"])


def write_observations(observations: DataFrame, path: str) -> None:
    """Collected or merged observations, one partition per month and ticker.

    Only the ticker-months present in ``observations`` are replaced. Each
    ticker-month is written by one task, in date order.
    """
    ordered = observations.repartition("month", "ticker").sortWithinPartitions("month", "ticker", "date")
    write_partitioned(ordered, path, ["month", "ticker"])


def read_partitioned(spark, path: str, schema: str | None = None) -> DataFrame:
    """Read a sink back; pass ``schema`` to keep declared partition column types."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(path)
