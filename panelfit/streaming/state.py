"""Partitioned state tables kept current by streaming micro-batches.

A stream keeps its state in an ordinary Parquet table partitioned by a
coarse key (a month, or a hash bucket of a file name). Each micro-batch:

1. reads the state partitions the batch touches,
2. merges them with the batch using an idempotent rule (the latest version
   of each key wins),
3. writes the merged rows back with dynamic partition overwrite, replacing
   exactly those partitions.

The merge result is checkpointed before the overwrite so that the write
does not read the partitions it replaces. Replaying a batch after a crash
gives the same merged rows, so together with the stream checkpoint (which
records finished batches) the tables neither lose nor repeat rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit.session import materialize


# Hash partitions of tickers in stored tables. Their number is fixed, since a folder
# for each ticker costs more to write, list and open than its few rows.
TICKER_BUCKETS = 64


def ticker_bucket() -> Column:
    """The hash partition of the row's ``ticker``; readers and writers of a table must agree on it."""
    return F.pmod(F.xxhash64("ticker"), F.lit(TICKER_BUCKETS)).cast("int")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def merge_into(batch: DataFrame, path: str, partition_col: str,
               merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Merge ``batch`` into the state table at ``path`` and return the merged partitions.

    ``merge`` receives the union of the touched state partitions and the batch
    (same columns) and returns the rows to keep.
    """
    spark = batch.sparkSession
    touched = [r[0] for r in batch.select(partition_col).distinct().collect()]
    if not touched:
        return batch.limit(0)
    combined = batch
    if path_exists(spark, path):
        # Read with the batch's schema so partition values keep their declared types.
        existing = spark.read.schema(batch.schema).parquet(path).where(F.col(partition_col).isin(touched))
        combined = existing.unionByName(batch.select(*existing.columns))
    merged = materialize(merge(combined))
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition_col).parquet(path))
    return merged


def latest_by(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (a partially aggregated ``max_by``)."""
    others = [c for c in df.columns if c not in keys]
    best = F.max_by(F.struct(*others), F.struct(*order))
    return df.groupBy(*keys).agg(best.alias("_b")).select(*keys, *[F.col(f"_b.{c}").alias(c) for c in others])
