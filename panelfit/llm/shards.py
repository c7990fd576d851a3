"""Shuffled training shards by a two-pass external shuffle.

First every row goes, by seeded hashes of its ``doc_id``, to one of many buckets
that each fit in memory; then each bucket is shuffled on its own and written.
A shard is a fixed set of buckets, so it is shuffled as a whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Text bytes that a bucket holds on average.
BUCKET_BYTES = 16 << 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """The shard whose seeded hash with ``key`` is highest.

    With one shard more, a row either stays or moves to the new one.
    """
    draws = [F.struct(F.xxhash64(F.lit(seed), key, F.lit(s)), F.lit(s).alias("shard")) for s in range(shards)]
    return F.array_max(F.array(*draws))["shard"]


def write_shuffled_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write every row of ``docs`` into shuffled shards below ``path``.

    Adds ``shard``, ``bucket`` and ``place`` (in the bucket) to all columns; a
    column that has one of these names already gives way. Empty and null texts
    are rows like any other, and repeated rows stay repeated.
    """
    docs = docs.drop("shard", "bucket", "place")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = size // (shards * BUCKET_BYTES) + 1
    dealt = docs.withColumns({
        "shard": shard_of(F.col("doc_id"), shards, seed),
        "bucket": F.pmod(F.xxhash64(F.lit(seed), F.lit("bucket"), "doc_id"), F.lit(buckets))})
    order = [("doc_id", "ascending"), ("text", "ascending")]

    def shuffle(key: tuple, rows: pa.Table) -> pa.Table:
        # Rows arrive in any order: sort them, so that a repeated task shuffles alike.
        rows = rows.take(pa.compute.sort_indices(rows, order))
        draw = np.random.default_rng([seed, *(k.as_py() for k in key)])
        places = np.arange(rows.num_rows)
        draw.shuffle(places)  # NumPy's shuffle is Fisher and Yates'
        return rows.take(pa.array(places)).append_column("place", pa.array(np.arange(rows.num_rows)))

    schema = dealt.withColumn("place", F.lit(0).cast("long")).schema
    dealt.groupBy("shard", "bucket").applyInArrow(shuffle, schema).write.parquet(path)


def read_shuffled_shards(spark, path: str) -> DataFrame:
    """The written rows with their ``shard`` and ``slot``, the place in it, gapless from 0."""
    rows = spark.read.parquet(path)
    sizes = rows.groupBy("shard", "bucket").count()
    before = sizes.select("shard", "bucket", (F.sum("count").over(Window.partitionBy("shard").orderBy("bucket"))
                                              - F.col("count")).alias("before"))
    return (rows.join(before, ["shard", "bucket"]).withColumn("slot", F.col("before") + F.col("place"))
            .drop("bucket", "place", "before"))
