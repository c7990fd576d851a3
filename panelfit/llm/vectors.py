"""A set of query vectors against all vectors, in blocks that fit a task.

Rows are dealt into blocks by their id, and every block meets every block of
queries once. A task thus holds one block of each, however large the tables or
a group of copies get, and a lost task repeats one such meeting.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

#: Bytes of single-precision components in a block, of rows or of queries.
BLOCK_BYTES = 32 << 20


def is_finite(vector: str) -> Column:
    """Whether a vector is there, has components, and none is null, infinite or not a number."""
    limit = F.lit(float("inf"))
    # Spark holds NaN to be greater than infinity.
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: F.coalesce((x < limit) & (x > -limit), F.lit(False))), F.lit(False))


def matrix(table: pa.Table, vector: str) -> np.ndarray:
    """The vectors of a block, all of one length, as rows in double precision."""
    values = pa.chunked_array(table.column(vector)).combine_chunks().flatten().to_numpy()
    return values.reshape(table.num_rows, -1).astype(np.float64)


def search_blocks(rows: DataFrame, queries: DataFrame, vector: str,
                  search: Callable[[pa.Table, pa.Table], pa.Table], schema: str,
                  block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``search(rows, queries)`` for every block of ``rows`` with every block of ``queries``.

    Both tables have an integer ``id`` and the array column ``vector``. Only
    vectors of one length meet. Each table is ordered by ``id`` when
    ``search`` gets it, so that a repeated task gives the same result.
    """
    spark = rows.sparkSession

    def blocks(table: DataFrame) -> int:
        components = table.agg(F.sum(F.size(vector).cast("long"))).first()[0] or 0
        return -(-4 * components // block_bytes) or 1

    n_rows, n_queries = max(blocks(rows), 2 * spark.sparkContext.defaultParallelism), blocks(queries)

    def dealt(table: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return table.select(
            "*", F.size(vector).alias("_length"), F.pmod(F.xxhash64("id"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other)).groupBy("_length", "_rows", "_queries")

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not left.num_rows or not right.num_rows:
            return empty
        return search(left.sort_by("id"), right.sort_by("id"))

    empty = to_arrow_schema(spark.createDataFrame([], schema).schema).empty_table()
    return (dealt(rows, "_rows", n_rows, "_queries", n_queries)
            .cogroup(dealt(queries, "_queries", n_queries, "_rows", n_rows)).applyInArrow(run, schema))


def best(found: DataFrame, keys: list[str], order: list[Column], k: int) -> DataFrame:
    """The first ``k`` rows of each key, numbered from 1 in ``rank``; each task keeps only ``k`` before the shuffle."""
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)
