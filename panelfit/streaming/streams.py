"""Streams over fetched pages and observation loads.

Pages stream: the latest fetch of every (ticker, day) is kept in a state
table partitioned by month. After each micro-batch, month completeness is
recomputed from that table for the months the batch touched and those in which
some ticker has no row yet, and written over those month partitions. The
observation rows are partitioned by month and a hash bucket of the ticker. The
partitions with ticker-months that the batch touched are rebuilt from the latest
pages. Each gets a placeholder row, so that one whose months are all incomplete
is replaced too; readers skip placeholders. A late fetch of an old day simply
updates its month.

Loads stream: the lines of each file's latest load are kept in a state table
partitioned by a hash bucket of the file name, next to the set of load times
seen per file. A newer load replaces the lines of the older one.

Both streams record progress in a checkpoint folder; a restarted stream
resumes after the last finished batch, and replaying a batch rewrites the
same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from panelfit.functions.parsing import is_unparsable
from panelfit.operators import extract
from panelfit.session import materialize
from panelfit.sources.tables import SCHEMAS
from panelfit.streaming.state import latest_by, merge_into, path_exists, ticker_bucket

OBSERVATION_COLUMNS = ["page_id", "row_pos", "ticker", "date", "month", "field", "kind",
                       "alert_value", "min_value", "max_value"]
OBSERVATION_SCHEMA = ("page_id bigint, row_pos int, ticker string, date date, month string, field string, "
                      "kind string, alert_value double, min_value double, max_value double")
# Hash buckets of the load-state table: a batch rewrites only the buckets of
# the files it touches, so more buckets mean smaller rewrites per batch.
LOAD_BUCKETS = 256
LINE_STATE_SCHEMA = "bucket int, source_file string, loaded_at timestamp_ntz, line_no int, bad boolean"
LOAD_STATE_SCHEMA = "bucket int, source_file string, loaded_at timestamp_ntz"


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read the files of table ``name`` below ``root`` as a stream, with the table's schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Matches single files as well as folders of part files.
    return reader.parquet(f"{root.rstrip('/')}/{name}*.parquet")


# ---------------------------------------------------------------- pages

class PageStreamPaths:
    def __init__(self, work_dir: str):
        base = work_dir.rstrip("/")
        self.checkpoint = f"{base}/_progress"
        self.latest = f"{base}/latest_pages"
        self.completeness = f"{base}/month_completeness"
        self.observations = f"{base}/observations"


def _months_to_count(batch: DataFrame, state: DataFrame, completeness: str) -> DataFrame:
    """``month`` of the batch's pages, and every other in which a ticker has no completeness row.

    The completeness table itself tells which rows are missing, so a batch that
    is replayed after a stop between two writes adds them too.
    """
    spark = state.sparkSession
    if not path_exists(spark, completeness):
        return state.select("month").distinct()
    n_tickers = state.select("ticker").distinct().count()
    whole = (spark.read.schema(COMPLETENESS_SCHEMA).parquet(completeness).groupBy("month")
             .agg(F.count(F.lit(1)).alias("tickers")).where(F.col("tickers") == n_tickers))
    return batch.select("month").union(state.select("month").distinct().join(whole, "month", "left_anti")).distinct()


def _pages_batch(whitelist: DataFrame, paths: PageStreamPaths, as_of: dt.date):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        b = batch.withColumn("month", F.date_format("snap_date", "yyyyMM"))
        spark = batch.sparkSession
        merge_into(b, paths.latest, "month",
                   lambda df: latest_by(df, ["ticker", "snap_date"], ["requested_at", "page_id"]))
        state = spark.read.schema(b.schema).parquet(paths.latest)
        # Over all tickers, replacing only these month partitions.
        months = _months_to_count(b, state, paths.completeness).select(
            F.to_date(F.concat("month", F.lit("01")), "yyyyMMdd").alias("month_start"))
        (materialize(extract.complete_months(state.drop("month"), as_of, state.select("ticker").distinct(),
                                             months))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month").parquet(paths.completeness))
        # Rebuilt from the latest pages, so a replayed batch mends whatever a stop left behind.
        touched = b.select("month", ticker_bucket().alias("bucket")).distinct()
        pages = state.withColumn("bucket", ticker_bucket()).join(F.broadcast(touched), ["month", "bucket"], "left_semi")
        rows = extract.collect_observations(pages.drop("month", "bucket"), whitelist, as_of)
        placeholders = touched.select("*", *[F.lit(None).cast(rows.schema[c].dataType).alias(c)
                                             for c in OBSERVATION_COLUMNS if c != "month"])
        (rows.withColumn("bucket", ticker_bucket()).unionByName(placeholders).repartition("month", "bucket")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("month", "bucket").parquet(paths.observations))
    return apply


def start_pages_stream(pages: DataFrame, whitelist: DataFrame, work_dir: str,
                       as_of: dt.date = extract.DEFAULT_AS_OF, available_now: bool = True) -> StreamingQuery:
    """Start keeping page state, month completeness and observations current below ``work_dir``."""
    paths = PageStreamPaths(work_dir)
    writer = pages.writeStream.foreachBatch(_pages_batch(whitelist, paths, as_of)) \
        .option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


COMPLETENESS_SCHEMA = ("ticker string, days_planned int, days_usable int, complete boolean, first_missing date, "
                       "month string")


def read_completeness(spark: SparkSession, work_dir: str) -> DataFrame:
    return (spark.read.schema(COMPLETENESS_SCHEMA).parquet(PageStreamPaths(work_dir).completeness)
            .select("ticker", "month", "days_planned", "days_usable", "complete", "first_missing"))


def read_observations(spark: SparkSession, work_dir: str) -> DataFrame:
    path = PageStreamPaths(work_dir).observations
    if not path_exists(spark, path):
        return spark.createDataFrame([], OBSERVATION_SCHEMA)
    return (spark.read.schema(OBSERVATION_SCHEMA).parquet(path)
            .where(F.col("kind").isNotNull()).select(*OBSERVATION_COLUMNS))


# ---------------------------------------------------------------- observation loads

class LoadStreamPaths:
    def __init__(self, work_dir: str):
        base = work_dir.rstrip("/")
        self.checkpoint = f"{base}/_progress"
        self.lines = f"{base}/current_lines"
        self.loads = f"{base}/loads_seen"


def _latest_load_lines(df: DataFrame, buckets: int) -> DataFrame:
    """Each line of a file's latest load once. A task holds one bucket, however many lines arrive at once."""
    latest = F.max("loaded_at").over(Window.partitionBy("bucket", "source_file"))
    return (df.repartitionById(buckets, F.col("bucket")).withColumn("latest", latest).where("loaded_at = latest")
            .groupBy("bucket", "source_file", "loaded_at", "line_no").agg(F.max("bad").alias("bad")))


def _loads_batch(paths: LoadStreamPaths, buckets: int):
    def apply(batch: DataFrame, epoch_id: int) -> None:
        bucket = F.pmod(F.xxhash64("source_file"), F.lit(buckets)).cast("int")
        bad = is_unparsable("alert_value") | is_unparsable("filter_value1") | is_unparsable("filter_value2")
        lines = batch.select(bucket.alias("bucket"), "source_file", "loaded_at", "line_no", bad.alias("bad"))
        merge_into(lines, paths.lines, "bucket", lambda df: _latest_load_lines(df, buckets))
        loads = lines.select("bucket", "source_file", "loaded_at").distinct()
        merge_into(loads, paths.loads, "bucket", lambda df: df.distinct())
    return apply


def start_loads_stream(observations: DataFrame, work_dir: str, available_now: bool = True,
                       buckets: int = LOAD_BUCKETS) -> StreamingQuery:
    """Start keeping each file's latest load current below ``work_dir``.

    ``buckets`` must stay the same for the life of ``work_dir``.
    """
    paths = LoadStreamPaths(work_dir)
    writer = observations.writeStream.foreachBatch(_loads_batch(paths, buckets)) \
        .option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_load_summary(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per file: latest load time, loads seen, lines of the latest load and how many hold bad values.

    The stored lines are distinct, so counting them needs no shuffle of lines.
    """
    paths = LoadStreamPaths(work_dir)
    lines = (spark.read.schema(LINE_STATE_SCHEMA).parquet(paths.lines).groupBy("source_file")
             .agg(F.max("loaded_at").alias("loaded_at"), F.count("line_no").alias("lines"),
                  F.count_if("bad").alias("unparsable")))
    loads = spark.read.schema(LOAD_STATE_SCHEMA).parquet(paths.loads).groupBy("source_file").agg(F.countDistinct("loaded_at").alias("loads"))
    return lines.join(loads, "source_file").select("source_file", "loaded_at", "loads", "lines", "unparsable")
