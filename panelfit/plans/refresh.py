"""Monthly refresh: collect pages, merge into the history, prepare, fit and rank.

The merge replaces exactly the ticker-months that the pages complete and
keeps every other history row. Written as a table partitioned by
``(month, ticker)`` with dynamic partition overwrite, it rewrites only those
partitions, so a rerun after a stop rewrites the same partitions with the
same rows (idempotent).

``run_monthly_refresh`` writes every stage (observations, prepared rows,
fits, results, predictions, leaderboard) below an output folder and reads it
back before the next stage. The written tables cut the lineage, so a lost
executor never recomputes earlier stages, and a restarted run resumes after
the last stage whose output is complete.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelfit import jobs
from panelfit.operators import extract, fitting
from panelfit.operators import prepare as prep_ops
from panelfit.operators.history import VALUES, compare_versions
from panelfit.plans import sinks
from panelfit.session import materialize, shared_work_dir
from panelfit.sources import dictionaries
from panelfit.sources import observations as obs_src
from panelfit.sources.tables import Tables, table_path

MERGED_COLUMNS = ["ticker", "month", "date", "field", "alert_value", "min_value", "max_value",
                  "origin", "page_id", "row_seq"]
MERGED_SCHEMA = ("ticker string, month string, date date, field string, alert_value double, min_value double, "
                 "max_value double, origin string, page_id bigint, row_seq int")
RESULTS_SCHEMA = ("ticker string, model string, target_field string, r2 double, score double, feature string, "
                  "feature_pos int, coef double, method string, period string")


def merge_ticker_months(history: DataFrame, new: DataFrame) -> DataFrame:
    """History rows of ticker-months without new rows, plus all new rows.

    ``history`` is normalized observations; ``new`` is collected observations.
    The set of replaced ticker-months is one row per (ticker, month) of the
    new rows, small next to the history, and is used as an anti-join key.
    """
    replaced = new.select("ticker", "month").distinct()
    kept = (history.join(replaced, ["ticker", "month"], "left_anti")
            .select("ticker", "month", "date", "field", "alert_value", "min_value", "max_value",
                    F.lit("history").alias("origin"), F.lit(None).cast("bigint").alias("page_id"),
                    F.col("row_seq").cast("int").alias("row_seq")))
    fresh = new.select("ticker", "month", "date", "field", "alert_value", "min_value", "max_value",
                       F.lit("pages").alias("origin"), "page_id", F.col("row_pos").cast("int").alias("row_seq"))
    return kept.unionByName(fresh)


def merged_as_typed(merged: DataFrame) -> DataFrame:
    """Merged rows in the normalized-observation layout that the preparation reads."""
    return merged.select(
        F.concat("ticker", F.lit("/"), "ticker", F.lit("_"), "month", F.lit(".csv")).alias("source_file"),
        "row_seq", "ticker", "month", "date", "field", "alert_value", "min_value", "max_value")


def collected_pages(spark: SparkSession, root: str, as_of: dt.date = extract.DEFAULT_AS_OF) -> DataFrame:
    """Observations of the complete ticker-months of the stored pages, computed once for all who read them."""
    t = Tables(spark, root)
    return materialize(extract.collect_observations(t.snapshot_pages, dictionaries.alert_whitelist(t.alert_names), as_of))


def upsert_ticker_months(spark: SparkSession, root: str, as_of: dt.date = extract.DEFAULT_AS_OF,
                         copies_once: bool = True, new: DataFrame | None = None) -> DataFrame:
    """The observation history with every newly completed ticker-month replaced by its page rows.

    ``copies_once=False`` keeps exact copies of history lines, which the
    fitting path folds in its own resolution without a whole-table shuffle.
    ``new`` holds the page rows if they have been collected already.
    """
    history = obs_src.normalize_observations(Tables(spark, root).observations, copies_once)
    return merge_ticker_months(history, collected_pages(spark, root, as_of) if new is None else new).select(*MERGED_COLUMNS)


def merged_fits(spark: SparkSession, root: str, month: str = jobs.DEFAULT_MONTH,
                tickers: DataFrame | None = None, new: DataFrame | None = None) -> DataFrame:
    """Fits of the merged rows of ``month`` (optionally only for ``tickers``)."""
    t = Tables(spark, root)
    merged = upsert_ticker_months(spark, root, copies_once=False, new=new)
    typed = obs_src.select_month(merged_as_typed(merged), month)
    if tickers is not None:
        typed = typed.join(tickers, "ticker", "left_semi")
    routed = prep_ops.route_observations(typed, dictionaries.model_routes(t.model_fields))
    return fitting.fit_groups(prep_ops.prepare(routed).matrices)


def monthly_refresh_end_to_end(spark: SparkSession, root: str, month: str = jobs.DEFAULT_MONTH,
                               tickers: DataFrame | None = None, out_dir: str | None = None) -> DataFrame:
    """From stored pages and history to the month's ranked leaderboard (optionally only of ``tickers``).

    Every stage is written below ``out_dir``, by default a new folder in the shared
    work folder; naming the same one again resumes a stopped run.
    """
    out_dir = out_dir or f"{shared_work_dir(spark)}/refresh-{uuid4().hex}"
    return run_monthly_refresh(spark, root, out_dir, month, tickers=tickers)["leaderboard"].select(
        "rank", "ticker", "model", "target_field", "period", "score", "feature", "coef", "coef_abs")


def reconcile_pages_with_history(spark: SparkSession, root: str, as_of: dt.date = extract.DEFAULT_AS_OF) -> DataFrame:
    """Every cell that merging the stored pages would add, remove or change in the observation history."""
    old = obs_src.normalize_observations(Tables(spark, root).observations, copies_once=False)
    order = F.struct(F.col("row_seq").cast("int").alias("row_seq"), "source_file").alias("order")
    new_order = F.struct(F.col("row_pos").alias("row_seq"), F.lit("").alias("source_file")).alias("order")
    columns = ["ticker", "month", "date", "field", *VALUES]
    return compare_versions(old.select(*columns, order), collected_pages(spark, root, as_of).select(*columns, new_order))


def changed_tickers(new: DataFrame, month: str) -> DataFrame:
    """Tickers whose rows of ``month`` the collected rows replace."""
    return new.where(F.col("month") == month).select("ticker").distinct()


def incremental_refit(spark: SparkSession, root: str, month: str = jobs.DEFAULT_MONTH,
                      results_path: str | None = None) -> DataFrame:
    """Results after a merge: changed tickers fitted on their merged rows, all others as stored.

    ``results_path`` holds the results from before the merge, as
    ``sinks.write_ticker_results`` leaves them. Without it they are first fitted on
    the history and stored in the shared work folder. Groups never span tickers, so
    the outcome equals a full refit on the merged rows.
    """
    new = collected_pages(spark, root)
    changed = changed_tickers(new, month)
    if results_path is None:
        results_path = f"{shared_work_dir(spark)}/results-{uuid4().hex}"
        sinks.write_ticker_results(jobs.fit_ols_panel(spark, root, month), results_path)
    stored = spark.read.schema(RESULTS_SCHEMA).parquet(results_path).where((F.col("period") == month) & (F.col("method") == "ols"))
    kept = materialize(stored.join(changed, "ticker", "left_anti"))
    fresh = refit_changed_tickers(spark, root, results_path, month, new)
    columns = ["ticker", "model", "feature", "score", "coef"]
    return (kept.select(*columns, F.lit(False).alias("changed"))
            .unionByName(fresh.select(*columns, F.lit(True).alias("changed"))))


def refit_changed_tickers(spark: SparkSession, root: str, results_path: str,
                          month: str = jobs.DEFAULT_MONTH, new: DataFrame | None = None) -> DataFrame:
    """Refit only the tickers whose month the merge replaced and replace their stored results.

    ``results_path`` holds results as ``sinks.write_ticker_results`` leaves them;
    other tickers' rows stay as they are.
    """
    new = collected_pages(spark, root) if new is None else new
    fits = merged_fits(spark, root, month, changed_tickers(new, month), new)
    fresh = materialize(jobs.results_of(fits, Tables(spark, root).model_fields))
    sinks.write_ticker_results(fresh, results_path)
    return fresh


# ---------------------------------------------------------------- written stages

def _complete(spark: SparkSession, path: str) -> str | None:
    """The attempt below ``path`` that some run finished writing (Spark's success marker exists)."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path + "/attempt-*/_SUCCESS")
    found = marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(marker)
    return min((f.getPath().getParent().toString() for f in found or []), default=None)


def _stage(spark: SparkSession, df_factory, path: str, partition_by: list[str] | None = None,
           schema: str | None = None) -> DataFrame:
    """Write a stage unless it is complete, and read it back.

    Every run writes into a folder of its own, so what a stopped run left is never read nor removed.
    A partitioned stage without rows holds no file that tells its columns, so it needs ``schema``.
    """
    done = _complete(spark, path)
    if not done:
        done = f"{path}/attempt-{uuid4().hex}"
        df_factory().write.partitionBy(*partition_by or []).parquet(done)
    return (spark.read.schema(schema) if schema else spark.read).parquet(done)


def input_version(spark: SparkSession, root: str, tables: tuple[str, ...]) -> str:
    """A short name for the present files of some tables: their paths, sizes and times of change."""
    files = [spark.read.parquet(table_path(root, name)).select("_metadata.file_path", "_metadata.file_size",
                                                               "_metadata.file_modification_time") for name in tables]
    stamp = reduce(DataFrame.union, files).distinct().agg(
        F.sum(F.xxhash64("file_path", "file_size", "file_modification_time").cast("decimal(38,0)"))).first()[0]
    return f"{int(stamp or 0) & (1 << 64) - 1:016x}"


def run_monthly_refresh(spark: SparkSession, root: str, out_dir: str, month: str = jobs.DEFAULT_MONTH,
                        as_of: dt.date = extract.DEFAULT_AS_OF, tickers: DataFrame | None = None) -> dict[str, DataFrame]:
    """Run the refresh stage by stage, writing each below ``out_dir`` (a shared folder).

    A stage that a stopped run has completed is read back instead of being
    recomputed. Stages are kept by month, by ``as_of`` and by the version of the
    input files, so months don't mix and changed input is worked on anew. ``tickers``
    limits the fits to a watch list, whose stages are kept apart too.
    """
    version = input_version(spark, root, ("snapshot_pages", "alert_names", "observations", "model_fields"))
    base = f"{out_dir.rstrip('/')}/as_of={as_of}/input={version}"
    out = f"{base}/month={month}"
    if tickers is not None:
        named = tickers.distinct().agg(F.sum(F.xxhash64("ticker").cast("decimal(38,0)"))).first()[0]
        out += f"/tickers={int(named or 0) & (1 << 64) - 1:016x}"
    t = Tables(spark, root)
    merged = _stage(spark, lambda: upsert_ticker_months(spark, root, as_of), f"{base}/observations", ["month"],
                    MERGED_SCHEMA)
    typed = obs_src.select_month(merged_as_typed(merged), month)
    if tickers is not None:
        typed = typed.join(tickers, "ticker", "left_semi")
    routed = prep_ops.route_observations(typed, dictionaries.model_routes(t.model_fields))
    prepared = _stage(spark, lambda: prep_ops.prepare(routed).matrices, f"{out}/prepared")
    fits = _stage(spark, lambda: fitting.fit_groups(prepared), f"{out}/fits")
    results = _stage(spark, lambda: jobs.results_of(fits, t.model_fields).withColumn("method", F.lit("ols")),
                     f"{out}/results", ["method", "period"], RESULTS_SCHEMA)
    predictions = _stage(spark, lambda: fitting.holdout_rows(fits), f"{out}/predictions")
    board = _stage(spark, lambda: jobs.ranked_leaderboard(results), f"{out}/leaderboard")
    return {"observations": merged, "prepared": prepared, "fits": fits, "results": results,
            "predictions": predictions, "leaderboard": board}


def staged_monthly_refresh(spark: SparkSession, root: str, months: tuple[str, ...] = ("202405", "202406"),
                           as_of: dt.date = extract.DEFAULT_AS_OF, out_dir: str | None = None) -> DataFrame:
    """Refresh several months into one shared folder and return their leaderboards as written.

    ``out_dir`` defaults to a new folder below ``spark.checkpoint.dir``; naming
    the same one again resumes a stopped run.
    """
    out_dir = out_dir or f"{shared_work_dir(spark)}/refresh-{uuid4().hex}"
    boards = [run_monthly_refresh(spark, root, out_dir, month, as_of)["leaderboard"]
              .withColumn("period", F.lit(month)) for month in months]
    return reduce(DataFrame.unionByName, boards).select(
        "period", "rank", "ticker", "model", "target_field", "score", "feature", "coef", "coef_abs")
