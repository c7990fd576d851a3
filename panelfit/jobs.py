"""Named jobs: each reads the tables below a root folder and returns a DataFrame.

Every job has the signature ``job(spark, root, **parameters)`` and is lazy:
nothing runs until the caller acts on the result. Jobs compose the
operators of :mod:`panelfit.operators` over the tables read by
:mod:`panelfit.sources`.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelfit.functions.parsing import artifact_name as artifact_rule
from panelfit.functions.parsing import (
    day_of_key,
    in_open_unit_interval,
    is_unparsable,
    month_of_path,
    ticker_of_path,
)
from panelfit.operators import extract, features, fitting, forecast, history, pooled, quality, reports
from panelfit.operators import prepare as prep_ops
from panelfit.operators.ranking import global_rank, rank_within
from panelfit.operators.registry import choose_champions, coefficient_drift, score_rows
from panelfit.operators.walk_forward import walk_forward
from panelfit.plans import export, sinks
from panelfit.session import materialize, shared_work_dir
from panelfit.sources import dictionaries, results
from panelfit.sources import observations as obs_src
from panelfit.sources.tables import Tables
from panelfit.streaming import streams

DEFAULT_MONTH = "202406"


# ---------------------------------------------------------------- building blocks

def typed_observations(spark: SparkSession, root: str, copies_once: bool = True) -> DataFrame:
    """Typed current lines; ``copies_once=False`` skips removing exact copies (a whole-table
    shuffle) for consumers that resolve cells with ``max_by`` or only need distinct values."""
    return obs_src.normalize_observations(Tables(spark, root).observations, copies_once)


def routed_rows(spark: SparkSession, root: str, month: str | None = None,
                copies_once: bool = False, tickers: DataFrame | None = None) -> DataFrame:
    """Routed rows of the chosen month (``None``: every dated row, all months).

    Exact copies of a line are folded by the resolution's map-side aggregate,
    so by default they are not removed beforehand (which would shuffle the
    whole table); jobs that count routed rows ask for ``copies_once``.
    ``tickers`` (column ``ticker``) restricts the rows to a watch list.
    """
    t = Tables(spark, root)
    routes = dictionaries.model_routes(t.model_fields)
    typed = obs_src.normalize_observations(t.observations, copies_once, routes.select("field"))
    if month is not None:
        typed = obs_src.select_month(typed, month)
    if tickers is not None:
        typed = typed.join(tickers, "ticker", "left_semi")
    return prep_ops.route_observations(typed, routes)


def preparation(spark: SparkSession, root: str, month: str | None = DEFAULT_MONTH,
                threshold: float = prep_ops.DEFAULT_THRESHOLD,
                tickers: DataFrame | None = None) -> prep_ops.Preparation:
    """Preparation tables for one month, or every month pooled when ``month`` is short (``'all'``).

    ``tickers``, for example a watch list read by ``scan_universe``, leaves out all others.
    """
    month = month if month is not None else "all"
    return prep_ops.prepare(routed_rows(spark, root, month, tickers=tickers), threshold)


def with_dictionary_positions(rows: DataFrame, model_fields: DataFrame) -> DataFrame:
    """Attach the target field and the dictionary position of each (model, feature)."""
    d = dictionaries.scan_model_dictionary(model_fields).select(
        "model", "feature", "feature_pos", "target_field")
    return rows.drop("feature_pos").join(F.broadcast(d), ["model", "feature"], "left")


def results_of(fits: DataFrame, model_fields: DataFrame) -> DataFrame:
    """Result rows (one per fitted group and kept feature) in the fit_ols_panel layout."""
    coef = fitting.coefficient_rows(fits)
    return (with_dictionary_positions(coef, model_fields)
            .select("ticker", "model", "target_field", "period", "r2", "score", "feature",
                    "feature_pos", "coef"))


def ranked_leaderboard(results: DataFrame) -> DataFrame:
    """Rows with ``0 < score < 1`` ranked by score, then ``|coef|``, both descending.

    The ranking is a global sort: Spark range-partitions on the sort keys,
    so no single task holds every row.
    """
    kept = results.where(in_open_unit_interval("score")).withColumn("coef_abs", F.abs("coef"))
    order = [F.col("score").desc(), F.col("coef_abs").desc_nulls_last(),
             F.col("ticker").asc(), F.col("model").asc(), F.col("feature").asc()]
    return global_rank(kept, order)


# ---------------------------------------------------------------- sources

def scan_universe(spark: SparkSession, root: str) -> DataFrame:
    """Distinct tickers of the watch lists, with the lists naming each and the line count."""
    return dictionaries.scan_universe(Tables(spark, root).watchlists)


def scan_model_dictionary(spark: SparkSession, root: str) -> DataFrame:
    """The model dictionary as (model, feature) pairs with target field, bound and position."""
    return dictionaries.scan_model_dictionary(Tables(spark, root).model_fields)


def model_input_lists(spark: SparkSession, root: str) -> DataFrame:
    """Each model's distinct inputs in first-seen order."""
    return dictionaries.model_input_lists(Tables(spark, root).model_fields)


def normalize_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed current observation lines (latest load of each file)."""
    return typed_observations(spark, root).select(
        "source_file", F.col("row_seq").cast("int"), "loaded_at", "ticker", "month", "date", "field",
        "alert_value", "min_value", "max_value")


def scan_observation_month(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Typed rows of one month (or every month for short text such as ``'all'``)."""
    return obs_src.scan_observation_month(Tables(spark, root).observations, month)


# ---------------------------------------------------------------- preparation

def route_observations(spark: SparkSession, root: str) -> DataFrame:
    """Each dated observation sent to every model that uses its field, with the value its role reads."""
    return routed_rows(spark, root, None, copies_once=True).select(
        "ticker", "model", "date", "field", "role", "value", "source_file", "row_seq")


def resolve_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """One value per (ticker, model, date, field): last input row, first target row."""
    return prep_ops.resolve_duplicates(routed_rows(spark, root, None, copies_once=True)).select(
        "ticker", "model", "date", "field", "role", "value", "n_rows")


def pivot_inputs(spark: SparkSession, root: str) -> DataFrame:
    """Resolved input cells as one field-to-value map per (ticker, model, date)."""
    return prep_ops.pivot_inputs(prep_ops.resolve_duplicates(routed_rows(spark, root, None)))


def feature_coverage(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Non-null counts per (ticker, model, field) against the pruning threshold."""
    return preparation(spark, root, month).coverage.select(
        "ticker", "model", "field", "role", "cells", "non_null", "n_in", "threshold", "kept")


def prune_sparse_features(spark: SparkSession, root: str, t: float = prep_ops.DEFAULT_THRESHOLD,
                          month: str = DEFAULT_MONTH) -> DataFrame:
    """Kept and dropped inputs and the target decision per (ticker, model) at threshold ``t``."""
    p = preparation(spark, root, month, t)
    lists = dictionaries.model_input_lists(Tables(spark, root).model_fields)
    return prep_ops.prune_sparse_features(p, lists)


def align_dates(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Dates with both an input row and a target row, for groups that can be fitted."""
    return preparation(spark, root, month).aligned_days.select("ticker", "model", "date")


def unmatched_dates(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Dates present on only one side, which alignment drops."""
    return prep_ops.unmatched_dates(preparation(spark, root, month))


def group_status(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One fit status per (ticker, model) instead of failing on degenerate groups."""
    t = Tables(spark, root)
    typed = obs_src.select_month(obs_src.normalize_observations(t.observations, copies_once=False), month)
    return prep_ops.group_status(preparation(spark, root, month), typed,
                                 dictionaries.models(t.model_fields))


def prepare_model_matrices(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Dense daily rows of kept input values and target per (ticker, model)."""
    return preparation(spark, root, month).matrices


def threshold_sweep(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Inputs kept per group at thresholds 0.1 to 0.9."""
    return prep_ops.threshold_sweep(preparation(spark, root, month))


def chronological_split(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Train or test per prepared row; the latest 30% of a group's dates are held out."""
    return prep_ops.chronological_split(preparation(spark, root, month).matrices)


def standardize(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Z-scored features and target of every prepared row."""
    return prep_ops.standardize(preparation(spark, root, month).matrices)


# ---------------------------------------------------------------- fitting

def fits(spark: SparkSession, root: str, month: str = DEFAULT_MONTH, method: str = "ols",
         alpha: float = 0.1, tickers: DataFrame | None = None) -> DataFrame:
    return fitting.fit_groups(preparation(spark, root, month, tickers=tickers).matrices, method, alpha)


def fit_ols_panel(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                  tickers: DataFrame | None = None) -> DataFrame:
    """Per (ticker, model, kept feature): hold-out score and standardized coefficient."""
    return results_of(fits(spark, root, month, tickers=tickers), Tables(spark, root).model_fields)


def fit_ols(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per group: standardized coefficients and intercept from the training rows."""
    return fitting.fitted(fits(spark, root, month)).select(
        "ticker", "model", "feature_names", "coefs", "intercept", "n_train")


def predict_holdout(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hold-out actuals and predictions in original units."""
    return fitting.holdout_rows(fits(spark, root, month))


def holdout_score(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hold-out R2 about the test mean and its signed square root, per fitted group."""
    return fitting.fitted(fits(spark, root, month)).select(
        "ticker", "model", "n_train", "n_test", "r2", "score")


def leaderboard(spark: SparkSession, root: str, month: str = DEFAULT_MONTH,
                tickers: DataFrame | None = None) -> DataFrame:
    """All tickers' (or only the given ones') fresh coefficients from fits with 0 < score < 1, ranked."""
    return ranked_leaderboard(fit_ols_panel(spark, root, month, tickers)).select(
        "rank", "ticker", "model", "target_field", "period", "score", "feature", "coef", "coef_abs")


def watchlist_leaderboards(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """A leaderboard for each watch list, over its own tickers; every listed ticker is fitted once."""
    lists = dictionaries.universe_lines(Tables(spark, root).watchlists).select("list_file", "ticker").distinct()
    results = fit_ols_panel(spark, root, month, lists.select("ticker").distinct())
    kept = results.where(in_open_unit_interval("score")).withColumn("coef_abs", F.abs("coef")).join(lists, "ticker")
    order = [F.col("score").desc(), F.col("coef_abs").desc_nulls_last(), F.col("ticker"), F.col("model"), F.col("feature")]
    return rank_within(kept, "list_file", order).select(
        "list_file", "rank", "ticker", "model", "target_field", "period", "score", "feature", "coef", "coef_abs")


# ---------------------------------------------------------------- more fits

MONTHS = ["202401", "202402", "202403", "202404", "202405", "202406"]


def period_label(spark: SparkSession, root: str) -> DataFrame:
    """Each group's period (month of its earliest aligned date) over every month pooled."""
    m = preparation(spark, root, "all").matrices
    return (m.groupBy("ticker", "model")
            .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                 F.count(F.lit(1)).alias("n"))
            .select("ticker", "model", F.date_format("first_date", "yyyyMM").alias("period"),
                    "first_date", "last_date", "n"))


def pooled_month_universe_fits(spark: SparkSession, root: str) -> DataFrame:
    """fit_ols_panel over every month pooled per group (preparation with month 'all')."""
    return fit_ols_panel(spark, root, "all")


def monthly_preparation(spark: SparkSession, root: str, months: list[str] | None = MONTHS) -> prep_ops.Preparation:
    """One preparation pass in which every month is a separate panel (month joins the group key).

    ``months`` None takes every month that a file name carries.
    """
    t = Tables(spark, root)
    routes = dictionaries.model_routes(t.model_fields)
    typed = obs_src.normalize_observations(t.observations, False, routes.select("field")).where(
        "date is not null and month is not null")
    if months is not None:
        typed = obs_src.select_month(typed, "all").where(F.col("month").isin(months))
    routed = prep_ops.route_observations(typed, routes, ("month",))
    return prep_ops.prepare(routed, extra_keys=("month",))


def fit_ols_all_months(spark: SparkSession, root: str, months: list[str] = MONTHS) -> DataFrame:
    """The per-group regression run separately for every month (one pass, month in the group key)."""
    keys = ("ticker", "model", "month")
    f = fitting.fit_groups(monthly_preparation(spark, root, months).matrices, "ols", keys=keys)
    coef = fitting.coefficient_rows(f, keys)
    return (with_dictionary_positions(coef, Tables(spark, root).model_fields)
            .select("ticker", "model", "month", "target_field", "r2", "score", "feature",
                    "feature_pos", "coef"))


def lasso_fit_panel(spark: SparkSession, root: str, alpha: float = 0.1,
                    month: str = DEFAULT_MONTH) -> DataFrame:
    """L1-penalized fit per group, scored on the hold-out rows."""
    return fitting.fitted(fits(spark, root, month, "lasso", alpha)).select(
        "ticker", "model", "feature_names", "coefs", "intercept", "objective", "score")


def ridge_fit_panel(spark: SparkSession, root: str, alpha: float = 1.0, month: str = DEFAULT_MONTH) -> DataFrame:
    """L2-penalized fit per group, scored on the hold-out rows."""
    return fitting.fitted(fits(spark, root, month, "ridge", alpha)).select(
        "ticker", "model", "feature_names", "coefs", "intercept", "r2", "score")


def quadratic_fit_panel(spark: SparkSession, root: str, alpha: float = 1.0, month: str = DEFAULT_MONTH) -> DataFrame:
    """L2-penalized fit per group on the features and all their products, scored on the hold-out rows."""
    def weights(factors: int) -> F.Column:
        return F.transform(F.filter("terms", lambda t: F.size(t["factors"]) == factors), lambda t: t["coef"])

    return fitting.fitted(fits(spark, root, month, "quadratic", alpha)).select(
        "ticker", "model", "feature_names", weights(1).alias("linear"), weights(2).alias("products"), "intercept",
        "r2", "score")


def tree_fit_panel(spark: SparkSession, root: str, max_depth: int = 3, min_leaf: int = 2,
                   month: str = DEFAULT_MONTH) -> DataFrame:
    """A regression tree per group, one row per node, with its score on the hold-out rows."""
    return fitting.tree_nodes(preparation(spark, root, month).matrices, max_depth, min_leaf)


def cross_ticker_fits(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One regression per model over all tickers' rows: each alert's market-wide effect."""
    return pooled.cross_ticker_fits(preparation(spark, root, month).matrices, model_input_lists(spark, root))


def walk_forward_backtest(spark: SparkSession, root: str, min_train: int = 20) -> DataFrame:
    """Every day of the history predicted from a fit on earlier days only."""
    return walk_forward(preparation(spark, root, "all"), model_input_lists(spark, root), min_train)


def next_day_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Each group's target on the next trading day, forecast from the latest alerts."""
    return fitting.expand_groups(preparation(spark, root, "all").matrices, forecast.next_day, forecast.FORECAST)


def coefficient_confidence(spark: SparkSession, root: str) -> DataFrame:
    """Each coefficient over the whole history, with a standard error from leaving out one month at a time."""
    return fitting.expand_groups(preparation(spark, root, "all").matrices, forecast.month_jackknife, forecast.CONFIDENCE)


def propose_model_dictionary(spark: SparkSession, root: str, max_inputs: int = 15, out_dir: str | None = None) -> DataFrame:
    """The alerts that explain each target best across all tickers, also written as a model dictionary file."""
    t = Tables(spark, root)
    roles = dictionaries.exact_roles(t.field_roles)
    typed = obs_src.normalize_observations(t.observations, False, roles.select("field"))
    proposal = materialize(pooled.propose_dictionary(typed, roles, max_inputs))
    export.write_model_dictionary(proposal, out_dir or fresh_output(spark, "model-dictionary"))
    return proposal


def search_models_panel(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """The regressor chosen per group by contiguous-fold CV on training rows, and its hold-out score."""
    return fitting.fitted(fits(spark, root, month, "search")).select(
        "ticker", "model", "period", "candidate", "score")


def model_search_cv_scores(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Every candidate's cross-validated training score per group, with the chosen one flagged."""
    return fitting.search_cv_scores(preparation(spark, root, month).matrices)


def model_registry(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each fitted group's model with what scoring new rows needs."""
    return registry_of(fits(spark, root, month))


def registry_of(fit_rows: DataFrame) -> DataFrame:
    return fitting.fitted(fit_rows).select(
        "ticker", "model", "method", "period", "feature_names", "means", "sds", "coefs", "intercept",
        "y_mean", "y_sd", "score")


def registry_drift(spark: SparkSession, root: str) -> DataFrame:
    """How each group's stored coefficients change from one month to the next."""
    keys = ("ticker", "model", "month")
    monthly = fitting.fit_groups(monthly_preparation(spark, root, None).matrices, "ols", keys=keys)
    return coefficient_drift(fitting.fitted(monthly))


#: Methods that compete for each group, in the order that breaks ties, with their strengths.
CONTENDERS = {"ols": 0.0, "ridge": 1.0, "quadratic": 1.0}


def champion_models(spark: SparkSession, root: str, model_month: str = "202405", data_month: str = DEFAULT_MONTH,
                    out_dir: str | None = None) -> DataFrame:
    """How well each method's fit of one month predicts the next, and which is each group's champion.

    The champions are also stored as a registry below ``out_dir``, ready to score later months.
    """
    old = preparation(spark, root, model_month).matrices
    stored = materialize(reduce(DataFrame.unionByName, (
        fitting.fitted(fitting.fit_groups(old, method, alpha)) for method, alpha in CONTENDERS.items())))
    found = materialize(choose_champions(stored, preparation(spark, root, data_month).matrices, tuple(CONTENDERS)))
    champions = found.where("champion").select("ticker", "model", "method")
    sinks.write_registry(stored.join(champions, ["ticker", "model", "method"], "left_semi"),
                         out_dir or fresh_output(spark, "champions"))
    return found


def score_with_registry(spark: SparkSession, root: str, model_month: str = "202405",
                        data_month: str = DEFAULT_MONTH) -> DataFrame:
    """Next month's prepared rows scored with the models stored from the month before."""
    stored = model_registry(spark, root, model_month)
    rows = preparation(spark, root, data_month).matrices
    return score_rows(stored, rows)


# ---------------------------------------------------------------- reports on fits

def rank_results(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Each ticker's result rows in result-file order: score desc, target field desc, model, position."""
    r = fit_ols_panel(spark, root, month)
    w = Window.partitionBy("ticker").orderBy(
        F.col("score").desc_nulls_last(), F.col("target_field").desc(), F.col("model").asc(),
        F.col("feature_pos").asc(), F.col("feature").asc())
    return r.select("ticker", "model", "feature", F.row_number().over(w).cast("int").alias("rank"),
                    "score", "target_field")


def feature_importance_across_tickers(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Which alerts matter most for each model across tickers."""
    return reports.feature_importance(fit_ols_panel(spark, root, month))


def score_distribution_by_model(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Per model: groups, fitted and admitted groups, and score spread."""
    return reports.score_distribution(group_status(spark, root, month), holdout_score(spark, root, month))


def score_change_month_over_month(spark: SparkSession, root: str) -> DataFrame:
    """Each group's score next to its score in the calendar month before."""
    monthly = fit_ols_all_months(spark, root).select("ticker", "model", "month", "score").distinct()
    return reports.score_change(monthly)


def prediction_error_summary(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Hold-out error per group in original units."""
    return reports.prediction_errors(predict_holdout(spark, root, month))


def input_target_correlation(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """Correlation of each kept alert with its model's target, per ticker."""
    return reports.input_target_correlation(preparation(spark, root, month).matrices)


# ---------------------------------------------------------------- stored results

def scan_results(spark: SparkSession, root: str) -> DataFrame:
    """Typed stored result lines, combined files skipped."""
    return results.scan_results(Tables(spark, root).result_rows)


def filter_score_range(spark: SparkSession, root: str) -> DataFrame:
    """Stored result lines with 0 < score < 1."""
    return scan_results(spark, root).where(in_open_unit_interval("score"))


def score_per_target(spark: SparkSession, root: str) -> DataFrame:
    """Best stored score per (ticker, period, target field)."""
    return results.score_per_target(scan_results(spark, root))


def union_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All stored prediction lines tagged with ticker and model."""
    t = Tables(spark, root)
    return results.union_predictions(t.prediction_rows, dictionaries.models(t.model_fields)).select(
        "ticker", "model", "date", "actual", "prediction", "source_file", "line_no")


def attach_scores(spark: SparkSession, root: str, period: str = DEFAULT_MONTH) -> DataFrame:
    """The score to show for every (ticker, model) with predictions; 0.0 when results lack it."""
    t = Tables(spark, root)
    preds = results.union_predictions(t.prediction_rows, dictionaries.models(t.model_fields))
    pairs = preds.select("ticker", "model", "target_field").distinct()
    best = results.best_of_period(t.result_rows, period)
    return (pairs.join(best, ["ticker", "target_field"], "left")
            .select("ticker", "model", F.coalesce("best", F.lit(0.0)).alias("score"),
                    F.col("best").isNotNull().alias("has_result")))


def report_actual_vs_predicted(spark: SparkSession, root: str, period: str = DEFAULT_MONTH) -> DataFrame:
    """Chart-ready hold-out series per ticker and model, titled with the model's score."""
    t = Tables(spark, root)
    preds = results.union_predictions(t.prediction_rows, dictionaries.models(t.model_fields))
    best = results.best_of_period(t.result_rows, period)
    panels = preds.select("ticker", "model", "first_line").distinct().withColumn(
        "panel", F.dense_rank().over(Window.partitionBy("ticker").orderBy("first_line", "model")).cast("int"))
    score = F.coalesce(F.col("best"), F.lit(0.0))
    title = F.concat(F.col("model"), F.lit(", R2="), F.format_string("%.2f", F.bround(score, 2) + F.lit(0.0)))
    return (preds.join(best, ["ticker", "target_field"], "left")
            .join(panels.select("ticker", "model", "panel"), ["ticker", "model"])
            .select("ticker", "panel", "model", "date", F.date_format("date", "MM/dd/yyyy").alias("date_label"),
                    "actual", "prediction", title.alias("title")))


def combine_period_results(spark: SparkSession, root: str, period: str = DEFAULT_MONTH) -> DataFrame:
    """One period's result files combined into the ranked leaderboard of 0 < score < 1 lines."""
    kept = results.admitted_lines(results.period_files(Tables(spark, root).result_rows, period))
    return global_rank(kept, results.combined_order()).select(
        "rank", "ticker", "period", "target_field", "score", "feature", "coef", "coef_abs",
        "source_file", "line_no")


def artifact_name(spark: SparkSession, root: str) -> DataFrame:
    """Legacy file names per (ticker, model): input matrix, target matrix and predictions."""
    t = Tables(spark, root)
    tickers = dictionaries.scan_universe(t.watchlists).select("ticker")
    m = F.broadcast(dictionaries.models(t.model_fields).select("model", "target_field"))
    return tickers.crossJoin(m).select(
        "ticker", "model",
        F.concat(artifact_rule("ticker", "model", F.lit("_Input_Var")), F.lit(".csv")).alias("input_file"),
        F.concat(artifact_rule("ticker", "model", F.lit("_Output_Var")), F.lit(".csv")).alias("output_file"),
        F.concat(artifact_rule("ticker", "target_field", F.lit("PREDICTIONS")), F.lit(".csv")).alias("predictions_file"))


# ---------------------------------------------------------------- pages

def latest_page_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The current fetch per (ticker, day) with the fetch history counts."""
    return extract.latest_page_per_day(Tables(spark, root).snapshot_pages)


def complete_months(spark: SparkSession, root: str) -> DataFrame:
    """Per ticker and month: whether every planned day has a usable current page."""
    return extract.complete_months(Tables(spark, root).snapshot_pages)


def missing_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Ticker-days that still need a fetch, with the reason."""
    return extract.missing_snapshots(Tables(spark, root).snapshot_pages)


def html_rows(spark: SparkSession, root: str) -> DataFrame:
    """Table rows and cell texts of each usable current page."""
    return extract.html_rows(extract.current_pages(Tables(spark, root).snapshot_pages))


def extract_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Whitelisted alert counts from four-cell page rows."""
    t = Tables(spark, root)
    return extract.extract_alerts(html_rows(spark, root), dictionaries.alert_whitelist(t.alert_names))


def extract_filters(spark: SparkSession, root: str) -> DataFrame:
    """Filter metrics from page rows of more than four cells."""
    return extract.extract_filters(html_rows(spark, root))


def collect_observations(spark: SparkSession, root: str) -> DataFrame:
    """Typed observations of complete ticker-months, from the stored pages."""
    t = Tables(spark, root)
    return extract.collect_observations(t.snapshot_pages, dictionaries.alert_whitelist(t.alert_names))


def collection_report(spark: SparkSession, root: str) -> DataFrame:
    """Bookkeeping of collecting the stored pages: pages kept and dropped, rows written, bad values."""
    t = Tables(spark, root)
    return extract.collection_report(t.snapshot_pages, dictionaries.alert_whitelist(t.alert_names))


def alert_whitelist_misses(spark: SparkSession, root: str) -> DataFrame:
    """Alert names on pages that the whitelist rejects."""
    t = Tables(spark, root)
    return extract.alert_whitelist_misses(html_rows(spark, root), dictionaries.alert_whitelist(t.alert_names))


def page_fetch_audit(spark: SparkSession, root: str) -> DataFrame:
    """Fetch outcomes per fetch day and status."""
    return extract.page_fetch_audit(Tables(spark, root).snapshot_pages)


def snapshot_plan(spark: SparkSession, root: str) -> DataFrame:
    """Month-to-date snapshot requests for every universe ticker."""
    return extract.snapshot_plan(scan_universe(spark, root))


# ---------------------------------------------------------------- quality and catalog

def field_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every observed field with volume, reach, dates, row kinds and dictionary standing."""
    t = Tables(spark, root)
    return quality.field_catalog(
        typed_observations(spark, root), dictionaries.alert_whitelist(t.alert_names), t.field_roles,
        dictionaries.scan_model_dictionary(t.model_fields), dictionaries.models(t.model_fields))


def duplicate_cell_report(spark: SparkSession, root: str) -> DataFrame:
    """Cells observed more than once on a day, and whether the copies disagree."""
    return quality.duplicate_cell_report(typed_observations(spark, root, copies_once=False))


def quarantine_bad_observations(spark: SparkSession, root: str) -> DataFrame:
    """Current observation lines that cannot be trusted, with the first reason."""
    return quality.quarantine(obs_src.current_lines(Tables(spark, root).observations))


def dictionary_validation(spark: SparkSession, root: str) -> DataFrame:
    """Model dictionary issues against the whitelist and the observed fields."""
    t = Tables(spark, root)
    return quality.dictionary_validation(
        t.model_fields, dictionaries.scan_model_dictionary(t.model_fields), dictionaries.models(t.model_fields),
        dictionaries.alert_whitelist(t.alert_names), typed_observations(spark, root, copies_once=False))


def tickers_without_data(spark: SparkSession, root: str) -> DataFrame:
    """Listed tickers without observations and observed tickers on no list."""
    return quality.tickers_without_data(scan_universe(spark, root), typed_observations(spark, root, copies_once=False))


def restrict_universe(spark: SparkSession, root: str, list_suffix: str = "watch_core.csv") -> DataFrame:
    """Observations of the tickers named in the chosen watch lists."""
    t = Tables(spark, root)
    lists = t.watchlists.where(F.col("list_file").endswith(list_suffix))
    return quality.restrict_universe(typed_observations(spark, root), dictionaries.scan_universe(lists)).select(
        "source_file", F.col("row_seq").cast("int"), "ticker", "date", "field", "alert_value", "min_value",
        "max_value")


def daily_alert_activity(spark: SparkSession, root: str) -> DataFrame:
    """Market-wide alert activity per day."""
    t = Tables(spark, root)
    return quality.daily_alert_activity(typed_observations(spark, root, copies_once=False), dictionaries.alert_whitelist(t.alert_names))


def approx_distinct_fields_per_ticker(spark: SparkSession, root: str) -> DataFrame:
    """Rows and an estimate of distinct fields per ticker."""
    return quality.approx_distinct_fields_per_ticker(typed_observations(spark, root))


def approx_filter_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5/50/95th percentiles of each filter's two values."""
    return quality.approx_filter_quantiles(typed_observations(spark, root))


def approx_active_tickers_per_alert(spark: SparkSession, root: str) -> DataFrame:
    """Per month and alert: rows and an estimate of distinct tickers."""
    return quality.approx_active_tickers_per_alert(typed_observations(spark, root))


def run_summary(spark: SparkSession, root: str, month: str = DEFAULT_MONTH) -> DataFrame:
    """One run's bookkeeping counts, one row per metric.

    One pass over the current lines counts them by ticker, another prepares the
    month for both the statuses and the fits.
    """
    t = Tables(spark, root)
    lines = obs_src.current_lines(t.observations)
    bad = sum(F.when(is_unparsable(c), 1).otherwise(0) for c in quality.VALUE_TEXTS)
    quality_of = lines.select(ticker_of_path("source_file").alias("ticker"), month_of_path("source_file").alias("month"),
                              day_of_key("ticker_date").isNull().alias("undated"), bad.alias("bad"))
    tickers = materialize(quality_of.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if("undated").alias("undated"), F.sum("bad").alias("bad"),
        F.max(~F.col("undated") & (F.col("month") == month)).alias("in_month")))
    loads = t.observations.groupBy("source_file", "loaded_at").agg(F.count(F.lit(1)).alias("n")) \
        .groupBy("source_file").agg((F.sum("n") - F.max_by("n", "loaded_at")).alias("older"))
    universe = scan_universe(spark, root)
    prepared = preparation(spark, root, month)
    statuses = prep_ops.group_status(prepared, tickers.where("in_month"), dictionaries.models(t.model_fields))
    board = results_of(fitting.fit_groups(prepared.matrices), t.model_fields).where(in_open_unit_interval("score"))

    def metrics(df: DataFrame, **counts: F.Column) -> DataFrame:
        totals = df.agg(*(F.coalesce(c, F.lit(0)).cast("bigint").alias(name) for name, c in counts.items()))
        return totals.select(F.inline(F.array(*(F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"))
                                                for name in counts))))

    return reduce(DataFrame.unionByName, [
        metrics(universe, universe_tickers=F.count(F.lit(1))),
        metrics(universe.join(tickers, "ticker", "left_anti"), listed_without_data=F.count(F.lit(1))),
        metrics(tickers, observation_lines=F.sum("lines"), invalid_dates=F.sum("undated"), unparsable_values=F.sum("bad")),
        metrics(loads, superseded_lines=F.sum("older")),
        statuses.groupBy(F.concat(F.lit("status_"), "status").alias("metric")).agg(F.count(F.lit(1)).alias("value")),
        metrics(board, leaderboard_rows=F.count(F.lit(1)))])


# ---------------------------------------------------------------- common features

def expand_roles(spark: SparkSession, root: str) -> DataFrame:
    """Columns asked for by the role dictionary, with rejected role spellings flagged."""
    return features.expand_roles(Tables(spark, root).field_roles)


def pivot_target_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Every Target field as two daily values (first, second) per ticker."""
    t = Tables(spark, root)
    return features.pivot_target_bounds(typed_observations(spark, root, copies_once=False), dictionaries.exact_roles(t.field_roles))


def common_columns(spark: SparkSession, root: str, months: list[str] | None = None) -> DataFrame:
    """Columns shared by all tickers, over the whole history or in each of ``months``.

    Lines of fields without a role are left out before the load join. The tickers
    come from the file names, since each file's latest load has lines.
    """
    t = Tables(spark, root)
    roles = dictionaries.exact_roles(t.field_roles)
    typed = obs_src.normalize_observations(t.observations, False, roles.select("field"))
    files = t.observations.where("loaded_at is not null and source_file is not null").select("source_file").distinct()
    tickers = files.select(ticker_of_path("source_file").alias("ticker"), month_of_path("source_file").alias("month"))
    if months is not None:
        typed, tickers = (df.where(F.col("month").isin(months)) for df in (typed, tickers))
    return features.common_features(typed, roles, by_month=months is not None, tickers=tickers)


def find_common_features(spark: SparkSession, root: str) -> DataFrame:
    """Input and target columns populated at 70% for every ticker."""
    return common_columns(spark, root)


def common_features_by_month(spark: SparkSession, root: str, months: list[str] = MONTHS) -> DataFrame:
    """The common columns found month by month, over the tickers active that month."""
    return common_columns(spark, root, months)


def export_feature_lists(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The common input and target names, written as two JSON files and read back."""
    return export.export_feature_lists(features.feature_lists(find_common_features(spark, root)),
                                       out_dir or fresh_output(spark, "feature-lists"))


# ---------------------------------------------------------------- any typed panel

def panel_fits(typed: DataFrame, model_fields: DataFrame, month: str | None = None) -> DataFrame:
    """Prepare and fit every (ticker, model) of an already typed panel.

    ``typed`` has the columns of normalized observations (``ticker, month,
    date, field, alert_value, min_value, max_value, source_file, row_seq``);
    ``model_fields`` is a dictionary (``line_no, targets, inputs``). With
    ``month`` None every date is pooled.
    """
    rows = typed if month is None else obs_src.select_month(typed, month)
    routed = prep_ops.route_observations(rows, dictionaries.model_routes(model_fields))
    return fitting.fit_groups(prep_ops.prepare(routed).matrices)


def panel_leaderboard(typed: DataFrame, model_fields: DataFrame, month: str | None = None) -> DataFrame:
    """Prepare, fit and rank an already typed panel (see :func:`panel_fits`)."""
    return ranked_leaderboard(results_of(panel_fits(typed, model_fields, month), model_fields))


# ---------------------------------------------------------------- legacy exports

def fresh_output(spark: SparkSession, name: str) -> str:
    """A new folder below the shared work folder for one export run."""
    return f"{shared_work_dir(spark)}/{name}-{uuid.uuid4().hex}"


def export_observation_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Typed observations written as legacy ticker-month CSV files, lines read back."""
    out = out_dir or fresh_output(spark, "observation-csv")
    return export.export_observation_csv(typed_observations(spark, root), out)


def export_results_csv(spark: SparkSession, root: str, out_dir: str | None = None,
                       month: str = DEFAULT_MONTH) -> DataFrame:
    """Fitted results written as legacy result files per ticker and period, lines read back."""
    out = out_dir or fresh_output(spark, "results-csv")
    return export.export_results_csv(fit_ols_panel(spark, root, month), out)


def export_combined_csv(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Every period's combined results file, lines read back; files of an earlier run are replaced."""
    periods = results.with_file_period(Tables(spark, root).result_rows)
    return export.export_combined_csv(periods, out_dir or fresh_output(spark, "combined-csv"))


def observation_value_history(spark: SparkSession, root: str) -> DataFrame:
    """Every observed value with the span of file loads in which it stood."""
    return history.value_history(Tables(spark, root).observations)


def export_matrices_csv(spark: SparkSession, root: str, out_dir: str | None = None,
                        month: str = DEFAULT_MONTH) -> DataFrame:
    """Prepared matrices written as legacy wide input and target files, cells read back."""
    out = out_dir or fresh_output(spark, "matrices-csv")
    return export.export_matrices_csv(preparation(spark, root, month).matrices,
                                      dictionaries.models(Tables(spark, root).model_fields), out)


# ---------------------------------------------------------------- streams

def stream_month_completeness(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Month completeness kept current by a stream over the stored pages (run until caught up)."""
    work = work_dir or fresh_output(spark, "page-stream")
    t = Tables(spark, root)
    q = streams.start_pages_stream(streams.table_stream(spark, root, "snapshot_pages"),
                                   dictionaries.alert_whitelist(t.alert_names), work)
    q.awaitTermination()
    return streams.read_completeness(spark, work)


def stream_pages_to_observations(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Observation rows of complete ticker-months kept current by a stream over the stored pages."""
    work = work_dir or fresh_output(spark, "page-stream")
    t = Tables(spark, root)
    q = streams.start_pages_stream(streams.table_stream(spark, root, "snapshot_pages"),
                                   dictionaries.alert_whitelist(t.alert_names), work)
    q.awaitTermination()
    return streams.read_observations(spark, work)


def stream_observation_loads(spark: SparkSession, root: str, work_dir: str | None = None) -> DataFrame:
    """Per file: its latest load kept current by a stream over observation loads."""
    work = work_dir or fresh_output(spark, "load-stream")
    q = streams.start_loads_stream(streams.table_stream(spark, root, "observations"), work)
    q.awaitTermination()
    return streams.read_load_summary(spark, work)
