"""Cross-ticker reports over fitted groups and stored results."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelfit.functions.parsing import in_open_unit_interval


def feature_importance(results: DataFrame) -> DataFrame:
    """Per (model, feature): reach, mean coefficients over well-fitted tickers, and rank within the model.

    The aggregated table has one row per dictionary pair, so the ranking
    window over a model is small.
    """
    good = in_open_unit_interval("score")
    agg = (results.groupBy("model", "feature")
           .agg(F.countDistinct("ticker").alias("tickers"),
                F.count_if(good).alias("good_tickers"),
                F.avg(F.when(good, F.col("coef"))).alias("mean_coef"),
                F.avg(F.when(good, F.abs("coef"))).alias("mean_abs_coef"),
                F.avg(F.when(good, (F.col("coef") > 0).cast("double"))).alias("positive_share")))
    rank = F.rank().over(Window.partitionBy("model").orderBy(F.col("mean_abs_coef").desc_nulls_last()))
    return agg.withColumn("best_rank", F.when(F.col("mean_abs_coef").isNotNull(), rank).cast("int"))


def score_distribution(status: DataFrame, scores: DataFrame) -> DataFrame:
    """Per model: groups, fitted and admitted groups, and the spread of hold-out scores."""
    j = status.select("ticker", "model").join(scores.select("ticker", "model", "score"),
                                              ["ticker", "model"], "left")
    fitted = F.col("score").isNotNull()
    return (j.groupBy("model")
            .agg(F.count(F.lit(1)).alias("groups"), F.count_if(fitted).alias("fitted"),
                 F.count_if(in_open_unit_interval("score")).alias("admitted"),
                 F.count_if(F.col("score") < 0).alias("negative"),
                 F.avg("score").alias("mean_score"), F.min("score").alias("min_score"),
                 F.max("score").alias("max_score")))


def score_change(monthly_scores: DataFrame) -> DataFrame:
    """Score of each (ticker, model, month) next to the score of the calendar month before it.

    ``monthly_scores`` has one row for each. They are read once, since a join with
    themselves would run the fits behind them twice.
    """
    by_month = Window.partitionBy("ticker", "model").orderBy("month")
    month_after = F.date_format(F.add_months(F.to_date(F.concat("prev.month", F.lit("01")), "yyyyMMdd"), 1), "yyyyMM")
    return (monthly_scores.withColumn("prev", F.lag(F.struct("month", "score")).over(by_month))
            .where(F.col("month") == month_after)
            .select("ticker", "model", "month", F.col("prev.score").alias("prev_score"), "score",
                    (F.col("score") - F.col("prev.score")).alias("delta")))


def prediction_errors(holdout: DataFrame) -> DataFrame:
    """Per group: hold-out count, mean absolute error, root mean square error, bias and scale."""
    err = F.col("prediction") - F.col("actual")
    return (holdout.groupBy("ticker", "model")
            .agg(F.count(F.lit(1)).alias("n_test"), F.avg(F.abs(err)).alias("mae"),
                 F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(err).alias("bias"),
                 F.avg(F.abs("actual")).alias("scale")))


def input_target_correlation(matrices: DataFrame) -> DataFrame:
    """Pearson correlation of each kept input with the target over a group's rows."""
    long = matrices.select("ticker", "model", "y",
                           F.posexplode(F.arrays_zip("feature_names", "features")).alias("i", "fx"))
    x = F.col("fx.features")
    # Built from its parts, since corr() itself fails on a constant side under ANSI rules.
    r = F.try_divide(F.try_divide(F.covar_pop(x, "y"), F.stddev_pop(x)), F.stddev_pop("y"))
    agg = (long.groupBy("ticker", "model", F.col("fx.feature_names").alias("feature"))
           .agg(F.count(F.lit(1)).alias("n"), r.alias("r"),
                F.min(x).alias("xmin"), F.max(x).alias("xmax"), F.min("y").alias("ymin"),
                F.max("y").alias("ymax")))
    defined = (F.col("n") >= 2) & (F.col("xmin") != F.col("xmax")) & (F.col("ymin") != F.col("ymax"))
    return agg.select("ticker", "model", "feature", "n", F.when(defined, F.col("r")).alias("r"))
