"""Stored models: score new rows without refitting.

A stored model carries its feature names, the scaling statistics it was fit
with, its intercept and the target's scaling. What it computes between them is a
list of terms: a coefficient times any number of factors. A factor is a scaled
feature, or, if it has a lower or upper end, whether the scaled feature lies above
the one and not above the other. Linear models, products of features and trees
are all such lists, so one Spark expression scores any of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TERMS = "array<struct<coef:double,factors:array<struct<feature:int,low:double,high:double>>>>"


def terms_of(stored: DataFrame) -> Column:
    """The models' terms; a linear model needs only its coefficients."""
    linear = F.transform("coefs", lambda c, i: F.struct(c.alias("coef"), F.array(F.struct(
        i.alias("feature"), F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high"))).alias("factors")))
    return F.coalesce("terms", linear.cast(TERMS)) if "terms" in stored.columns else linear.cast(TERMS)


def score_rows(stored: DataFrame, rows: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Predict each prepared row with its group's stored model (features matched by name, 0 when absent).

    A group may have several stored models; ``carry`` names the columns that tell them apart.
    """
    m = stored.select("ticker", "model", *carry, F.col("feature_names").alias("m_names"), "means", "sds",
                      terms_of(stored).alias("terms"), "intercept", "y_mean", "y_sd")
    values = F.map_from_arrays("feature_names", "features")
    x = F.transform("m_names", lambda n: F.coalesce(F.try_element_at(values, n), F.lit(0.0)))
    z = F.zip_with(F.zip_with(x, "means", lambda a, b: a - b), "sds", lambda a, b: a / b)
    scaled = rows.join(m, ["ticker", "model"]).withColumn("z", z)

    def factor(f: Column) -> Column:
        own = F.get("z", f["feature"])
        inside = F.coalesce(own > f["low"], F.lit(True)) & F.coalesce(own <= f["high"], F.lit(True))
        return F.when(f["low"].isNull() & f["high"].isNull(), own).otherwise(inside.cast("double"))

    total = F.aggregate("terms", F.lit(0.0), lambda acc, t: acc + t["coef"] * F.aggregate(
        t["factors"], F.lit(1.0), lambda product, f: product * factor(f)))
    pred = (F.col("intercept") + total) * F.col("y_sd") + F.col("y_mean")
    return scaled.select("ticker", "model", *carry, "date", F.col("y").alias("actual"), pred.alias("prediction"))


def r2_of(actual: str = "actual", prediction: str = "prediction") -> Column:
    """An aggregate: 1 minus the squared error over that about the mean; a constant ``actual`` scores 1 or 0."""
    error = F.sum((F.col(actual) - F.col(prediction)) ** 2)
    exact = F.when(F.max(F.abs(F.col(actual) - F.col(prediction))) == 0, 1.0).otherwise(0.0)
    return F.when(F.max(actual) == F.min(actual), exact).otherwise(
        1 - error / (F.var_pop(actual) * F.count(actual)))


def signed_root(r2: str) -> Column:
    return F.signum(r2) * F.sqrt(F.abs(r2))


def choose_champions(stored: DataFrame, rows: DataFrame, order: tuple[str, ...]) -> DataFrame:
    """How well each of a group's stored models predicts new rows, and which does best.

    ``stored`` has one model for each group and ``method``. Scores within a
    billionth of the greatest tie, and the first method in ``order`` wins. Groups
    without new rows are left out.
    """
    scored = (score_rows(stored, rows, ("method",)).groupBy("ticker", "model", "method")
              .agg(F.count("date").cast("int").alias("n_new"), r2_of().alias("r2")))
    group = Window.partitionBy("ticker", "model")
    place = F.array_position(F.lit(list(order)), F.col("method"))
    greatest = F.max("r2").over(group)
    tied = F.when(F.col("r2") >= greatest - 1e-9 * F.abs(greatest), place)
    return (scored.withColumn("tied", tied)
            .select("ticker", "model", "method", "n_new", "r2", signed_root("r2").alias("score"),
                    F.coalesce(F.col("tied") == F.min("tied").over(group), F.lit(False)).alias("champion")))


def coefficient_drift(stored: DataFrame) -> DataFrame:
    """Each coefficient of a group's model next to that of the calendar month before.

    ``stored`` has one linear model for each group and ``month`` (yyyyMM). Groups
    without a model in the month before give no rows; a feature that only one of
    the two models has is null in the other.
    """
    number = F.substring("month", 1, 4).cast("int") * 12 + F.substring("month", 5, 2).cast("int")
    models = stored.select("ticker", "model", "month", number.alias("no"),
                           F.map_from_arrays("feature_names", "coefs").alias("coefs"))
    before = F.lag(F.struct("no", "coefs")).over(Window.partitionBy("ticker", "model").orderBy("no"))
    pairs = models.withColumn("before", before).where(F.col("before.no") == F.col("no") - 1)
    names = F.explode(F.array_union(F.map_keys("coefs"), F.map_keys("before.coefs"))).alias("feature")
    return pairs.select("*", names).select(
        "ticker", "model", "month", "feature", F.try_element_at("before.coefs", F.col("feature")).alias("prev_coef"),
        F.try_element_at("coefs", F.col("feature")).alias("coef")).withColumn("delta", F.col("coef") - F.col("prev_coef"))
