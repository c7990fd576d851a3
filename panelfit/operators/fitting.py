"""Fit, predict and score every (ticker, model) group in one grouped pass.

The prepared rows of each group are packed into one row (date-ordered
arrays) by an aggregate on ``(ticker, model)``, the key the preparation
already hash-partitioned on, so packing adds no shuffle. A vectorized pandas
UDF then fits a whole Arrow batch of groups per Python call; the per-group
work is the small NumPy solve in :mod:`panelfit.operators.linear`.
Everything around the solve (routing, pruning, alignment, ranking) stays in
Spark expressions.

The output holds one row per group: status, split sizes, scaling statistics,
coefficients, hold-out score and the hold-out series. The jobs explode the
parts they need.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators import linear, quadratic, trees
from panelfit.operators.registry import TERMS

GROUP = ["ticker", "model"]
MIN_ROWS = 7

FIT_FIELDS = (
    "period string, first_date date, n int, n_train int, n_test int, "
    "status string, method string, candidate string, feature_names array<string>, "
    "means array<double>, sds array<double>, y_mean double, y_sd double, coefs array<double>, "
    f"terms {TERMS}, "
    "intercept double, objective double, r2 double, score double, "
    "test_dates array<date>, test_actual array<double>, test_pred array<double>"
)

CV_FIELDS = ("candidate_no int, candidate string, folds int, "
             "cv_r2 double, chosen boolean")


def _fit_arrays(names: list[str], dates: list, raw: np.ndarray, y: np.ndarray,
                method: str, alpha: float) -> tuple[dict, list[dict]]:
    """Fit one group from its date-ordered rows; returns the fit fields and CV rows (search only)."""
    n = len(dates)
    first = dates[0]
    row = {"period": first.strftime("%Y%m"), "first_date": first, "n": n, "n_train": None, "n_test": None,
           "status": "too_few_rows", "method": method, "candidate": None, "feature_names": names,
           "means": None, "sds": None, "y_mean": None, "y_sd": None, "coefs": None, "terms": None, "intercept": None,
           "objective": None, "r2": None, "score": None, "test_dates": None, "test_actual": None,
           "test_pred": None}
    if n < MIN_ROWS:
        return row, []
    scaled = linear.standardized(raw, y)
    z, zy, means, sds, y_mean, y_sd = scaled.z, scaled.zy, scaled.means, scaled.sds, scaled.y_mean, scaled.y_sd
    n_train = linear.train_rows(n)
    n_test = n - n_train
    tr, te = slice(0, n_train), slice(n_train, n)
    cv_rows: list[dict] = []
    candidate = None
    objective = None
    if method == "ols":
        fit = linear.fit_ols(z[tr], zy[tr], raw[tr], y[tr])
    elif method == "lasso":
        fit = linear.fit_lasso(z[tr], zy[tr], raw[tr], y[tr], alpha)
        objective = linear.lasso_objective(z[tr], zy[tr], fit, alpha)
        candidate = f"lasso(alpha={alpha})"
    elif method == "ridge":
        fit = linear.fit_ridge(z[tr], zy[tr], raw[tr], y[tr], alpha)
        candidate = f"ridge(alpha={alpha})"
    elif method == "quadratic":
        fit = quadratic.fit_quadratic(z[tr], zy[tr], y[tr], alpha)
        candidate = f"quadratic(alpha={alpha})"
    elif method == "search":
        folds = linear.contiguous_folds(n_train)
        cv = linear.cross_validate(z[tr], zy[tr], raw[tr], y[tr], folds)
        best = linear.choose_candidate(cv)
        name, family, a = linear.CANDIDATES[best]
        fit = linear.fit_candidate(family, a, z[tr], zy[tr], raw[tr], y[tr])
        candidate = name
        for i, ((cname, _, _), s) in enumerate(zip(linear.CANDIDATES, cv)):
            cv_rows.append({"candidate_no": i + 1, "candidate": cname, "folds": len(folds),
                            "cv_r2": s, "chosen": i == best})
    else:
        raise ValueError(method)
    z_pred = fit.predict(z[te])
    r2 = linear.holdout_r2(zy[te], z_pred)
    row.update({
        "n_train": n_train, "n_test": n_test, "status": "ok", "candidate": candidate,
        "means": means.tolist(), "sds": sds.tolist(), "y_mean": y_mean, "y_sd": y_sd,
        "coefs": fit.coefs.tolist() if isinstance(fit, linear.LinearFit) else None,
        "terms": None if isinstance(fit, linear.LinearFit) else fit.terms(len(names)),
        "intercept": fit.intercept, "objective": objective,
        "r2": r2, "score": linear.signed_root(r2),
        "test_dates": list(dates[n_train:]), "test_actual": y[te].tolist(),
        "test_pred": (z_pred * y_sd + y_mean).tolist(),
    })
    return row, cv_rows


def unpack(names, dates, x, y) -> tuple[list, list, np.ndarray, np.ndarray]:
    """A packed group's feature names, dates, feature matrix and target."""
    k = len(names)
    raw = np.array([np.asarray(v, dtype=float) for v in x]).reshape(len(dates), k)
    return list(names), list(dates), raw, np.asarray(y, dtype=float)


FIT_COLUMNS = [c.split()[0] for c in FIT_FIELDS.split(", ")]


def _fit_udf(method: str, alpha: float):
    """A vectorized UDF fitting every packed group of an Arrow batch in one Python call."""
    @F.pandas_udf(f"struct<{FIT_FIELDS}>")
    def fit_batch(names: pd.Series, dates: pd.Series, x: pd.Series, y: pd.Series) -> pd.DataFrame:
        rows = [_fit_arrays(*unpack(a, b, c, d), method, alpha)[0] for a, b, c, d in zip(names, dates, x, y)]
        return pd.DataFrame(rows, columns=FIT_COLUMNS)
    # The fit is deterministic, but marking it otherwise keeps the optimizer
    # from copying the call into each filter and projection that reads one of
    # its fields, which would run every fit several times.
    return fit_batch.asNondeterministic()


def pack_groups(matrices: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per group: its rows as date-ordered arrays.

    The grouping key is the one the preparation partitioned on, so packing
    adds no shuffle. A group holds one row per day, so the arrays are bounded
    by the date span, not by the data volume.
    """
    rows = F.array_sort(F.collect_list(F.struct("date", "features", "y")))
    return (matrices.groupBy(*keys)
            .agg(F.max("feature_names").alias("feature_names"), rows.alias("r"))
            .select(*[F.col(k).cast("string").alias(k) for k in keys], "feature_names",
                    F.col("r.date").alias("dates"), F.col("r.features").alias("x"), F.col("r.y").alias("y")))


def fit_groups(matrices: DataFrame, method: str = "ols", alpha: float = 0.1,
               keys: tuple[str, ...] = tuple(GROUP)) -> DataFrame:
    """One fit row per group of prepared rows (``keys``, ``date, feature_names, features, y``).

    ``method`` is ``ols``, ``lasso``, ``ridge`` or ``quadratic`` (with ``alpha``) or ``search``
    (candidate grid chosen by contiguous-fold cross-validation on training rows). A model that
    isn't linear in the features has ``terms`` instead of ``coefs``.
    Groups with fewer than 7 rows get status ``too_few_rows`` and no fit.
    Key columns come back as strings.
    """
    keys = tuple(keys)
    packed = pack_groups(matrices, keys)
    f = _fit_udf(method, alpha)("feature_names", "dates", "x", "y")
    return packed.select(*keys, f.alias("f")).select(*keys, "f.*")


def expand_groups(matrices: DataFrame, compute: Callable[[list, list, np.ndarray, np.ndarray], Iterable[tuple]],
                  schema: str) -> DataFrame:
    """The rows that ``compute(names, dates, raw, y)`` gives for each group, after the group's ticker and model."""
    columns = [*GROUP, *(c.split()[0] for c in schema.split(", "))]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([(g.ticker, g.model, *row) for g in batch.itertuples()
                                for row in compute(*unpack(g.feature_names, g.dates, g.x, g.y))], columns=columns)

    return pack_groups(matrices, tuple(GROUP)).mapInPandas(run, f"ticker string, model string, {schema}")


TREE_NODES = ("node int, n_train int, feature string, threshold double, value double, "
              "r2 double, score double")


def tree_nodes(matrices: DataFrame, max_depth: int = 3, min_leaf: int = 2) -> DataFrame:
    """A regression tree per group on its unscaled training rows: one row per node, with the hold-out score.

    Node k sends rows up to its threshold to node 2k and others to 2k + 1;
    ``feature`` and ``threshold`` are null in leaves.
    """
    def nodes(names: list, dates: list, raw: np.ndarray, y: np.ndarray) -> Iterator[tuple]:
        if len(dates) < MIN_ROWS:
            return
        n_train = linear.train_rows(len(dates))
        tree = trees.fit_tree(raw[:n_train], y[:n_train], max_depth, min_leaf)
        r2 = linear.holdout_r2(y[n_train:], tree.predict(raw[n_train:]))
        for node in tree.nodes.values():
            yield (node.number, node.n, None if node.feature is None else names[node.feature], node.threshold,
                   node.value, r2, linear.signed_root(r2))

    return expand_groups(matrices, nodes, TREE_NODES)


CV_COLUMNS = [c.split()[0] for c in CV_FIELDS.split(", ")]


def _cv_udf():
    """A vectorized UDF returning every candidate's CV score for each packed group of a batch."""
    @F.pandas_udf(f"array<struct<{CV_FIELDS}>>")
    def cv_batch(names: pd.Series, dates: pd.Series, x: pd.Series, y: pd.Series) -> pd.Series:
        out = [_fit_arrays(*unpack(a, b, c, d), "search", 0.0)[1] for a, b, c, d in zip(names, dates, x, y)]
        return pd.Series(out)
    return cv_batch.asNondeterministic()


def search_cv_scores(matrices: DataFrame, keys: tuple[str, ...] = tuple(GROUP)) -> DataFrame:
    """Every candidate's mean contiguous-fold CV R2 per group, with the chosen one flagged."""
    keys = tuple(keys)
    packed = pack_groups(matrices, keys)
    scores = _cv_udf()("feature_names", "dates", "x", "y")
    return (packed.select(*keys, F.explode(scores).alias("s"))
            .select(*keys, *[F.col(f"s.{c}").alias(c) for c in CV_COLUMNS]))


def fitted(fits: DataFrame) -> DataFrame:
    """Only groups that were fitted."""
    return fits.where(F.col("status") == "ok")


def coefficient_rows(fits: DataFrame, keys: tuple[str, ...] = tuple(GROUP)) -> DataFrame:
    """One row per (group, kept feature) with its standardized coefficient and the group score."""
    ok = fitted(fits)
    return ok.select(
        *keys, "n", "period", "r2", "score", "method",
        F.posexplode(F.arrays_zip("feature_names", "coefs")).alias("i", "fc"),
    ).select(*keys, "n", "period", "r2", "score", "method",
             F.col("fc.feature_names").alias("feature"),
             (F.col("i") + 1).cast("int").alias("feature_pos"),
             (F.col("fc.coefs") + F.lit(0.0)).alias("coef"))


def holdout_rows(fits: DataFrame, keys: tuple[str, ...] = tuple(GROUP)) -> DataFrame:
    """One row per hold-out day of a fitted group: actual and prediction in original units."""
    ok = fitted(fits)
    return (ok.select(*keys, F.explode(F.arrays_zip("test_dates", "test_actual", "test_pred")).alias("r"))
            .select(*keys, F.col("r.test_dates").alias("date"),
                    F.col("r.test_actual").alias("actual"), F.col("r.test_pred").alias("prediction")))
