"""Walk-forward tests: every day predicted from a fit on the days before it.

A group's cross products grow by one day at a time, so the fit of each day reads
the sums up to it and no earlier row again. All days of a group are then solved
as one stack of small systems.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelfit.operators import linear, moments
from panelfit.operators.prepare import Preparation

#: Systems closer to singular than this are solved from their rows, since sums have rounded too much away.
DELICATE = 1e-7


def _before(values: np.ndarray) -> np.ndarray:
    """Sums of all earlier rows, for every row."""
    return np.cumsum(values, axis=0) - values


def predict_days(has_input: np.ndarray, has_target: np.ndarray, x: np.ndarray, y: np.ndarray,
                 min_train: int, threshold: float) -> Iterator[tuple[int, int, float, float]]:
    """Row, fitted days, actual and prediction of every day that has enough days before it.

    Rows are days in order; ``x`` holds all inputs of the model and ``y`` the
    target, NaN where there is no value. Which inputs are populated enough is
    decided anew for each day, from the days before it.
    """
    least = np.maximum(1, np.floor(threshold * _before(has_input.astype(int))))
    kept = _before((~np.isnan(x)).astype(int)) >= least[:, None]
    target_kept = _before((~np.isnan(y)).astype(int)) >= least
    days = np.flatnonzero(has_input & has_target)
    x, y, kept, target_kept = np.nan_to_num(x[days]), np.nan_to_num(y[days]), kept[days], target_kept[days]
    asked = np.flatnonzero((np.arange(len(days)) >= max(min_train, 1)) & target_kept & kept.any(axis=1))
    if not len(asked):
        return
    # Differences from the first day keep the sums small, and no later day has a part in them.
    rows = np.column_stack([x - x[0], y - y[0]])
    n = asked[:, None]
    sums = np.cumsum(rows, axis=0)[asked - 1]
    products = np.cumsum(rows[:, :, None] * rows[:, None, :], axis=0)[asked - 1]
    means = sums / n
    centred = products / n[:, :, None] - means[:, :, None] * means[:, None, :]
    constant = (np.maximum.accumulate(rows) == np.minimum.accumulate(rows))[asked - 1]
    sds = np.where(constant, 1.0, np.sqrt(np.maximum(np.einsum("dii->di", centred), np.finfo(float).tiny)))
    related = centred / (sds[:, :, None] * sds[:, None, :])
    active = kept[asked] & ~constant[:, :-1] & ~constant[:, -1:]
    coefs, smallest = moments.solve(related[:, :-1, :-1], related[:, :-1, -1], active)
    scaled = (coefs * (rows[asked, :-1] - means[:, :-1]) / sds[:, :-1]).sum(axis=1)
    predictions = y[0] + means[:, -1] + np.where(constant[:, -1], 0.0, scaled * sds[:, -1])
    for i in np.flatnonzero(smallest < DELICATE):
        day, own = asked[i], kept[asked[i]]
        predictions[i] = _predict_from_rows(x[:day, own], y[:day], x[day, own])
    yield from zip(days[asked].tolist(), asked.tolist(), y[asked].tolist(), predictions.tolist())


def _predict_from_rows(x: np.ndarray, y: np.ndarray, new: np.ndarray) -> float:
    scaled = linear.standardized(x, y)
    fit = linear.fit_ols(scaled.z, scaled.zy, x, y)
    return float(fit.predict((new - scaled.means) / scaled.sds) * scaled.y_sd + scaled.y_mean)


def walk_forward(prep: Preparation, input_lists: DataFrame, min_train: int = 20) -> DataFrame:
    """Every (ticker, model, date) predicted from a fit on earlier days: ``n_train``, ``actual``, ``prediction``.

    A group is one row per day, so it fits in a task however many tickers there are.
    """
    value = F.transform("features", lambda name: F.try_element_at("values", name))
    days = prep.days.join(F.broadcast(input_lists.select("model", "features")), "model").select(
        *prep.keys, F.struct("date", "has_input", "has_target", value.alias("x"), "y").alias("day"))
    packed = days.groupBy(*prep.keys).agg(F.array_sort(F.collect_list("day")).alias("d")).select(
        *prep.keys, *(F.col(f"d.{c}").alias(c) for c in ("date", "has_input", "has_target", "y")), F.flatten("d.x").alias("x"))
    threshold = prep.threshold

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for g in batch.itertuples():
                x = np.asarray(g.x, dtype=float).reshape(len(g.date), -1)
                flags = (np.asarray(f, dtype=bool) for f in (g.has_input, g.has_target))
                found += [(g.ticker, g.model, g.date[at], n, actual, predicted) for at, n, actual, predicted in
                          predict_days(*flags, x, np.asarray(g.y, dtype=float), min_train, threshold)]
            yield pd.DataFrame(found, columns=["ticker", "model", "date", "n_train", "actual", "prediction"])

    return packed.mapInPandas(run, "ticker string, model string, date date, n_train int, actual double, prediction double")
