"""What a group's whole history says: a forecast for the next day, and how steady its coefficients are.

Both work on one group's date-ordered rows and are applied to all groups by
:func:`panelfit.operators.fitting.expand_groups`.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from panelfit.operators import linear

FORECAST = "last_date date, last_y double, n int, forecast double, r2 double, score double, naive_r2 double"
CONFIDENCE = "feature string, months int, coef double, std_error double, t double"


def next_day(names: list, dates: list, raw: np.ndarray, y: np.ndarray, min_rows: int = 7) -> Iterator[tuple]:
    """The target expected after the last row, from fits of each row's features on the next row's target.

    ``r2`` scores such forecasts on the latest pairs, held out from their fit, and
    ``naive_r2`` scores there the forecast that nothing changes.
    """
    n = len(y) - 1
    if n < min_rows:
        return
    x, following, n_train = raw[:-1], y[1:], linear.train_rows(n)
    scaled = linear.standardized(x, following)
    z, zy = scaled.z, scaled.zy
    tested = linear.fit_ols(z[:n_train], zy[:n_train], x[:n_train], following[:n_train])
    r2 = linear.holdout_r2(zy[n_train:], tested.predict(z[n_train:]))
    forecast = linear.fit_ols(z, zy, x, following).predict((raw[-1] - scaled.means) / scaled.sds)
    yield (dates[-1], float(y[-1]), n, float(forecast * scaled.y_sd + scaled.y_mean), r2, linear.signed_root(r2),
           linear.holdout_r2(following[n_train:], y[n_train:-1]))


def month_jackknife(names: list, dates: list, raw: np.ndarray, y: np.ndarray, min_rows: int = 7) -> Iterator[tuple]:
    """Each coefficient of the whole history, with a standard error from leaving out one month at a time."""
    if len(y) < min_rows:
        return
    scaled = linear.standardized(raw, y)
    month = np.array([d.strftime("%Y%m") for d in dates])
    coefs = linear.fit_ols(scaled.z, scaled.zy, raw, y).coefs
    without = np.array([linear.fit_ols(scaled.z[k], scaled.zy[k], raw[k], y[k]).coefs
                        for k in (month != m for m in np.unique(month)) if k.any()])
    g = len(np.unique(month))
    for i, name in enumerate(names):
        error = float(np.sqrt((g - 1) / g * ((without[:, i] - without[:, i].mean()) ** 2).sum())) if g > 1 else None
        yield name, g, float(coefs[i]), error, float(coefs[i] / error) if error is not None and error >= 1e-9 else None
