"""Grouped fits against an independent NumPy computation on the same prepared rows."""

import os
from collections import defaultdict

import numpy as np
import pytest

from panelfit import jobs
from panelfit.operators import fitting


def _reference(rows):
    rows = sorted(rows, key=lambda r: r.date)
    raw = np.array([r.features for r in rows], dtype=float)
    y = np.array([r.y for r in rows], dtype=float)
    n = len(rows)
    sd = raw.std(axis=0)
    sd[sd == 0] = 1
    z = (raw - raw.mean(axis=0)) / sd
    ysd = y.std() or 1.0
    zy = (y - y.mean()) / ysd
    n_test = (3 * n) // 10
    tr = slice(0, n - n_test)
    te = slice(n - n_test, n)
    active = raw[tr].max(axis=0) != raw[tr].min(axis=0)
    if np.all(y[tr] == y[tr][0]):
        active[:] = False
    coefs = np.zeros(raw.shape[1])
    xc = z[tr] - z[tr].mean(axis=0)
    if active.any():
        coefs[active] = np.linalg.pinv(xc[:, active], rcond=1e-10) @ (zy[tr] - zy[tr].mean())
    intercept = zy[tr].mean() - z[tr].mean(axis=0) @ coefs
    pred = intercept + z[te] @ coefs
    ss_tot = ((zy[te] - zy[te].mean()) ** 2).sum()
    ss_res = ((zy[te] - pred) ** 2).sum()
    r2 = (1.0 if ss_res == 0 else 0.0) if ss_tot == 0 else 1 - ss_res / ss_tot
    return coefs, r2, pred * ysd + y.mean()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fits_match_numpy(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    prep = jobs.preparation(spark, root)
    groups = defaultdict(list)
    for r in prep.matrices.collect():
        groups[(r.ticker, r.model)].append(r)
    fits = {(f.ticker, f.model): f for f in fitting.fit_groups(prep.matrices).collect()}
    assert set(fits) == set(groups)
    checked = 0
    for key, rows in groups.items():
        f = fits[key]
        if len(rows) < 7:
            assert f.status == "too_few_rows" and f.score is None
            continue
        coefs, r2, pred = _reference(rows)
        assert f.status == "ok"
        assert f.coefs == pytest.approx(coefs.tolist(), abs=1e-6)
        assert f.r2 == pytest.approx(r2, abs=1e-6)
        assert f.score == pytest.approx(np.sign(r2) * np.sqrt(abs(r2)), abs=1e-6)
        assert f.test_pred == pytest.approx(pred.tolist(), rel=1e-6, abs=1e-6)
        assert f.score <= 1.0
        checked += 1
    assert checked > 50


def test_lasso_fits_are_optimal(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    alpha = 0.1
    prep = jobs.preparation(spark, root)
    groups = defaultdict(list)
    for r in prep.matrices.collect():
        groups[(r.ticker, r.model)].append(r)
    fits = {(f.ticker, f.model): f for f in fitting.fitted(fitting.fit_groups(prep.matrices, "lasso", alpha)).collect()}
    assert fits
    for key, f in fits.items():
        rows = sorted(groups[key], key=lambda r: r.date)
        raw = np.array([r.features for r in rows], dtype=float)
        y = np.array([r.y for r in rows], dtype=float)
        n = len(rows)
        sd = raw.std(axis=0)
        sd[sd == 0] = 1
        z = (raw - raw.mean(axis=0)) / sd
        zy = (y - y.mean()) / (y.std() or 1.0)
        n_train = n - (3 * n) // 10
        zt, yt = z[:n_train], zy[:n_train]
        active = raw[:n_train].max(axis=0) != raw[:n_train].min(axis=0)
        if np.all(y[:n_train] == y[0]):
            active[:] = False
        coefs = np.array(f.coefs)
        assert np.all(coefs[~active] == 0)
        resid = (yt - yt.mean()) - (zt - zt.mean(axis=0)) @ coefs
        grad = (zt - zt.mean(axis=0)).T @ resid / n_train
        for j in np.flatnonzero(active):
            if coefs[j] != 0:
                assert grad[j] == pytest.approx(alpha * np.sign(coefs[j]), abs=1e-6)
            else:
                assert abs(grad[j]) <= alpha + 1e-6
        assert f.intercept == pytest.approx(yt.mean() - zt.mean(axis=0) @ coefs, abs=1e-9)
