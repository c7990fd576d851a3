"""Per-group solvers against hand-checkable cases."""

import numpy as np
import pytest

from panelfit.operators import linear

X = np.arange(1, 11, dtype=float)
Y = np.array([3, 5, 7, 9, 11, 13, 15, 18, 18, 22], dtype=float)


def _fit(raw, y):
    means, sds = linear.zscore_stats(raw)
    ym, ysd = linear.zscore_stats(y.reshape(-1, 1))
    z, zy = (raw - means) / sds, (y - ym[0]) / ysd[0]
    fit = linear.fit_ols(z[:7], zy[:7], raw[:7], y[:7])
    pred = fit.predict(z[7:]) * ysd[0] + ym[0]
    r2 = linear.holdout_r2(zy[7:], fit.predict(z[7:]))
    return fit, pred, r2


def test_population_deviation():
    _, sd = linear.zscore_stats(X.reshape(-1, 1))
    assert sd[0] == pytest.approx(2.872281, abs=1e-6)
    _, sdy = linear.zscore_stats(Y.reshape(-1, 1))
    assert sdy[0] == pytest.approx(5.889822, abs=1e-6)


def test_single_input():
    fit, pred, r2 = _fit(X.reshape(-1, 1), Y)
    assert fit.coefs[0] == pytest.approx(0.975337, abs=1e-6)
    assert pred == pytest.approx([17, 19, 21], abs=1e-9)
    assert r2 == pytest.approx(0.71875, abs=1e-9)
    assert linear.signed_root(r2) == pytest.approx(0.847791, abs=1e-6)


def test_duplicated_input_takes_minimum_norm():
    fit, pred, r2 = _fit(np.column_stack([X, X]), Y)
    assert fit.coefs == pytest.approx([0.487669, 0.487669], abs=1e-6)
    assert pred == pytest.approx([17, 19, 21], abs=1e-9)
    assert r2 == pytest.approx(0.71875, abs=1e-9)


def test_constant_input_gets_zero():
    fit, pred, r2 = _fit(np.column_stack([X, np.full(10, 4.0)]), Y)
    assert fit.coefs == pytest.approx([0.975337, 0.0], abs=1e-6)
    assert pred == pytest.approx([17, 19, 21], abs=1e-9)


def test_negative_r2_keeps_its_sign():
    y = Y.copy()
    y[7:] = [21, 19, 17]
    fit, pred, r2 = _fit(X.reshape(-1, 1), y)
    assert r2 == pytest.approx(-3.0, abs=1e-9)
    assert linear.signed_root(r2) == pytest.approx(-1.732051, abs=1e-6)


def test_constant_test_target_scores_one_or_zero():
    assert linear.holdout_r2(np.array([2.0, 2.0]), np.array([2.0, 2.0])) == 1.0
    assert linear.holdout_r2(np.array([2.0, 2.0]), np.array([2.0, 2.5])) == 0.0


def test_constant_train_target_gives_zero_coefficients():
    raw = X.reshape(-1, 1)
    y = np.full(10, 3.0)
    fit = linear.fit_ols(raw, y - 3.0, raw, y)
    assert fit.coefs == pytest.approx([0.0])


def test_more_inputs_than_rows_matches_pseudo_inverse():
    rng = np.random.default_rng(7)
    raw = rng.normal(size=(6, 10))
    y = rng.normal(size=6)
    fit = linear.fit_ols(raw, y, raw, y)
    xc = raw - raw.mean(axis=0)
    expected = np.linalg.pinv(xc) @ (y - y.mean())
    assert fit.coefs == pytest.approx(expected, abs=1e-8)


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(3)
    raw = rng.normal(size=(30, 5))
    y = raw @ np.array([1.0, 0.0, -0.5, 0.0, 0.2]) + 0.1 * rng.normal(size=30)
    alpha = 0.1
    fit = linear.fit_lasso(raw, y, raw, y, alpha)
    xc = raw - raw.mean(axis=0)
    resid = (y - y.mean()) - xc @ fit.coefs
    grad = xc.T @ resid / len(y)
    for j, b in enumerate(fit.coefs):
        if b != 0:
            assert grad[j] == pytest.approx(alpha * np.sign(b), abs=1e-6)
        else:
            assert abs(grad[j]) <= alpha + 1e-6
    # No coordinate perturbation lowers the objective.
    base = linear.lasso_objective(raw, y, fit, alpha)
    for j in range(5):
        for step in (1e-4, -1e-4):
            c = fit.coefs.copy()
            c[j] += step
            other = linear.LinearFit(c, float(y.mean() - raw.mean(axis=0) @ c))
            assert linear.lasso_objective(raw, y, other, alpha) >= base - 1e-12


def test_lasso_with_zero_penalty_is_least_squares():
    rng = np.random.default_rng(5)
    raw = rng.normal(size=(20, 3))
    y = rng.normal(size=20)
    a = linear.fit_lasso(raw, y, raw, y, 0.0)
    b = linear.fit_ols(raw, y, raw, y)
    assert a.coefs == pytest.approx(b.coefs, abs=1e-7)


def test_folds_are_contiguous_and_cover_training_rows():
    folds = linear.contiguous_folds(15)
    assert len(folds) == 5
    assert np.concatenate(folds).tolist() == list(range(15))
    assert linear.contiguous_folds(3) == []


def test_choice_breaks_ties_by_candidate_order():
    assert linear.choose_candidate([0.5, 0.5, 0.1]) == 0
    assert linear.choose_candidate([None, None]) == 1
