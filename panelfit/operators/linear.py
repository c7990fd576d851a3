"""Small NumPy solvers applied to one group's rows inside a Spark task.

A group is one (ticker, model) history: one row per day and at most a few
dozen features, so every solve here works on a matrix of a few hundred
numbers. Spark partitions and shuffles the groups; these helpers only do
the per-group arithmetic.

All fits work on standardized values and have an unpenalized intercept,
handled by centring on the training means. A feature whose raw training
values are all equal gets coefficient 0, and a constant raw training target
gives all coefficients 0; centring alone would leave rounding noise that a
solver could fit.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from panelfit.operators import quadratic, trees

RCOND = 1e-10


def zscore_stats(a: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Column means and population deviations; a constant column has its value and 1.

    Constants are told by their raw values, since rounding can leave a mean
    beside the value and a deviation above zero.
    """
    constant = a.max(axis=0) == a.min(axis=0)
    return np.where(constant, a[0], a.mean(axis=0)), np.where(constant, 1.0, a.std(axis=0))


@dataclass
class Scaled:
    """Standardized features and target, with the statistics that undo the scaling."""

    z: np.ndarray
    zy: np.ndarray
    means: np.ndarray
    sds: np.ndarray
    y_mean: float
    y_sd: float


def standardized(raw: np.ndarray, y: np.ndarray) -> Scaled:
    means, sds = zscore_stats(raw)
    y_mean, y_sd = (float(v[0]) for v in zscore_stats(y.reshape(-1, 1)))
    return Scaled((raw - means) / sds, (y - y_mean) / y_sd, means, sds, y_mean, y_sd)


def train_rows(n: int, holdout: float = 0.3) -> int:
    """Rows to fit on when the latest ``holdout`` share is kept for the test."""
    return n - int(np.floor(n * holdout))


def active_columns(raw_train: np.ndarray) -> np.ndarray:
    """Mask of features that are not constant on the training rows."""
    if raw_train.shape[0] == 0:
        return np.zeros(raw_train.shape[1], dtype=bool)
    return raw_train.max(axis=0) != raw_train.min(axis=0)


@dataclass
class LinearFit:
    coefs: np.ndarray
    intercept: float

    def predict(self, z: np.ndarray) -> np.ndarray:
        return self.intercept + z @ self.coefs


def _centered(z_train, zy_train, active):
    xm = z_train.mean(axis=0)
    ym = zy_train.mean()
    xc = (z_train - xm)[:, active]
    yc = zy_train - ym
    return xm, ym, xc, yc


def _finish(coef_active, active, xm, ym, k) -> LinearFit:
    coefs = np.zeros(k)
    coefs[active] = coef_active
    return LinearFit(coefs, float(ym - xm @ coefs))


def fit_ols(z_train, zy_train, raw_train, raw_y_train) -> LinearFit:
    """Least squares with intercept; the minimum-norm solution when rank-deficient."""
    k = z_train.shape[1]
    active = active_columns(raw_train)
    if np.all(raw_y_train == raw_y_train[0]):
        active = np.zeros(k, dtype=bool)
    xm, ym, xc, yc = _centered(z_train, zy_train, active)
    if active.any():
        sol, *_ = np.linalg.lstsq(xc, yc, rcond=RCOND)
    else:
        sol = np.zeros(0)
    return _finish(sol, active, xm, ym, k)


def fit_ridge(z_train, zy_train, raw_train, raw_y_train, alpha: float) -> LinearFit:
    """Ridge regression: squared error plus ``alpha * |coefs|^2``, intercept unpenalized."""
    k = z_train.shape[1]
    active = active_columns(raw_train)
    if np.all(raw_y_train == raw_y_train[0]):
        active = np.zeros(k, dtype=bool)
    xm, ym, xc, yc = _centered(z_train, zy_train, active)
    if active.any():
        gram = xc.T @ xc + alpha * np.eye(xc.shape[1])
        sol = np.linalg.solve(gram, xc.T @ yc)
    else:
        sol = np.zeros(0)
    return _finish(sol, active, xm, ym, k)


def lasso_objective(z_train, zy_train, fit: LinearFit, alpha: float) -> float:
    n = z_train.shape[0]
    resid = zy_train - fit.predict(z_train)
    return float(resid @ resid / (2 * n) + alpha * np.abs(fit.coefs).sum())


def fit_lasso(z_train, zy_train, raw_train, raw_y_train, alpha: float,
              max_sweeps: int = 100_000, tol: float = 1e-13, start: np.ndarray | None = None) -> LinearFit:
    """L1-penalized least squares by cyclic coordinate descent.

    Minimizes ``sum(err^2) / (2 n) + alpha * sum(|coef|)`` with an unpenalized
    intercept. Sweeps until no coefficient moves by more than ``tol``;
    coefficients below 1e-8 in magnitude are reported as 0. ``start`` (full
    coefficients, for example the solution at a larger ``alpha``) only
    changes where the descent begins, not the optimum it reaches.
    """
    n, k = z_train.shape
    active = active_columns(raw_train)
    if np.all(raw_y_train == raw_y_train[0]):
        active = np.zeros(k, dtype=bool)
    xm, ym, xc, yc = _centered(z_train, zy_train, active)
    m = xc.shape[1]
    beta = np.zeros(m) if start is None else np.asarray(start, dtype=float)[active].copy()
    if m:
        gram = (xc.T @ xc / n).tolist()
        b = beta.tolist()
        # c[j] = x_j . residual / n, kept current as coefficients move.
        c = (xc.T @ yc / n - np.asarray(gram) @ beta).tolist()
        diag = [gram[j][j] for j in range(m)]
        for _ in range(max_sweeps):
            biggest = 0.0
            for j in range(m):
                dj = diag[j]
                if dj <= 0.0:
                    continue
                rho = c[j] + dj * b[j]
                if rho > alpha:
                    new = (rho - alpha) / dj
                elif rho < -alpha:
                    new = (rho + alpha) / dj
                else:
                    new = 0.0
                delta = new - b[j]
                if delta != 0.0:
                    gj = gram[j]
                    for i in range(m):
                        c[i] -= delta * gj[i]
                    b[j] = new
                    if abs(delta) > biggest:
                        biggest = abs(delta)
            if biggest <= tol:
                break
        beta = np.asarray(b)
        beta[np.abs(beta) < 1e-8] = 0.0
    return _finish(beta, active, xm, ym, k)


def holdout_r2(actual: np.ndarray, predicted: np.ndarray) -> float | None:
    """``1 - SSres / SStot`` about the test mean; a constant test target scores 1 or 0."""
    if actual.size == 0:
        return None
    ss_res = float(((actual - predicted) ** 2).sum())
    if actual.max() == actual.min():
        return 1.0 if np.all(predicted == actual) else 0.0
    return 1.0 - ss_res / float(((actual - actual.mean()) ** 2).sum())


def signed_root(r2: float | None) -> float | None:
    if r2 is None:
        return None
    return float(np.sign(r2) * np.sqrt(abs(r2)))


# Candidate regressors of the model search, in tie-breaking order: linear ones
# first, then a fit on products of features and a tree.
CANDIDATES: list[tuple[str, str, float]] = (
    [("mean", "mean", 0.0), ("ols", "ols", 0.0)]
    + [(f"ridge(alpha={a})", "ridge", a) for a in (0.1, 1.0, 10.0, 100.0)]
    + [(f"lasso(alpha={a})", "lasso", a) for a in (0.01, 0.05, 0.1, 0.5)]
    + [("quadratic(alpha=1.0)", "quadratic", 1.0), ("tree(max_depth=3)", "tree", 3)]
)


# Coefficient-change tolerance of lasso candidates in the search; ranking by
# cross-validated R2 needs far less precision than a reported lasso fit.
SEARCH_LASSO_TOL = 1e-9


def fit_candidate(family: str, alpha: float, z, zy, raw, raw_y) -> LinearFit | quadratic.QuadraticFit | trees.Tree:
    """A candidate fitted on standardized rows; ``alpha`` is its strength, or a tree's depth."""
    if family == "mean":
        return LinearFit(np.zeros(z.shape[1]), float(zy.mean()))
    if family == "ols":
        return fit_ols(z, zy, raw, raw_y)
    if family == "ridge":
        return fit_ridge(z, zy, raw, raw_y, alpha)
    if family == "lasso":
        return fit_lasso(z, zy, raw, raw_y, alpha, tol=SEARCH_LASSO_TOL)
    if family == "quadratic":
        return quadratic.fit_quadratic(z, zy, raw_y, alpha)
    if family == "tree":
        return trees.fit_tree(z, zy, int(alpha))
    raise ValueError(family)


def contiguous_folds(n_train: int, max_folds: int = 5, min_rows: int = 2) -> list[np.ndarray]:
    """Up to ``max_folds`` contiguous validation blocks of at least ``min_rows`` rows, in date order."""
    k = min(max_folds, n_train // min_rows)
    if k < 2:
        return []
    return [idx for idx in np.array_split(np.arange(n_train), k)]


def cross_validate(z, zy, raw, raw_y, folds) -> list[float | None]:
    """Mean hold-out R2 of every candidate over the folds (None when no folds).

    Within a fold the lasso strengths are solved from the largest down, each
    starting from the previous solution (a warm start along the path).
    """
    if not folds:
        return [None] * len(CANDIDATES)
    per_fold: list[list[float]] = [[] for _ in CANDIDATES]
    lasso_order = sorted((i for i, c in enumerate(CANDIDATES) if c[1] == "lasso"),
                         key=lambda i: -CANDIDATES[i][2])
    for val in folds:
        tr = np.setdiff1d(np.arange(z.shape[0]), val)
        args = (z[tr], zy[tr], raw[tr], raw_y[tr])
        fits: dict[int, LinearFit | quadratic.QuadraticFit | trees.Tree] = {}
        for i, (_, family, alpha) in enumerate(CANDIDATES):
            if family != "lasso":
                fits[i] = fit_candidate(family, alpha, *args)
        previous = None
        for i in lasso_order:
            fits[i] = fit_lasso(*args, CANDIDATES[i][2], tol=SEARCH_LASSO_TOL, start=previous)
            previous = fits[i].coefs
        for i in range(len(CANDIDATES)):
            per_fold[i].append(holdout_r2(zy[val], fits[i].predict(z[val])))
    return [float(np.mean(v)) for v in per_fold]


def choose_candidate(cv_scores: list[float | None]) -> int:
    """Index of the best mean CV score, ties to the earlier candidate; OLS without folds."""
    if all(s is None for s in cv_scores):
        return 1
    best, best_i = -np.inf, 1
    for i, s in enumerate(cv_scores):
        if s is not None and s > best:
            best, best_i = s, i
    return best_i
