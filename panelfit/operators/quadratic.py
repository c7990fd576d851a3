"""Ridge regression on a group's features and all their products.

Fifteen features have 135 terms but a month only some twenty rows, so the fit is
solved in its dual form: a system as large as the number of rows, whatever the
number of terms.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def with_products(z: np.ndarray) -> np.ndarray:
    """The features, then the products of each one with itself and every later one."""
    i, j = np.triu_indices(z.shape[1])
    return np.hstack([z, z[:, i] * z[:, j]])


@dataclass
class QuadraticFit:
    weights: np.ndarray  # of the features, then of their products
    intercept: float

    def predict(self, z: np.ndarray) -> np.ndarray:
        return self.intercept + with_products(z) @ self.weights

    def terms(self, n_features: int) -> list[dict]:
        """The model as weighted products of features (see :mod:`panelfit.operators.registry`)."""
        factors = [(i,) for i in range(n_features)] + list(zip(*np.triu_indices(n_features)))
        return [{"coef": float(w), "factors": [{"feature": int(i), "low": None, "high": None} for i in f]}
                for w, f in zip(self.weights, factors)]


def fit_quadratic(z_train: np.ndarray, zy_train: np.ndarray, raw_y_train: np.ndarray, alpha: float) -> QuadraticFit:
    """Squared error plus ``alpha`` times the squared weights of all terms; the intercept is free.

    Terms are centred but not scaled again. A term that is constant on the
    training rows gets 0, and so do all when the raw target is constant.
    """
    terms = with_products(z_train)
    means, y_mean = terms.mean(axis=0), float(zy_train.mean())
    if np.all(raw_y_train == raw_y_train[0]):
        return QuadraticFit(np.zeros(terms.shape[1]), y_mean)
    centred = np.where(terms.max(axis=0) == terms.min(axis=0), 0.0, terms - means)
    dual = np.linalg.solve(centred @ centred.T + alpha * np.eye(len(terms)), zy_train - y_mean)
    weights = centred.T @ dual
    return QuadraticFit(weights, float(y_mean - means @ weights))
