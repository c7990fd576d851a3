"""Least squares from sums of cross products.

Such sums can be added up over tickers, so rows of one model never have to meet in
one task, and they can grow row by row, so a fit on a longer history needs no new
pass over the old rows.
"""

from __future__ import annotations

import numpy as np

#: Eigenvalues below this share of the greatest count as 0: their directions repeat others.
NOTHING = 1e-12


def solve(products: np.ndarray, with_y: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients with the least norm, for one or a stack of systems, and each one's smallest eigenvalue in use.

    ``products`` are the centred features' cross products, ``with_y`` those with
    the target. Features that aren't ``active`` get 0. The eigenvalue is relative
    to the greatest; a tiny one tells that rounding has touched the result.
    """
    values, vectors = np.linalg.eigh(np.where(active[..., :, None] & active[..., None, :], products, 0.0))
    share = values / np.maximum(values[..., -1:], np.finfo(float).tiny)
    used = share > NOTHING
    along = np.einsum("...ij,...i->...j", vectors, np.where(active, with_y, 0.0))
    coefs = np.einsum("...ij,...j->...i", vectors, np.where(used, along / np.where(used, values, 1.0), 0.0))
    return np.where(active, coefs, 0.0), np.where(used, share, 1.0).min(axis=-1, initial=1.0)


def select_forward(products: np.ndarray, with_y: np.ndarray, y_square: float, names: list[str], most: int,
                   least_gain: float = 1e-9) -> tuple[list[int], list[float]]:
    """Features in the order in which each adds most to R2, and the R2 after each.

    Gains within ``least_gain`` tie, and the first name wins. Ends at ``most``
    features or when R2 would grow by less than ``least_gain``. What the chosen
    features explain is taken out of all others after every step, so a step looks
    at each remaining feature once.
    """
    left, own = products.astype(float).copy(), with_y.astype(float).copy()
    scale, chosen, reached, r2 = np.diag(products).copy(), [], [], 0.0
    by_name = sorted(range(len(names)), key=lambda i: names[i])
    while len(chosen) < most and y_square > 0:
        rest = np.diag(left)
        new = rest > 1e-9 * scale
        new[chosen] = False
        gains = np.where(new, own ** 2 / np.where(new, rest, 1.0), 0.0) / y_square
        if not len(gains) or gains.max() < least_gain:
            break
        pick = next(i for i in by_name if new[i] and gains[i] >= gains.max() - least_gain)
        r2 += float(gains[pick])
        chosen.append(pick)
        reached.append(r2)
        column = left[:, pick] / left[pick, pick]
        own -= column * own[pick]
        left -= np.outer(column, left[pick])
    return chosen, reached
