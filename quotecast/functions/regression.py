"""Ordinary least squares with an intercept, on columns of very different scales."""

from __future__ import annotations

import numpy as np

#: Columns whose smallest singular value is below this, after scaling to length one, count as dependent.
RANK_TOLERANCE = 1e-9


def least_squares(x: np.ndarray, y: np.ndarray) -> np.ndarray | None:
    """Intercept and coefficients of ``y`` on the columns of ``x``, or None if they aren't unique.

    Columns are centred and scaled to length one first, so the decision and the fitted values don't depend on the
    units of any column.
    """
    rows, columns = x.shape
    if rows <= columns:
        return None
    means = x.mean(axis=0)
    centred = x - means
    sizes = np.linalg.norm(centred, axis=0)
    if (sizes <= RANK_TOLERANCE * np.linalg.norm(x, axis=0)).any():
        return None
    u, singular, v = np.linalg.svd(centred / sizes, full_matrices=False)
    if singular[-1] <= RANK_TOLERANCE:
        return None
    slopes = v.T @ (u.T @ (y - y.mean()) / singular) / sizes
    return np.r_[y.mean() - means @ slopes, slopes]
