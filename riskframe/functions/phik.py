"""Convert contingency table statistics to the phi-k correlation coefficient.

Phi-k is the correlation of the bivariate normal distribution that, binned on a grid of the table's
shape, would produce the observed chi-square (Baak, Koopman, Snoek and Klous, arXiv:1811.11440). The
conversion runs once per pair of columns, not per data row.
"""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRID_HALF_WIDTH = 5.0
ANGLE_STEPS = 2048
CELLS_PER_CHUNK = 1 << 16


def dependence_curve(r: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a grid of angles ``asin(rho)`` and ``sqrt(chi2 / max_chi2)`` at each angle.

    The bivariate normal CDF is a one-dimensional integral over the angle (Plackett's identity), so
    a single pass gives every cell's deviation from independence at every correlation.
    """
    x = np.linspace(-GRID_HALF_WIDTH, GRID_HALF_WIDTH, r + 1)[:, None]
    y = np.linspace(-GRID_HALF_WIDTH, GRID_HALF_WIDTH, k + 1)[None, :]
    cdf = np.vectorize(lambda edge: math.erfc(-edge / math.sqrt(2)) / 2)
    expected_probs = np.diff(cdf(x), axis=0) * np.diff(cdf(y), axis=1)

    angles = np.linspace(0, math.pi / 2, ANGLE_STEPS + 1)
    midpoints = ((angles[:-1] + angles[1:]) / 2)[:, None, None]
    chunk_size = max(1, CELLS_PER_CHUNK // (r * k))
    deviation = np.zeros((1, r, k))
    chi2 = [np.zeros(1)]
    for start in range(0, ANGLE_STEPS, chunk_size):
        angle = midpoints[start : start + chunk_size]
        integrand = np.exp(
            (x * y * np.sin(angle) - (x * x + y * y) / 2) / np.cos(angle) ** 2
        )
        deviation = deviation[-1] + np.diff(np.diff(integrand, axis=1), axis=2).cumsum(
            axis=0
        )
        chi2.append((deviation**2 / expected_probs).sum(axis=(1, 2)))
    curve = np.concatenate(chi2)
    return angles, np.sqrt(np.maximum.accumulate(curve) / curve[-1])


def phi_k(n: pd.Series, r: pd.Series, k: pd.Series, chi2: pd.Series) -> pd.Series:
    """Compute phi-k for ``r`` by ``k`` tables of ``n`` observations; NaN if ``r`` or ``k`` is less than 2."""
    min_dim = np.minimum(r, k).astype("int64")
    max_dim = np.maximum(r, k).astype("int64")
    noise_floor = (min_dim - 1.0) * (max_dim - 1.0)
    max_chi2 = n * (min_dim - 1.0)
    edge_cases = [min_dim < 2, chi2 <= noise_floor, chi2 >= max_chi2 * (1 - 1e-9)]
    result = pd.Series(np.select(edge_cases, [np.nan, 0.0, 1.0], np.nan), index=n.index)

    needs_interp = result.isna() & (min_dim >= 2)
    effect_size = np.sqrt(
        ((chi2 - noise_floor) / (max_chi2 - noise_floor))[needs_interp]
    )
    for shape, observed in effect_size.groupby(
        [min_dim[needs_interp], max_dim[needs_interp]]
    ):
        angles, curve = dependence_curve(*shape)
        result.loc[observed.index] = np.sin(np.interp(observed, curve, angles))
    return result
