"""Log-gamma, digamma and trigamma on numpy arrays, for likelihoods evaluated inside tasks.

Each function shifts its argument up by the recurrence (lgamma(x) = lgamma(x + 1) - log x,
and likewise for the derivatives) until it is at least 8, then applies the asymptotic series,
which is accurate to double precision there. Arguments must be positive.
"""

from __future__ import annotations

import numpy as np

from offerwatch.functions import ship_with_tasks

_SHIFT = 8.0

ship_with_tasks(__name__)


def _shifted(x: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    x = np.asarray(x, dtype=float).copy()
    steps = []
    while True:
        low = x < _SHIFT
        if not low.any():
            return x, steps
        steps.append(np.where(low, x, np.nan))
        x = np.where(low, x + 1.0, x)


def lgamma(x: np.ndarray) -> np.ndarray:
    z, steps = _shifted(x)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv * (1 / 12 - inv2 * (1 / 360 - inv2 * (1 / 1260 - inv2 * (1 / 1680 - inv2 / 1188))))
    out = (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + series
    for s in steps:
        out = out - np.where(np.isnan(s), 0.0, np.log(np.where(np.isnan(s), 1.0, s)))
    return out


def digamma(x: np.ndarray) -> np.ndarray:
    z, steps = _shifted(x)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv2 * (1 / 12 - inv2 * (1 / 120 - inv2 * (1 / 252 - inv2 * (1 / 240 - inv2 * (1 / 132 - inv2 * 691 / 32760)))))
    out = np.log(z) - 0.5 * inv - series
    for s in steps:
        out = out - np.where(np.isnan(s), 0.0, 1.0 / np.where(np.isnan(s), 1.0, s))
    return out


def trigamma(x: np.ndarray) -> np.ndarray:
    z, steps = _shifted(x)
    inv = 1.0 / z
    inv2 = inv * inv
    series = inv2 * inv * (1 / 6 - inv2 * (1 / 30 - inv2 * (1 / 42 - inv2 * (1 / 30 - inv2 * (5 / 66 - inv2 * 691 / 2730)))))
    out = inv + 0.5 * inv2 + series
    for s in steps:
        out = out + np.where(np.isnan(s), 0.0, 1.0 / np.where(np.isnan(s), 1.0, s) ** 2)
    return out
