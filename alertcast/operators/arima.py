"""Seasonal ARIMA fitted per series inside a task, by two-stage regression.

Orders ``(p, d, q)(P, D, Q, s)`` without intercept. The series is differenced,
a long autoregression estimates the innovations, and one least-squares
regression on the lagged values and lagged innovations (Hannan-Rissanen)
gives the AR and MA coefficients over the multiplicative lag set, the
seasonal products being fitted as free coefficients. Pure AR orders reduce
to conditional least squares exactly. Forecasts run recursively from the
end of training with future innovations set to zero, then are integrated.
"""

from __future__ import annotations

import numpy as np


def _lag_set(k: int, K: int, s: int) -> list[int]:
    lags = set(range(1, k + 1)) | {j * s for j in range(1, K + 1)}
    lags |= {i + j * s for i in range(1, k + 1) for j in range(1, K + 1)}
    return sorted(lags)


def _difference(y: np.ndarray, d: int, D: int, s: int) -> np.ndarray:
    w = y.astype(float)
    for _ in range(D):
        w = w[s:] - w[:-s]
    for _ in range(d):
        w = w[1:] - w[:-1]
    return w


def min_train_rows(order, seasonal_order) -> int:
    p, d, q = order
    P, D, Q, s = seasonal_order
    s = s or 0
    return max(p + d + q, s, 3) + D * s + d + max(max(_lag_set(p, P, s) or [0]), max(_lag_set(q, Q, s) or [0]))


def fit_forecast(y_train: np.ndarray, horizon: int, order=(1, 0, 0), seasonal_order=(0, 0, 0, 0)) -> np.ndarray:
    """Forecast ``horizon`` steps after ``y_train``; raises ``ValueError`` when too short."""
    p, d, q = order
    P, D, Q, s = seasonal_order
    if not s:
        P = D = Q = 0
    y = np.asarray(y_train, dtype=float)
    if len(y) < min_train_rows(order, (P, D, Q, s)):
        raise ValueError("series too short for this order")
    w = _difference(y, d, D, s)
    ar = _lag_set(p, P, s)
    ma = _lag_set(q, Q, s)
    n = len(w)
    e = np.zeros(n)
    if ma:
        m = min(max(max(ma) + max(ar or [0]), 20), n // 2)
        if m < 1 or n - m <= m:
            raise ValueError("series too short for the innovation estimate")
        Z = np.column_stack([w[m - k : n - k] for k in range(1, m + 1)])
        coef, *_ = np.linalg.lstsq(Z, w[m:], rcond=None)
        e[m:] = w[m:] - Z @ coef
    start = max([0] + ar + ma) + (max(ma) if ma else 0)
    if n - start < len(ar) + len(ma) + 1:
        raise ValueError("series too short for this order")
    cols = [w[start - k : n - k] for k in ar] + [e[start - k : n - k] for k in ma]
    phi = np.zeros(0)
    theta = np.zeros(0)
    if cols:
        Z = np.column_stack(cols)
        beta, *_ = np.linalg.lstsq(Z, w[start:], rcond=None)
        phi, theta = beta[: len(ar)], beta[len(ar) :]
        e[start:] = w[start:] - Z @ beta
    # Recursive forecast of the differenced series.
    wf = np.concatenate([w, np.zeros(horizon)])
    ef = np.concatenate([e, np.zeros(horizon)])
    for t in range(n, n + horizon):
        wf[t] = sum(c * wf[t - k] for c, k in zip(phi, ar)) + sum(c * ef[t - k] for c, k in zip(theta, ma))
    fc = wf[n:]
    # Integrate: undo the regular then the seasonal differences.
    levels = [y]
    for _ in range(D):
        levels.append(levels[-1][s:] - levels[-1][:-s])
    seasonal_base = levels[-1]
    out = fc
    for k in range(d, 0, -1):
        base = seasonal_base
        for _ in range(k - 1):
            base = base[1:] - base[:-1]
        out = base[-1] + np.cumsum(out)
    for k in range(D, 0, -1):
        base = levels[k - 1]
        ext = np.concatenate([base, np.zeros(horizon)])
        for i in range(horizon):
            ext[len(base) + i] = ext[len(base) + i - s] + out[i]
        out = ext[len(base) :]
    if not np.all(np.isfinite(out)):
        raise ValueError("forecast is not finite")
    return out
