"""Seasonal autoregression against simulated series, a grid of coefficients, and a plain forecast loop."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertcast.operators import seasonal_ar
from alertcast.plans import alerts, forecasting


def squared_errors(y, a, b, s=24):
    return float(np.sum((y[s + 1:] - a * y[s:-1] - b * y[1:-s] + a * b * y[:-s - 1]) ** 2))


def as_table(spark, named):
    rows = [(name, t, float(v)) for name, y in named.items() for t, v in enumerate(y)]
    return spark.createDataFrame(rows, "series string, bucket int, alert_count double")


def test_recovers_the_coefficients_of_simulated_series(spark):
    rng, true, series = np.random.default_rng(3), {"x": (0.6, 0.3), "y": (-0.4, 0.7), "z": (0.0, 0.0)}, {}
    for name, (a, b) in true.items():
        y = np.zeros(6000)
        for t in range(25, len(y)):
            y[t] = a * y[t - 1] + b * y[t - 24] - a * b * y[t - 25] + rng.normal(0, 2)
        series[name] = y
    for r in seasonal_ar.fit(as_table(spark, series), ["series"]).collect():
        assert (r.ar, r.seasonal_ar) == pytest.approx(true[r.series], abs=0.05)
        assert r.variance == pytest.approx(4, rel=0.1)


def test_no_other_coefficients_fit_better():
    rng = np.random.default_rng(5)
    grid = np.linspace(-2, 2, 81)
    for n in (50, 60, 200):
        for y in (rng.poisson(0.3, n), rng.poisson(5, n), np.arange(n), rng.normal(size=n).cumsum()):
            y = np.asarray(y, float)
            terms = [y[25:], y[24:-1], y[1:-24], y[:-25]]
            a, b, total = seasonal_ar.solve([terms[i] @ terms[j] for i in range(4) for j in range(i, 4)])
            assert total == pytest.approx(squared_errors(y, a, b), rel=1e-6, abs=1e-6 * float(y @ y))
            assert total <= min(squared_errors(y, u, v) for u in grid for v in grid) + 1e-9 * float(y @ y)


def test_series_without_events_and_short_series(spark):
    table = as_table(spark, {"zero": np.zeros(60), "short": np.ones(49), "last": np.eye(1, 60, 59)[0]})
    found = {r.series: r for r in seasonal_ar.fit(table, ["series"]).collect()}
    assert set(found) == {"zero", "last"}
    assert all((r.ar, r.seasonal_ar) == (0, 0) for r in found.values())
    assert seasonal_ar.fit(table.limit(0), ["series"]).count() == 0


def test_forecast_continues_every_series(spark, odd_dir, tmp_path):
    found = {}
    for r in forecasting.sarima_forecast_ahead(spark, odd_dir, str(tmp_path)).withColumn("at", F.unix_micros("bucket")).collect():
        found.setdefault(r.series, {})[r.step] = r
    stored = {r.series: r for r in spark.read.parquet(f"{tmp_path}/models").collect()}
    panel = {}
    for r in alerts.series_panel(spark, odd_dir).select("series", F.unix_micros("bucket").alias("at"), "alert_count").collect():
        panel.setdefault(r.series, []).append((r.at, float(r.alert_count)))
    assert set(found) == {name for name, rows in panel.items() if len(rows) >= 50}
    for name, steps in found.items():
        times, y = map(list, zip(*sorted(panel[name])))
        a, b = stored[name].ar, stored[name].seasonal_ar
        variance = squared_errors(np.array(y), a, b) / (len(y) - 25)
        assert sorted(steps) == list(range(1, 25))
        for step in range(1, 25):
            y.append(a * y[-1] + b * y[-24] - a * b * y[-25])
            margin = 1.96 * math.sqrt(variance * sum(a ** (2 * k) for k in range(step)))
            r = steps[step]
            assert r.at == times[-1] + step * 3_600_000_000
            assert (r.prediction, r.lower, r.upper) == pytest.approx((y[-1], y[-1] - margin, y[-1] + margin), rel=1e-6, abs=1e-9)


def test_backtest_forecasts_the_whole_holdout(spark):
    y = 10 + 5 * np.sin(np.arange(300) * 2 * np.pi / 24)
    found = sorted(seasonal_ar.backtest(as_table(spark, {"wave": y, "short": y[:55]}), ["series"]).collect(), key=lambda r: r.bucket)
    assert [r.bucket for r in found] == list(range(240, 300))
    assert [r.prediction for r in found] == pytest.approx([r.actual for r in found], abs=1e-3)
