"""The 55-event sample (five regions over three June days, Kyiv wall clock) and the
error figures published for it."""

import pytest
from pyspark.sql import functions as F

from alertcast.functions.metrics import regression_metrics
from alertcast.operators import events as ev
from alertcast.operators import features as fe
from alertcast.operators import forecast as fc
from alertcast.operators import monitoring as mon
from alertcast.operators import resample as rs
from alertcast.operators.boosting import leafwise_params
from alertcast.operators.models import booster_backtest
from alertcast.plans.forecasting import FEATURES, linear_predictions

# Local hours of each region's events on 2024-06-01, 06-02 and 06-03.
SAMPLE = {
    "Kyiv": ([6, 6, 8, 10, 13, 16, 19, 22], [6, 10, 13, 16, 19, 22], [7, 11, 14, 17, 20]),
    "Kharkiv": ([7, 11, 17], [5, 11, 17], [6, 12, 18]),
    "Lviv": ([8, 12, 18], [7, 12, 18], [8, 13, 19]),
    "Odesa": ([9, 14, 20], [8, 14, 20], [9, 15, 21]),
    "Dnipro": ([9, 15, 21], [9, 15, 21], [10, 16, 22]),
}


@pytest.fixture(scope="module")
def events(spark):
    rows, rid = [], 0
    for region, days in SAMPLE.items():
        for day, hours in zip((1, 2, 3), days):
            seen = {}
            for h in hours:
                minute = 10 + 20 * seen.get(h, 0)
                seen[h] = seen.get(h, 0) + 1
                rid += 1
                rows.append((rid, f"2024-06-0{day} {h:02d}:{minute:02d}:00", region, None, "air_raid"))
    raw = spark.createDataFrame(rows, "row_id long, timestamp string, region string, location string, alert_type string")
    return ev.clean_alert_events(raw).persist()


@pytest.fixture(scope="module")
def series(events):
    return rs.dense_hourly_counts(events).persist()


@pytest.fixture(scope="module")
def matrix(series):
    return fe.build_features(series).persist()


def test_counts_buckets_and_feature_rows(events, series, matrix):
    assert events.count() == 55
    assert events.select("region").distinct().count() == 5
    assert series.count() == 65
    assert series.agg(F.sum("alert_count")).first()[0] == 55
    assert matrix.count() == 41
    split = fe.chronological_split(matrix).groupBy("is_train").count().collect()
    assert {r.is_train: r["count"] for r in split} == {True: 32, False: 9}


def test_feature_means(matrix):
    got = {r.feature: r.mean for r in mon.feature_means(matrix, mon.DRIFT_FEATURES).collect()}
    assert got == pytest.approx({"alert_count": 34 / 41, "hour": 514 / 41, "day_of_week": 108 / 41, "is_weekend": 18 / 41})


def test_seasonal_naive_is_exact(series):
    m = regression_metrics(fc.seasonal_naive_backtest(series), []).first()
    assert (m.n, m.mae, m.rmse, m.mape) == (13, 0.0, 0.0, 0.0)


def test_ar1_coefficient_and_error(series):
    preds = fc.ar1_backtest(series)
    assert preds.first().phi == pytest.approx(42 / 47)
    m = regression_metrics(preds, []).first()
    assert (m.mae, m.rmse, m.mape) == pytest.approx((0.503575, 0.543786, 50.357468), abs=1e-6)


def test_linear_regression_error(matrix):
    m = regression_metrics(linear_predictions(matrix), []).first()
    assert m.n == 9
    assert (m.mae, m.rmse, m.mape) == pytest.approx((0.054243, 0.056998, 5.424267), abs=1e-6)


def test_min_leaf_trees_predict_the_training_mean(matrix):
    preds = booster_backtest(matrix, [], FEATURES, "alert_count", leafwise_params())
    m = regression_metrics(preds, []).first()
    assert (m.mae, m.rmse, m.mape) == pytest.approx((0.21875, 0.21875, 21.875), abs=1e-6)


def test_per_region_errors(events):
    panel = rs.dense_hourly_counts(events, ["region"])
    naive = {r.region: (r.mae, r.rmse) for r in regression_metrics(fc.seasonal_naive_backtest(panel, ["region"]), ["region"]).collect()}
    want_naive = {
        "Dnipro": (0.384615, 0.620174), "Kharkiv": (0.307692, 0.554700), "Kyiv": (0.692308, 0.832050),
        "Lviv": (0.307692, 0.554700), "Odesa": (0.307692, 0.554700),
    }
    for k, v in want_naive.items():
        assert naive[k] == pytest.approx(v, abs=1e-6)
    mat = fe.build_features(panel, keys=["region"])
    trees = booster_backtest(mat, ["region"], FEATURES, "alert_count", leafwise_params(), min_rows=5)
    got = {r.region: (r.mae, r.rmse) for r in regression_metrics(trees, ["region"]).collect()}
    want = {
        "Dnipro": (0.291667, 0.426956), "Kharkiv": (0.208333, 0.314576), "Kyiv": (0.416667, 0.478714),
        "Lviv": (0.232639, 0.317495), "Odesa": (0.291667, 0.426956),
    }
    for k, v in want.items():
        assert got[k] == pytest.approx(v, abs=1e-6)
