import pytest
from pyspark.sql import functions as F

from alertcast.operators import monitoring as mon
from alertcast.operators import registry as reg
from alertcast.plans import alerts_sql as AS
from alertcast.plans import monitoring as M
from alertcast.plans import monitoring_sql as S
from alertcast.workspace import checkpoint_root
from tests.oracle import assert_matches_sql

CASES = [
    (M.normalized_metrics, S.NORMALIZE_VERSION_METRICS),
    (M.history, S.VERSION_HISTORY),
    (M.current, S.CURRENT_MODEL_VERSIONS),
    (M.snapshot, S.MODEL_REGISTRY_SNAPSHOT),
    (M.consecutive_ab, S.COMPARE_CONSECUTIVE_VERSIONS),
    (M.degradation, S.METRIC_DEGRADATION_ALERTS),
    (M.global_feature_means, AS.FEATURE_MEANS_GLOBAL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), sql, odd_dir)


def test_history_job_matches_sql(spark, odd_dir, tmp_path):
    out = M.monitoring_history_job(spark, odd_dir, str(tmp_path / "mon"))
    assert_matches_sql(out, S.MONITORING_HISTORY, odd_dir)


def test_degradation_fires_once_on_mae(spark):
    rows = [
        ("m", "20240101T000000.000000Z", {"mae": 0.10, "rmse": 0.12, "mape": 1.0}),
        ("m", "20240102T000000.000000Z", {"mae": 0.20, "rmse": 0.12, "mape": 1.0}),
    ]
    df = spark.createDataFrame(rows, "model_name string, version string, metrics map<string,double>")
    df = df.withColumn("created_at_utc", F.current_timestamp())
    got = reg.degradation_alerts(df).collect()
    assert [(r.metric, r.message) for r in got] == [("mae", "MAE degraded: 0.1000 -> 0.2000 (+100.0%)")]


def test_drift_is_one_sided_and_strict(spark):
    cur = spark.createDataFrame(
        [("s", "a", 0.1), ("s", "b", 1.25), ("s", "c", 0.3)], "series string, feature string, mean double"
    )
    base = spark.createDataFrame(
        [("s", "a", 1.0), ("s", "b", 1.0), ("s", "c", 0.0)], "series string, feature string, mean double"
    ).withColumn("stored_at", F.current_timestamp())
    got = mon.drift_alerts(cur, base, 0.25).collect()
    assert [(r.feature, r.message) for r in got] == [("c", "Drift on c: 0.0000 -> 0.3000 (+30.0%)")]


def test_drift_check_seeds_new_series_only(spark):
    cur = spark.createDataFrame(
        [("old", "x", 5.0), ("new", "x", 2.0)], "series string, feature string, mean double"
    )
    base = spark.createDataFrame([("old", "x", 1.0)], "series string, feature string, mean double").withColumn(
        "stored_at", F.current_timestamp()
    )
    status, alerts, seeds = mon.drift_check(cur, base)
    assert {(r.series, r.status, r.n_alerts) for r in status.collect()} == {("old", "checked", 1), ("new", "reference_stored", 0)}
    assert [r.series for r in seeds.collect()] == ["new"]


def test_rollback_appends_and_unknown_version_fails(spark, small_dir, tmp_path):
    registry = reg.ModelRegistry(spark, str(tmp_path / "reg"), M.versions(spark, small_dir), M.promotions(spark, small_dir))
    oldest = registry.versions().where("model_name = 'gbt_global'").agg(F.min("version")).first()[0]
    with pytest.raises(ValueError):
        registry.rollback("gbt_global", "19990101T000000.000000Z")
    out = registry.rollback("gbt_global", oldest)
    assert out["current_version"] == oldest
    assert registry.current("gbt_global") == oldest


def test_drift_check_computes_the_means_once(spark, small_dir, tmp_path, monkeypatch):
    computed = spark.sparkContext.accumulator(0)

    def counted(mean):
        computed.add(1)
        return mean

    rows = [(f"series {k}", "alert_count", float(k)) for k in range(50)]
    means = spark.createDataFrame(rows, "series string, feature string, mean double")
    checkpoint_root(spark)
    means = means.checkpoint().withColumn("mean", F.udf(counted, "double")("mean"))
    monkeypatch.setattr(M, "current_feature_means", lambda *_: means)
    assert M.drift_check_job(spark, small_dir, str(tmp_path)).count() == 50
    assert computed.value == 50
