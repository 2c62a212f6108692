"""Guards that must fire, and state that must outlive one run."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException

from alertcast.operators import forecast, ratelimit, resample
from alertcast.plans import alerts, monitoring, retraining
from alertcast.tables import read_if_present

START = dt.datetime(2024, 3, 1)


def hours(spark, n):
    rows = [(START + dt.timedelta(hours=k), k) for k in range(n)]
    return spark.createDataFrame(rows, "bucket timestamp, alert_count long")


def test_short_series_fail(spark):
    with pytest.raises(PySparkException, match="24 training rows"):
        forecast.seasonal_naive_backtest(hours(spark, 25)).select("prediction").collect()
    keyed = hours(spark, 10).selectExpr("'a' AS region", "*")
    with pytest.raises(PySparkException, match="24 history rows"):
        forecast.seasonal_naive_forecast(keyed, ["region"]).collect()


def test_matrix_keeps_regions_that_differ_in_case(spark):
    panel = spark.createDataFrame([(START, "Area", 1), (START, "AREA", 2)], "bucket timestamp, region string, alert_count long")
    assert resample.pivot_counts(panel, "region").first().counts == {"Area": 1, "AREA": 2}


def test_only_a_missing_folder_is_empty(spark, tmp_path):
    assert read_if_present(spark, str(tmp_path / "none"), "a int").count() == 0
    (tmp_path / "bad").mkdir()
    (tmp_path / "bad" / "part-0.parquet").write_text("made-up broken file")
    with pytest.raises(Exception, match="not a Parquet file"):
        read_if_present(spark, str(tmp_path / "bad"), "a int").count()


def test_limiter_times_do_not_depend_on_the_session_zone(spark):
    keyed = spark.sql("SELECT 1L AS request_id, timestamp_micros(1729987800000000) AS ts, 'c' AS client_key")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Kyiv")
    try:
        assert ratelimit.rate_limit_decisions(keyed).selectExpr("unix_micros(ts) AS us").first().us == 1729987800000000
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_second_runs_see_the_first(spark, small_dir, tmp_path):
    out = str(tmp_path / "history")
    first = monitoring.monitoring_history_job(spark, small_dir, out).count()
    assert monitoring.monitoring_history_job(spark, small_dir, out).count() == first
    out = str(tmp_path / "drift")
    monitoring.drift_check_job(spark, small_dir, out)
    again = monitoring.drift_check_job(spark, small_dir, out)
    assert {row.status for row in again.select("status").distinct().collect()} == {"checked"}


def test_rollback_is_what_current_versions_report(spark, small_dir, tmp_path):
    spark.conf.set("alertcast.state.dir", str(tmp_path))
    try:
        done = monitoring.rollback_oldest_global(spark, small_dir).first()
        current = monitoring.current(spark, small_dir).where("model_name = 'gbt_global'").first()
        assert current.current_version == done.current_version
    finally:
        spark.conf.unset("alertcast.state.dir")


def test_retrain_keeps_the_whole_backtest_table(spark, small_dir, tmp_path, monkeypatch):
    cleaned, clean = [], alerts.clean_events
    monkeypatch.setattr(alerts, "clean_events", lambda *tables: cleaned.append(tables) or clean(*tables))
    spark.conf.set("alertcast.state.dir", str(tmp_path / "state"))
    try:
        steps = {row.step: row.status for row in retraining.retrain_job(spark, small_dir, out_dir=str(tmp_path / "out")).collect()}
    finally:
        spark.conf.unset("alertcast.state.dir")
    assert steps["backtest"] == "ok"
    assert len(cleaned) == 1, "the alert lines are cleaned once for all steps"
    found = {(row.scope, row.model) for row in spark.read.parquet(str(tmp_path / "out" / "backtests")).collect()}
    world = {"seasonal_naive", "linear", "ar1", "sarima", "gbt", "gbt_min_leaf"}
    assert found == {("global", model) for model in world} | {("region", "seasonal_naive"), ("region", "gbt_min_leaf")}
