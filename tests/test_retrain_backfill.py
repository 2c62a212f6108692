"""Missed monthly retrains: what each run sees, and going on after a stop."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from alertcast.operators import registry as reg
from alertcast.plans import alerts, backfill, forecasting, monitoring

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def four_months(spark, small_dir, tmp_path_factory):
    """Lines loaded in the first three months and a part of the fourth, every tenth of them twice."""
    folder = tmp_path_factory.mktemp("tables")
    lines = alerts.alert_rows(spark, small_dir).where(F.col("loaded_at") < F.lit(dt.datetime(2024, 4, 10, tzinfo=UTC)))
    lines.unionByName(lines.where("row_id % 10 = 0")).write.parquet(str(folder / "alert_rows.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def whole(spark, four_months, tmp_path_factory):
    """The runs of a backfill that was not stopped."""
    return backfill.retrain_backfill_job(spark, four_months, str(tmp_path_factory.mktemp("whole"))).orderBy("run_at").collect()


def test_a_stopped_backfill_goes_on(spark, four_months, whole, tmp_path):
    assert len(whole) == 4

    state = str(tmp_path / "stopped")
    first = backfill.retrain_backfill_job(spark, four_months, state, max_runs=2).collect()
    assert len(first) == 2
    assert backfill.retrain_backfill_job(spark, four_months, state).orderBy("run_at").collect() == whole
    assert backfill.retrain_backfill_job(spark, four_months, state).orderBy("run_at").collect() == whole

    registry = reg.ModelRegistry(spark, f"{state}/registry")
    assert sorted(r.version for r in registry.versions().collect()) == [r.version for r in whole]
    assert registry.current(backfill.MODEL) == whole[-1].version
    assert spark.read.parquet(f"{state}/monitoring/history").count() == 4
    assert [r.previous_version for r in whole] == [None, *(r.version for r in whole[:-1])]


def test_each_run_sees_what_was_loaded_by_then(spark, four_months, whole, tmp_path):
    first_means, before = None, None
    for number, run in enumerate(whole):
        run_at = dt.datetime(2024, 2 + number, 1, tzinfo=UTC)
        assert run.run_at.timestamp() == run_at.timestamp()
        folder = str(tmp_path / f"run-{number}")
        alerts.alert_rows(spark, four_months).where(F.col("loaded_at") < F.lit(run_at)).write.parquet(f"{folder}/alert_rows.parquet")
        fitted = forecasting.fit_forecaster(spark, folder).first()
        means = {r.feature: r["mean"] for r in monitoring.global_feature_means(spark, folder).collect()}
        first_means = first_means or means
        assert run.n_events == alerts.clean_events(spark, folder).count()
        assert run.n_rows == fitted.n_train + fitted.n_holdout
        assert (run.mae, run.rmse, run.mape) == pytest.approx((fitted.mae, fitted.rmse, fitted.mape))
        assert run.n_drift_alerts == sum(means[k] > 1.25 * first_means[k] for k in means)
        assert run.drift_status == ("checked" if number else "reference_stored")
        assert run.degraded == [m for m in ("mae", "rmse", "mape") if before and run[m] > 1.15 * before[m]]
        before = run


def test_nothing_loaded_gives_no_runs(spark, small_dir, tmp_path):
    alerts.alert_rows(spark, small_dir).where("false").write.parquet(str(tmp_path / "alert_rows.parquet"))
    assert backfill.retrain_backfill_job(spark, str(tmp_path), str(tmp_path / "state")).count() == 0
