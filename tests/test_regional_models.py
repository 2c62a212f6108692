"""Models of all regions: counts, registration by two jobs, serving, rollback, and fits that fail."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from alertcast.operators import boosting, scoring
from alertcast.plans import alerts, forecasting, monitoring, regional_models


@pytest.fixture
def state(spark, tmp_path):
    spark.conf.set("alertcast.state.dir", str(tmp_path / "state"))
    yield tmp_path
    spark.conf.unset("alertcast.state.dir")


def test_two_jobs_register_and_serve_every_region(spark, odd_dir, state):
    first, second = ({r.region: r for r in regional_models.fit_regional_models_job(spark, odd_dir, str(state / name)).collect()} for name in "ab")
    rows = {r.region: r["count"] for r in alerts.regional_feature_matrix(spark, odd_dir).groupBy("region").count().collect()}
    assert set(first) == set(second) == {region for region, n in rows.items() if n >= 5}
    for region, r in second.items():
        assert r.model_name == f"gbt_region_{region}" and r.version > first[region].version
        assert (r.n_train, r.n_holdout) == (math.floor(rows[region] * 0.8), rows[region] - math.floor(rows[region] * 0.8))
        assert r.rmse >= r.mae >= 0

    registry = monitoring.working_registry(spark, odd_dir)
    stored = {(v.model_name, v.version): v for v in registry.versions().where("model_name LIKE 'gbt_region_%'").collect()}
    for r in [*first.values(), *second.values()]:
        assert stored[r.model_name, r.version].metrics["mae"] == r.mae
        assert stored[r.model_name, r.version].feature_columns == forecasting.FEATURES
    promotions = registry.promotions().collect()
    assert len({p.promotion_id for p in promotions}) == len(promotions)
    assert {r.current_version for r in monitoring.current(spark, odd_dir).where("model_name LIKE 'gbt_region_%'").collect()} == {r.version for r in second.values()}

    region = min(second)
    inputs = dict(zip(forecasting.FEATURES, [3.0, 2.0, 0.0, 4.0, 1.0], strict=True))
    request = spark.createDataFrame(
        [(1, 1, second[region].model_name, inputs, region)],
        "score_id long, batch_id long, model_name string, features map<string, double>, region string",
    ).withColumn("submitted_at", F.current_timestamp())

    def served():
        checked = scoring.check_rows(request, registry.promotions(), registry.versions())
        return scoring.predict_rows(checked, scoring.scoring_models(registry.artifacts())).first()

    text = spark.read.parquet(str(state / "b" / "fits")).where(F.col("region") == region).first().model_json
    booster, _ = boosting.booster_from_json(text)
    expected = booster.predict(np.array([list(inputs.values())]))[0]
    assert (served().version, served().prediction) == (second[region].version, pytest.approx(expected))
    registry.rollback(second[region].model_name, first[region].version)
    assert served().version == first[region].version


def test_failing_fits_are_reported(spark):
    """Made-up hours of two regions."""
    hours = spark.range(40).select(
        F.explode(F.array(F.lit("good"), F.lit("bad"))).alias("region"), F.timestamp_seconds(F.col("id") * 3600).alias("bucket"),
        F.col("id").cast("double").alias(forecasting.TARGET), *[(F.col("id") % 7).cast("double").alias(name) for name in forecasting.FEATURES],
    )
    # No tree can be grown with a negative number of bins, so every fit fails.
    broken = boosting.BoosterParams(5, 0.1, 2, None, 1, 1.0, 1.0, -5, 42)
    found = forecasting.fit_boosters(hours, ["region"], broken, strict=False).collect()
    assert {r.region for r in found} == {"good", "bad"}
    assert all(r.failure and r.model_json is None and (r.n_train, r.n_holdout) == (32, 8) for r in found)
