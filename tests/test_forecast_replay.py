"""Replayed forecasts against a plain loop, and registered models that serve until they are rolled back."""

import datetime as dt
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from alertcast.operators import replay
from alertcast.operators.registry import ModelRegistry
from alertcast.plans import alerts, retraining, serving
from alertcast.tables import read_table
from tests.test_serving import _output

UTC = dt.timezone.utc


def utc_rows(df):
    """Rows with their times as microseconds, whatever the Python zone."""
    return df.withColumns({c: F.unix_micros(c) for c, kind in df.dtypes if kind == "timestamp"}).collect()


def test_replay_equals_a_plain_loop(spark, odd_dir, tmp_path):
    series = {r.bucket: r.alert_count for r in utc_rows(alerts.global_hourly_counts(spark, odd_dir))}
    stored = {r.version: r.feature_columns for r in read_table(spark, odd_dir, "model_versions").where("model_name = 'gbt_global'").collect()}
    artifacts = {r.version: r for r in read_table(spark, odd_dir, "model_artifacts").where("model_name = 'gbt_global'").collect()}
    moves = sorted((r.promoted_at, r.promotion_id, r.version) for r in utc_rows(read_table(spark, odd_dir, "model_promotions").where("model_name = 'gbt_global'")))
    hour, expected = 3_600_000_000, {}
    for origin in (t for t in series if t % (24 * hour) == 0 and t - 24 * hour in series):
        version = next((v for at, _, v in reversed(moves) if at <= origin), None)
        if version not in artifacts or not set(stored.get(version, ["?"])) <= set(replay.INPUTS):
            continue
        previous = float(series[origin - hour])
        for at in range(origin, origin + 24 * hour, hour):
            if at in series:
                local = dt.datetime.fromtimestamp(at / 1e6, ZoneInfo("Europe/Kyiv"))
                features = {"hour": local.hour, "day_of_week": local.weekday(), "is_weekend": int(local.weekday() > 4),
                            "alert_count_lag_1": previous, "alert_count_lag_24": series[at - 24 * hour]}
                previous = _output(artifacts[version], stored[version], features)
                expected[at] = (origin, version, series[at], previous)
    found = {r.bucket: (r.origin, r.version, r.actual, r.prediction) for r in utc_rows(serving.forecast_replay_job(spark, odd_dir, str(tmp_path)))}
    assert found == expected and found
    assert spark.read.parquet(f"{tmp_path}/version_metrics").count() == len({v for _, v, *_ in expected.values()})


def test_registered_models_serve_until_rolled_back(spark, small_dir, tmp_path):
    """A made-up request is served by the newest model, and by the older one after a rollback."""
    registry = ModelRegistry(spark, str(tmp_path / "registry"))
    tree = '{"features": ["x"], "base": 1.0, "trees": [{"feature": [0, -1, -1], "threshold": [2.0, 0, 0], "left": [1, 0, 0], "right": [2, 0, 0], "value": [0, 10.0, 20.0]}]}'
    old = registry.register("m", {"mae": 1.0}, ["x"], artifact=retraining.booster_artifact(tree))
    new = registry.register("m", {"mae": 1.0}, ["x"], artifact=(0.5, [2.0], []))

    def served(x):
        rows = spark.createDataFrame([(1, 1, "m", {"x": x}, None)], "score_id long, batch_id long, model_name string, features map<string, double>, region string")
        from alertcast.operators import scoring

        rows = rows.withColumn("submitted_at", F.current_timestamp())
        checked = scoring.check_rows(rows, registry.promotions(), registry.versions())
        row = scoring.predict_rows(checked, scoring.scoring_models(registry.artifacts())).first()
        return row.version, row.prediction

    assert served(2.0) == (new["version"], 4.5)
    registry.rollback("m", old["version"])
    assert served(2.0) == (old["version"], 11.0)
    assert served(2.5) == (old["version"], 21.0)


def test_two_writers_at_once(spark, tmp_path):
    """Both register at the same made-up instant: two versions, two promotion ids, the larger one current."""
    now = dt.datetime(2024, 5, 1, tzinfo=UTC)
    writers = [ModelRegistry(spark, str(tmp_path)) for _ in range(2)]
    empty = writers[0].promotions()
    for writer in writers:
        writer.promotions = lambda: empty
    made = [writer.register("m", {"mae": 1.0}, ["x"], now=now)["version"] for writer in writers]
    after = ModelRegistry(spark, str(tmp_path))
    assert len(set(made)) == 2 and {r.version for r in after.versions().collect()} == set(made)
    assert sorted(r.promotion_id for r in after.promotions().collect()) == [1, 2]
    assert after.current("m") == made[1]
