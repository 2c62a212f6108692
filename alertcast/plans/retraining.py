"""Model lifecycle jobs: register a fitted model, tune and refit, and the daily
retrain that chains preparation, drift check, backtests, fit, registration,
reload check, degradation check and version comparison."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertcast.operators import features as fe
from alertcast.operators import linear
from alertcast.operators import scoring
from alertcast.operators import registry as reg
from alertcast.operators.boosting import BoosterParams, depthwise_params, stored_trees
from alertcast.plans import alerts, forecasting, monitoring
from alertcast.functions.metrics import regression_metrics
from alertcast.session import ship_package
from alertcast.workspace import state_dir

VERSION_COLUMNS = ["model_name", "version", "created_at_utc", "metrics", "feature_columns", "metadata"]


def booster_artifact(model_json: str) -> tuple[float, list[float], list[tuple]]:
    """Start value, weights (none) and tree nodes of a fitted booster, as the registry stores them."""
    base, nodes = stored_trees(model_json)
    return base, [], nodes


def _registered_row(registry: reg.ModelRegistry, model_name: str, version: str) -> DataFrame:
    cur = reg.current_versions(registry.promotions(), registry.versions()).select("model_name", "current_version")
    row = registry.versions().where((F.col("model_name") == model_name) & (F.col("version") == version))
    return row.join(cur, "model_name", "left").select(
        *VERSION_COLUMNS, (F.col("current_version") == F.col("version")).alias("is_current")
    )


def register_model_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit the linear forecaster on the global matrix, store its coefficients as the
    artifact, register it under a new UTC version and make it current."""
    registry = monitoring.working_registry(spark, tables_dir)
    matrix = alerts.global_feature_matrix(spark, tables_dir)
    split = fe.chronological_split(matrix, test_size=forecasting.TEST_SIZE)
    model = linear.fit_ols(split.where("is_train"), forecasting.FEATURES, forecasting.TARGET)
    preds = split.where(~F.col("is_train")).select(
        F.col(forecasting.TARGET).alias("actual"), model.predict().alias("prediction")
    )
    m = regression_metrics(preds, []).first()
    coef = {"intercept": model.intercept, **model.coefficients}

    def save(path: str) -> None:
        spark.createDataFrame(list(coef.items()), "term string, weight double").coalesce(1).write.mode(
            "overwrite"
        ).parquet(path)

    out = registry.register(
        "linear_global",
        {"mae": m.mae, "rmse": m.rmse, "mape": m.mape},
        forecasting.FEATURES,
        {"series": "linear_global", "target_column": forecasting.TARGET, "tuned": "false", "coefficients": json.dumps(coef)},
        save_model=save,
        artifact=(model.intercept, [model.coefficients[name] for name in forecasting.FEATURES], []),
    )
    return _registered_row(registry, "linear_global", out["version"])


def tune_and_refit_job(spark: SparkSession, tables_dir: str, n_trials: int = 10, out_dir: str | None = None) -> DataFrame:
    """Tune boosted trees and seasonal ARIMA, refit the best trees on the training
    part, register them with their settings, and return the trial tables' winners."""
    out_dir = out_dir or state_dir(spark, "tuning")
    gbt = forecasting.tune_gbt(spark, tables_dir, n_trials)
    gbt.write.mode("overwrite").parquet(f"{out_dir}/gbt_trials")
    sarima = forecasting.tune_sarima(spark, tables_dir, max(4, n_trials // 2))
    sarima.write.mode("overwrite").parquet(f"{out_dir}/sarima_trials")
    best = spark.read.parquet(f"{out_dir}/gbt_trials").where("is_best").first()
    params = BoosterParams(
        int(best.n_estimators), float(best.learning_rate), int(best.max_depth), None, 1, 1.0, float(best.subsample), 255, forecasting.SEED
    )
    fitted = forecasting.fit_booster_on_train(alerts.global_feature_matrix(spark, tables_dir), params)
    registry = monitoring.working_registry(spark, tables_dir)
    metrics = {
        "best_mae": fitted["mae"],
        "best_rmse": fitted["rmse"],
        "best_mape": fitted["mape"],
        "best_n_estimators": float(best.n_estimators),
        "best_max_depth": float(best.max_depth),
        "best_learning_rate": float(best.learning_rate),
        "best_subsample": float(best.subsample),
    }
    registered = registry.register(
        "gbt_tuned_global",
        metrics,
        forecasting.FEATURES,
        {"series": "gbt_tuned_global", "target_column": forecasting.TARGET, "tuned": "true", "random_seed": str(forecasting.SEED)},
        save_model=lambda path: forecasting.save_text(spark, fitted["model_json"], path),
        artifact=booster_artifact(fitted["model_json"]),
    )
    sarima_best = spark.read.parquet(f"{out_dir}/sarima_trials").where("is_best").select(
        F.lit("sarima").alias("family"),
        "series",
        F.format_string("(%d,%d,%d)(%d,%d,%d,%d)", "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "season").alias("settings"),
        "mae",
        F.lit(None).cast("string").alias("version"),
    )
    gbt_best = spark.createDataFrame(
        [(
            "gbt",
            alerts.GLOBAL_SERIES,
            f"n_estimators={best.n_estimators},max_depth={best.max_depth},learning_rate={best.learning_rate:.6f},subsample={best.subsample:.6f}",
            float(best.mae),
            registered["version"],
        )],
        "family string, series string, settings string, mae double, version string",
    )
    return gbt_best.unionByName(sarima_best)


def reloaded_mae(spark: SparkSession, registry: reg.ModelRegistry, model_name: str, version: str, matrix: DataFrame) -> float:
    """Holdout error of a stored booster as it is read back from the registry."""
    ship_package(spark)
    holdout = fe.chronological_split(matrix).where(~F.col("is_train"))
    trees = forecasting.load_text(spark, registry.model_path(model_name, version))
    scored = holdout.select(F.col(forecasting.TARGET).alias("actual"), scoring.booster_predictions(holdout, trees).alias("prediction"))
    return regression_metrics(scored, []).first().mae


def retrain_job(spark: SparkSession, tables_dir: str, tune: bool = False, out_dir: str | None = None) -> DataFrame:
    """Daily retrain. Returns one row per step with its status and a detail.

    The alert lines are cleaned and counted once; every step reads these counts.

    Drift references and the monitoring history are those of the drift check and of
    the history job, unless ``out_dir`` asks for separate ones.
    """
    drift_dir, history_dir = (f"{out_dir}/{name}" if out_dir else state_dir(spark, name) for name in ("drift", "monitoring"))
    out_dir = out_dir or state_dir(spark, "retrain")
    steps: list[tuple[str, str, str]] = []
    registry = monitoring.working_registry(spark, tables_dir)
    model_name = "gbt_global"
    previous = registry.current(model_name)
    steps.append(("previous_version", "ok", previous or "none"))

    levels = alerts.hourly_counts_by_level(spark, tables_dir)
    matrix = fe.build_features(levels[0])
    matrix.write.mode("overwrite").parquet(f"{out_dir}/feature_matrix")
    matrix = spark.read.parquet(f"{out_dir}/feature_matrix")
    steps.append(("prepare", "ok", f"{matrix.count()} feature rows"))

    status = monitoring.drift_check_job(spark, tables_dir, drift_dir, levels)
    n_alerts = status.agg(F.coalesce(F.sum("n_alerts"), F.lit(0))).first()[0]
    steps.append(("drift_check", "ok", f"{status.count()} series, {n_alerts} alerts"))

    backtests = forecasting.backtest_suite(spark, tables_dir, series=levels[:2])
    backtests.write.mode("overwrite").parquet(f"{out_dir}/backtests")
    n_models = backtests.where("scope = 'global'").count()
    steps.append(("backtest", "ok", f"{n_models} global models, {backtests.count() - n_models} regional results"))

    params = depthwise_params(100, 0.3, 6, 1.0, forecasting.SEED)
    if tune:
        trials = forecasting.tune_gbt(spark, tables_dir)
        b = trials.where("is_best").first()
        params = BoosterParams(int(b.n_estimators), float(b.learning_rate), int(b.max_depth), None, 1, 1.0, float(b.subsample), 255, forecasting.SEED)
        steps.append(("tune", "ok", f"best trial {b.trial} mae {b.mae:.6f}"))
    else:
        steps.append(("tune", "skipped", "tuning off"))

    fitted = forecasting.fit_booster_on_train(matrix, params)
    registered = registry.register(
        model_name,
        {"mae": fitted["mae"], "rmse": fitted["rmse"], "mape": fitted["mape"]},
        forecasting.FEATURES,
        {"series": model_name, "target_column": forecasting.TARGET, "tuned": str(tune).lower(), "random_seed": str(forecasting.SEED)},
        save_model=lambda path: forecasting.save_text(spark, fitted["model_json"], path),
        artifact=booster_artifact(fitted["model_json"]),
    )
    steps.append(("register", "ok", registered["version"]))

    current = registry.current(model_name)
    mae = reloaded_mae(spark, registry, model_name, current, matrix)
    ok = abs(mae - fitted["mae"]) <= 1e-9
    steps.append(("reload_check", "ok" if ok else "failed", f"holdout mae {mae:.6f}"))

    alerts_df = reg.degradation_alerts(registry.versions().where(F.col("model_name") == model_name))
    mine = alerts_df.where(F.col("version") == registered["version"])
    msgs = [r.message for r in mine.orderBy("metric").collect()]
    steps.append(("degradation_check", "alert" if msgs else "ok", "; ".join(msgs) or "no degradation"))

    ab = reg.compare_consecutive_versions(registry.versions().where(F.col("model_name") == model_name)).where(
        F.col("label_b") == F.lit(f"{model_name}@{registered['version']}")
    )
    row = ab.first()
    steps.append(("ab_versions", "ok", f"winner {row.winner}" if row else "no previous version"))
    monitoring.append_history(registry.versions(), history_dir)
    return spark.createDataFrame(
        [(i + 1, s, st, d) for i, (s, st, d) in enumerate(steps)], "step_no int, step string, status string, detail string"
    )
