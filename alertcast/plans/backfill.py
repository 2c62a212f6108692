"""Monthly retrains that were missed, made up in order.

Each run sees the alert lines that were loaded before it. The lines are cleaned and
counted once, per hour and first run that sees them; the series of all runs are sums
of these counts. Fits and backtests of all runs then go side by side, and what
depends on order, registering and comparing, follows run by run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertcast.functions.metrics import regression_metrics, relative_change
from alertcast.functions.time import utc_wall
from alertcast.operators import events as ev
from alertcast.operators import features as fe
from alertcast.operators import forecast as fc
from alertcast.operators import linear, seasonal_ar
from alertcast.operators import monitoring as mon
from alertcast.operators import registry as reg
from alertcast.operators import resample as rs
from alertcast.operators.boosting import depthwise_params
from alertcast.plans import alerts, forecasting, monitoring, retraining
from alertcast.tables import read_if_present
from alertcast.workspace import fresh_dir, state_dir

MODEL = "gbt_global"
MIN_ROWS = 3
TARGET, FEATURES = forecasting.TARGET, forecasting.FEATURES
RUNS = (
    "run_at timestamp, n_events long, n_rows long, drift_status string, n_drift_alerts long, version string, "
    "previous_version string, mae double, rmse double, mape double, degraded array<string>"
)


def run_number(instant: Column) -> Column:
    """Months since year 0 at the first of the month that follows an instant, in UTC."""
    wall = utc_wall(instant)
    return (F.year(wall) * 12 + F.month(wall)).cast("int")


def run_time(run: int) -> dt.datetime:
    return dt.datetime(run // 12, run % 12 + 1, 1, tzinfo=dt.timezone.utc)


def counts_by_first_run(lines: DataFrame) -> DataFrame:
    """Hourly counts of clean events, apart for the first run that sees them."""
    first_seen = lines.groupBy("row_id").agg(
        F.min("loaded_at").alias("loaded_at"), *[F.any_value(name).alias(name) for name in ("timestamp", "region")]
    )
    usable = ev.annotate_alert_rows(first_seen).where("reject_reason IS NULL")
    return rs.bucket_counts(usable.withColumn("first_run", run_number(F.col("loaded_at"))), ["first_run"])


def _linear_predictions(split: DataFrame) -> DataFrame:
    """Each run's holdout under the linear model of its training part."""
    fitted = linear.fit_ols_by_key(split.where("is_train"), "run", FEATURES, TARGET)
    weights = split.sparkSession.createDataFrame(
        [(run, model.intercept, [model.coefficients[name] for name in FEATURES]) for run, model in fitted.items()],
        "run int, intercept double, weights array<double>",
    )
    prediction = sum((F.col("weights")[i] * F.col(name) for i, name in enumerate(FEATURES)), F.col("intercept"))
    holdout = split.where("NOT is_train").join(F.broadcast(weights), "run")
    return holdout.select("run", F.col(TARGET).alias("actual"), prediction.alias("prediction"))


def backtests(series: DataFrame, matrix: DataFrame, fits: DataFrame) -> DataFrame:
    """run, model, n, mae, rmse, mape of every global forecaster in every run.

    Forecasters that need a longer series than a run has are left out of that run.
    """
    test_size = forecasting.TEST_SIZE
    predicted = {
        "seasonal_naive": fc.seasonal_naive_backtest(series, ["run"], test_size=test_size, short="skip"),
        "ar1": fc.ar1_backtest(series, ["run"], test_size=test_size),
        "sarima": seasonal_ar.backtest(series, ["run"], TARGET, test_size),
        "linear": _linear_predictions(fe.chronological_split(matrix, ["run"], test_size=test_size)),
        "gbt_min_leaf": forecasting.gbt_min_leaf_predictions(matrix, ["run"]),
    }
    table = fits.select("run", F.lit("gbt").alias("model"), F.col("n_holdout").alias("n"), "mae", "rmse", "mape")
    for name, rows in predicted.items():
        scored = regression_metrics(rows.select("run", "actual", "prediction", F.lit(name).alias("model")), ["run", "model"])
        table = table.unionByName(scored.select(*table.columns))
    return table


def _drift_counts(means: DataFrame, reference: DataFrame) -> DataFrame:
    """run, n_drift_alerts: features whose mean rose over the reference by more than the drift threshold."""
    rose = relative_change(F.col("reference_mean"), F.col("mean")) > monitoring.DRIFT_THRESHOLD
    return means.join(F.broadcast(reference), "feature").groupBy("run").agg(F.count_if(rose).alias("n_drift_alerts"))


def _with_degraded(fits: DataFrame, finished: DataFrame) -> DataFrame:
    """Add the errors that rose over the preceding run's by more than the degradation threshold."""
    errors = fits.select("run", *reg.METRICS, F.lit(True).alias("due")).unionByName(
        finished.select(F.lit(0).alias("run"), *reg.METRICS, F.lit(False).alias("due"))
    )
    by_run = Window.orderBy("run")
    rose = [
        F.when(relative_change(F.lag(name).over(by_run), F.col(name)) > monitoring.DEGRADATION_THRESHOLD, F.lit(name))
        for name in reg.METRICS
    ]
    return errors.withColumn("degraded", F.array_compact(F.array(*rose))).where("due").drop("due")


def _registered(spark: SparkSession, registry: reg.ModelRegistry, run: int, fits: DataFrame, errors: dict[str, float]) -> str:
    """Store the run's model and make it current, unless a stopped attempt has done so."""
    stamp = run_time(run).isoformat()
    stored = registry.versions().where(F.col("metadata")["run_at"] == stamp).agg(F.max("version")).first()[0]
    if stored and registry.current(MODEL) == stored:
        return stored
    trees = fits.where(F.col("run") == run).first().model_json
    metadata = {"series": MODEL, "target_column": TARGET, "tuned": "false", "random_seed": str(forecasting.SEED), "run_at": stamp}
    return registry.register(
        MODEL, errors, FEATURES, metadata, now=run_time(run),
        save_model=lambda path: forecasting.save_text(spark, trees, path), artifact=retraining.booster_artifact(trees),
    )["version"]


def retrain_backfill_job(spark: SparkSession, tables_dir: str, state: str | None = None, max_runs: int | None = None) -> DataFrame:
    """One row per run, at 00:00 UTC on the first of each month after lines were loaded.

    A run needs three feature rows; earlier ones are skipped. ``state`` keeps finished
    runs, so a stopped job goes on with the first unfinished run, and ``max_runs`` ends
    it after so many. The folder is laid out like ``alertcast.state.dir``: registry,
    drift and monitoring. Versions carry the time of their run.
    """
    state = state or state_dir(spark, "backfill")
    lines = alerts.alert_rows(spark, tables_dir).select("row_id", "timestamp", "region", "loaded_at")
    finished = read_if_present(spark, f"{state}/runs", RUNS)
    first, last = lines.agg(F.min(run_number(F.col("loaded_at"))), F.max(run_number(F.col("loaded_at")))).first()
    # The run that follows a finished one is the first to see lines loaded at its very time.
    first = finished.agg(F.max(run_number(F.col("run_at")))).first()[0] or first
    if last is None or first > last:
        return finished

    work = fresh_dir(spark, "backfill-work")

    def kept(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    counts = kept(counts_by_first_run(lines), "counts")
    seen_by = F.explode(F.sequence(F.greatest("first_run", F.lit(first)), F.lit(last))).alias("run")
    seen = counts.select(seen_by, "bucket", TARGET).groupBy("run", "bucket").agg(F.sum(TARGET).alias(TARGET))
    series = kept(rs.densify_hourly(seen, ["run"], spine="own"), "series")
    matrix = fe.build_features(series, keys=["run"])
    long_enough = matrix.groupBy("run").agg(F.count("*").alias("n_rows")).where(F.col("n_rows") >= MIN_ROWS)
    if max_runs is not None:
        long_enough = long_enough.orderBy("run").limit(max_runs)
    sizes = kept(long_enough, "sizes")
    matrix = kept(matrix.join(F.broadcast(sizes.select("run")), "run", "left_semi"), "matrix")
    series = series.join(F.broadcast(sizes.select("run")), "run", "left_semi")
    fits = kept(forecasting.fit_boosters(matrix, ["run"], depthwise_params(100, 0.3, 6, 1.0, forecasting.SEED)), "fits")
    report = backtests(series, matrix, fits).select(F.expr("make_date(run div 12, run % 12 + 1, 1)").alias("run_date"), "*")
    report.drop("run").coalesce(1).write.json(f"{state}/reports/{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%fZ}")

    means = kept(mon.feature_means(matrix, list(mon.DRIFT_FEATURES), ["run"]), "means")
    baselines = f"{state}/drift/feature_baselines"
    stored = read_if_present(spark, baselines, "series string, feature string, mean double, stored_at timestamp")
    if stored.isEmpty():
        first_means = means.join(F.broadcast(sizes.agg(F.min("run").alias("run"))), "run")
        first_means.select(
            F.lit(alerts.GLOBAL_SERIES).alias("series"), "feature", "mean", F.lit(dt.datetime.now(dt.timezone.utc)).alias("stored_at")
        ).coalesce(1).write.mode("append").parquet(baselines)
        stored = spark.read.parquet(baselines)
    latest = finished.orderBy(F.desc("run_at")).limit(1)
    due = (
        _with_degraded(fits, latest).join(sizes, "run").join(_drift_counts(means, mon.latest_references(stored)), "run")
        .join(series.groupBy("run").agg(F.sum(TARGET).alias("n_events")), "run").orderBy("run").collect()
    )

    registry = reg.ModelRegistry(spark, f"{state}/registry")
    before = latest.first()
    previous = before.version if before else None
    for row in due:
        errors = {name: row[name] for name in reg.METRICS}
        version = _registered(spark, registry, row.run, fits, errors)
        again = retraining.reloaded_mae(spark, registry, MODEL, version, matrix.where(F.col("run") == row.run))
        if abs(again - row.mae) > 1e-9:
            raise RuntimeError(f"{MODEL} {version} has a holdout error of {again} after reloading, not {row.mae}")
        status = "checked" if previous else "reference_stored"
        done = (run_time(row.run), row.n_events, row.n_rows, status, row.n_drift_alerts, version, previous, *errors.values(), row.degraded)
        spark.createDataFrame([done], RUNS).coalesce(1).write.mode("append").parquet(f"{state}/runs")
        previous = version
    monitoring.append_history(registry.versions(), f"{state}/monitoring")
    return read_if_present(spark, f"{state}/runs", RUNS)
