"""Learned and iterative forecasters: linear, boosted trees, (S)ARIMA, per-region
models, the full backtest suite, the production fit and the tuning searches."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertcast.functions.metrics import regression_metrics
from alertcast.operators import features as fe
from alertcast.operators import linear, models, seasonal_ar
from alertcast.operators import resample as rs
from alertcast.operators.boosting import depthwise_params, leafwise_params
from alertcast.operators import arima as arima_fit
from alertcast.operators.search import Settings, best_trial, search
from alertcast.plans import alerts
from alertcast.workspace import fresh_dir

TARGET = "alert_count"
FEATURES = fe.feature_columns(TARGET)
TEST_SIZE = 0.2
SEED = 42


def _metrics(preds: DataFrame, model: str, keys=()) -> DataFrame:
    return regression_metrics(preds.withColumn("model", F.lit(model)), [*keys, "model"])


# Global feature-matrix models ------------------------------------------------------


def linear_predictions(matrix: DataFrame) -> DataFrame:
    """Holdout predictions of OLS fitted on the first 80% of the global matrix."""
    split = fe.chronological_split(matrix, test_size=TEST_SIZE)
    model = linear.fit_ols(split.where("is_train"), FEATURES, TARGET)
    return split.where(~F.col("is_train")).select("bucket", F.col(TARGET).alias("actual"), model.predict().alias("prediction"))


def linear_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(linear_predictions(alerts.global_feature_matrix(spark, tables_dir)), "linear")


def gbt_predictions(matrix: DataFrame, keys=()) -> DataFrame:
    return models.booster_backtest(matrix, keys, FEATURES, TARGET, depthwise_params(100, 0.3, 6, 1.0, SEED), TEST_SIZE)


def gbt_min_leaf_predictions(matrix: DataFrame, keys=(), min_rows: int = 2) -> DataFrame:
    return models.booster_backtest(
        matrix, keys, FEATURES, TARGET, leafwise_params(100, 0.1, 31, 20, SEED), TEST_SIZE, min_rows=min_rows
    )


def gbt_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(gbt_predictions(alerts.global_feature_matrix(spark, tables_dir)), "gbt")


def gbt_min_leaf_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _metrics(gbt_min_leaf_predictions(alerts.global_feature_matrix(spark, tables_dir)), "gbt_min_leaf")


# Series models -----------------------------------------------------------------------


def arima_by_series(spark: SparkSession, tables_dir: str, order=(1, 0, 0), seasonal_order=(0, 0, 0, 0)) -> DataFrame:
    """ARIMA of the given order on the global and every regional series."""
    preds = models.arima_backtest(alerts.series_panel(spark, tables_dir), ["series"], TARGET, order, seasonal_order, TEST_SIZE)
    return regression_metrics(preds, ["series"]).withColumn(
        "order", F.lit(f"({order[0]},{order[1]},{order[2]})({seasonal_order[0]},{seasonal_order[1]},{seasonal_order[2]},{seasonal_order[3]})")
    )


def sarima_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SARIMA (1,0,0)(1,0,0,24) by maximum likelihood on the global and every regional series."""
    preds = seasonal_ar.backtest(alerts.series_panel(spark, tables_dir), ["series"], TARGET, TEST_SIZE)
    return regression_metrics(preds, ["series"]).withColumn("order", F.lit("(1,0,0)(1,0,0,24)"))


def sarima_forecast_ahead(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The next 24 hours of the global and every regional series, with 95% intervals.

    The fitted coefficients and error variance of each series are written to ``models``
    under ``out_dir`` (a new folder unless given). Forecasts may be negative.
    """
    path = f"{out_dir or fresh_dir(spark, 'sarima')}/models"
    seasonal_ar.fit(alerts.series_panel(spark, tables_dir), ["series"], TARGET).write.parquet(path)
    ahead = seasonal_ar.forecast(spark.read.parquet(path), horizon=24)
    margin = F.col("standard_error") * 1.96
    return ahead.select(
        "series", "step", F.timestamp_micros(F.unix_micros("last_bucket") + F.col("step") * 3_600_000_000).alias("bucket"),
        "prediction", (F.col("prediction") - margin).alias("lower"), (F.col("prediction") + margin).alias("upper"),
    )


def per_region_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seasonal naive and a leaf-wise boosted model per region with events."""
    counts = alerts.stored_hourly_counts(spark, tables_dir, ["region"])
    return region_model_errors(rs.densify_hourly(counts, ["region"]))


def region_model_errors(panel: DataFrame) -> DataFrame:
    """The same for a regional panel."""
    naive = alerts.naive_errors_by_region(panel).withColumn("model", F.lit("seasonal_naive"))
    matrix = fe.build_features(panel, keys=["region"])
    # Activity is judged on the whole panel (the matrix lacks the first 24 hours).
    panel_active = panel.groupBy("region").agg(F.sum(TARGET).alias("_t")).where("_t > 0").select("region")
    boosted = gbt_min_leaf_predictions(matrix.join(panel_active, "region", "left_semi"), ["region"], min_rows=5)
    trees = _metrics(boosted, "gbt_min_leaf", ["region"])
    cols = ["region", "model", "n", "mae", "rmse", "mape"]
    return naive.select(*cols).unionByName(trees.select(*cols))


def backtest_suite(
    spark: SparkSession, tables_dir: str, out_dir: str | None = None, series: tuple[DataFrame, DataFrame] | None = None
) -> DataFrame:
    """All global forecasters and the per-region models in one tidy table; the
    feature matrix is persisted once for every model; the report is written as JSON.

    ``series`` are the global series and the regional panel, if they have been counted already.
    """
    out_dir = out_dir or fresh_dir(spark, "backtests")
    if series is None:
        by_region = alerts.stored_hourly_counts(spark, tables_dir, ["region"])
        overall = by_region.groupBy("bucket").agg(F.sum(TARGET).alias(TARGET))
        series = rs.densify_hourly(overall), rs.densify_hourly(by_region, ["region"])
    counts, panel = series
    matrix = fe.build_features(counts).persist()
    cols = ["scope", "series", "model", "n", "mae", "rmse", "mape"]

    def glob(df: DataFrame) -> DataFrame:
        return df.select(F.lit("global").alias("scope"), F.lit(alerts.GLOBAL_SERIES).alias("series"), "model", "n", "mae", "rmse", "mape")

    ar1 = alerts.ar1_errors(alerts.stacked_series(counts, panel)).where(F.col("series") == alerts.GLOBAL_SERIES).withColumn("model", F.lit("ar1"))
    sarima_preds = seasonal_ar.backtest(counts.withColumn("series", F.lit(alerts.GLOBAL_SERIES)), ["series"], TARGET, TEST_SIZE)
    parts = [
        glob(alerts.naive_errors(counts)),
        glob(_metrics(linear_predictions(matrix), "linear")),
        glob(ar1),
        glob(_metrics(sarima_preds, "sarima")),
        glob(_metrics(gbt_predictions(matrix), "gbt")),
        glob(_metrics(gbt_min_leaf_predictions(matrix), "gbt_min_leaf")),
    ]
    table = parts[0]
    for p in parts[1:]:
        table = table.unionByName(p)
    regional = region_model_errors(panel).select(
        F.lit("region").alias("scope"), F.col("region").alias("series"), "model", "n", "mae", "rmse", "mape"
    )
    table = table.unionByName(regional)
    table.write.mode("overwrite").parquet(f"{out_dir}/metrics")
    result = spark.read.parquet(f"{out_dir}/metrics")
    expected = {"seasonal_naive", "linear", "ar1", "sarima", "gbt", "gbt_min_leaf"}
    have = {r[0] for r in result.where("scope = 'global'").select("model").collect()}
    if have != expected:
        raise RuntimeError(f"Global models failed: {sorted(expected - have)}")
    result.agg(
        F.lit(dt.datetime.now(dt.timezone.utc)).alias("run_at"),
        F.sort_array(F.collect_list(F.struct(*cols))).alias("metrics"),
    ).coalesce(1).write.mode("overwrite").json(f"{out_dir}/report")
    matrix.unpersist()
    return result


# Production fit ------------------------------------------------------------------------


def fit_boosters(matrix: DataFrame, keys: list[str], params, strict: bool = True) -> DataFrame:
    """Boosted trees on the training part of each key's feature matrix: the trees as
    one JSON document, the row counts and the holdout errors.

    Unless ``strict``, a fit that fails stops no other: its row has the ``failure`` and no model.

    A matrix has one row per hour of its series, so it is bounded by the time
    range, not by the event volume; each is fitted inside one task.
    """
    import pandas as pd

    from alertcast.operators.boosting import HistogramBooster, booster_to_json

    fitted = "model_json string, n_train bigint, n_holdout bigint, mae double, rmse double, mape double, failure string"
    schema = StructType([*(matrix.schema[key] for key in keys), *StructType.fromDDL(fitted)])

    def fit_or_report(pdf: pd.DataFrame) -> pd.DataFrame:
        try:
            return fit(pdf)
        except Exception as error:
            if strict:
                raise
            cut = int(math.floor(len(pdf) * (1.0 - TEST_SIZE)))
            row = [*pdf[keys].iloc[0], None, cut, len(pdf) - cut, None, None, None, f"{type(error).__name__}: {error}"]
            return pd.DataFrame([row], columns=schema.fieldNames())

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket", kind="mergesort")
        m = len(pdf)
        cut = int(math.floor(m * (1.0 - TEST_SIZE)))
        X = pdf[FEATURES].to_numpy(dtype=float)
        y = pdf[TARGET].to_numpy(dtype=float)
        model = HistogramBooster(params).fit(X[:cut], y[:cut])
        e = y[cut:] - model.predict(X[cut:])
        d = np.where(y[cut:] == 0, 1.0, y[cut:])
        errors = [float(np.mean(np.abs(e))), float(np.sqrt(np.mean(e * e))), float(100 * np.mean(np.abs(e / d)))]
        row = [*pdf[keys].iloc[0], booster_to_json(model, FEATURES), cut, m - cut, *errors, None]
        return pd.DataFrame([row], columns=schema.fieldNames())

    return models.spread(matrix.select(*keys, "bucket", TARGET, *FEATURES), keys).groupBy(*keys).applyInPandas(fit_or_report, schema)


def fit_booster_on_train(matrix: DataFrame, params) -> Row:
    """The same for the matrix of a single series."""
    return fit_boosters(matrix.withColumn("_one", F.lit(1)), ["_one"], params).first()


def save_text(spark: SparkSession, text: str, path: str) -> None:
    """Write one document as a single-line text file (any Hadoop file system)."""
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)


def load_text(spark: SparkSession, path: str) -> str:
    return spark.read.text(path).first()[0]


def fit_forecaster(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Fit the production forecaster (depth-wise trees, 100 x depth 6, rate 0.3, seed 42)
    on the training part of the global matrix, save it, and report holdout errors."""
    model_dir = model_dir or fresh_dir(spark, "model")
    row = fit_booster_on_train(alerts.global_feature_matrix(spark, tables_dir), depthwise_params(100, 0.3, 6, 1.0, SEED))
    save_text(spark, row["model_json"], f"{model_dir}/gbt_global")
    return spark.createDataFrame(
        [("gbt_global", FEATURES, row["n_train"], row["n_holdout"], row["mae"], row["rmse"], row["mape"])],
        "model_name string, feature_columns array<string>, n_train bigint, n_holdout bigint, mae double, rmse double, mape double",
    )


# Tuning -------------------------------------------------------------------------------


def _trial_errors(matrix: DataFrame, trials: list[tuple[int, Settings]]) -> dict[int, float]:
    """Holdout MAE of each trial, infinity where it fails. Trials run in parallel, each over a copy of the matrix."""
    import pandas as pd

    from alertcast.operators.boosting import BoosterParams, HistogramBooster

    settings = dict(trials)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket", kind="mergesort")
        trial, m = int(pdf["trial"].iloc[0]), len(pdf)
        cut = int(math.floor(m * (1.0 - TEST_SIZE)))
        X = pdf[FEATURES].to_numpy(dtype=float)
        y = pdf[TARGET].to_numpy(dtype=float)
        s = settings[trial]
        try:
            params = BoosterParams(s.n_estimators, s.learning_rate, s.max_depth, None, 1, 1.0, s.subsample, 255, SEED)
            pred = HistogramBooster(params).fit(X[:cut], y[:cut]).predict(X[cut:])
            mae = float(np.mean(np.abs(y[cut:] - pred)))
        except (ValueError, np.linalg.LinAlgError):
            mae = math.inf
        return pd.DataFrame({"trial": [trial], "mae": [mae if math.isfinite(mae) else math.inf]})

    rows = matrix.withColumn("trial", F.explode(F.array(*map(F.lit, settings))))
    scored = models.spread(rows, ["trial"]).groupBy("trial").applyInPandas(run, "trial int, mae double")
    return {row.trial: row.mae for row in scored.collect()}


def tune_gbt(spark: SparkSession, tables_dir: str, n_trials: int = 10) -> DataFrame:
    """Boosted-tree settings tried on the global matrix, in rounds that learn from earlier ones."""
    path = f"{fresh_dir(spark, 'tuning')}/matrix"
    split = fe.chronological_split(alerts.global_feature_matrix(spark, tables_dir), test_size=TEST_SIZE)
    # Reading n_train makes a series that is too short fail here.
    split.where("n_train > 0").select("bucket", TARGET, *FEATURES).write.parquet(path)
    matrix = spark.read.parquet(path)
    trials = search(lambda some: _trial_errors(matrix, some), n_trials, SEED)
    best = best_trial(trials)
    return spark.createDataFrame(
        [(number, *settings, mae, number == best) for number, settings, mae in trials],
        "trial int, n_estimators int, max_depth int, learning_rate double, subsample double, mae double, is_best boolean",
    )


def sarima_orders(n_trials: int = 8, seed: int = SEED, season: int = 24) -> list[tuple]:
    """Seeded sample of orders: p, q in 0..2; d, P, Q in 0..1; D = 0."""
    grid = [
        (p, d, q, P, 0, Q, season)
        for p in range(3)
        for d in range(2)
        for q in range(3)
        for P in range(2)
        for Q in range(2)
    ]
    rng = np.random.default_rng(seed)
    picks = rng.choice(len(grid), size=min(n_trials, len(grid)), replace=False)
    return [(i + 1, *grid[k]) for i, k in enumerate(picks)]


def tune_sarima(spark: SparkSession, tables_dir: str, n_trials: int = 8, season: int = 24) -> DataFrame:
    """Holdout MAE of seeded SARIMA orders for every series; invalid orders score infinity.

    Series shorter than ``max(season + 5, 10)`` are skipped. One group per
    (series, trial), so the search runs in parallel across series and orders.
    """
    import pandas as pd

    # Spark column names are case-insensitive, so seasonal orders get their own names.
    picked = sarima_orders(n_trials, SEED, season)
    orders = spark.createDataFrame(
        picked, "trial int, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, season int"
    )
    panel = alerts.series_panel(spark, tables_dir)
    lengths = panel.groupBy("series").agg(F.count("*").alias("_n")).where(F.col("_n") >= max(season + 5, 10))
    panel = panel.join(lengths.select("series"), "series", "left_semi")
    # Each series row is tagged with every picked order's id and meets the order
    # in a broadcast of the small order table.
    tagged = panel.withColumn("trial", F.explode(F.sequence(F.lit(1), F.lit(len(picked)))))
    rows = tagged.join(F.broadcast(orders), "trial")
    schema = (
        "series string, trial int, p int, d int, q int, seasonal_p int, seasonal_d int, seasonal_q int, season int, mae double"
    )

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("bucket", kind="mergesort")
        o = pdf.iloc[0]
        y = pdf[TARGET].to_numpy(dtype=float)
        m = len(y)
        cut = int(math.floor(m * (1.0 - TEST_SIZE)))
        try:
            fc = arima_fit.fit_forecast(
                y[:cut], m - cut, (int(o.p), int(o.d), int(o.q)),
                (int(o.seasonal_p), int(o.seasonal_d), int(o.seasonal_q), int(o.season)),
            )
            mae = float(np.mean(np.abs(y[cut:] - fc)))
        except (ValueError, np.linalg.LinAlgError):
            mae = math.inf
        return pd.DataFrame(
            [[o.series, int(o.trial), int(o.p), int(o.d), int(o.q), int(o.seasonal_p), int(o.seasonal_d),
              int(o.seasonal_q), int(o.season), mae]],
            columns=["series", "trial", "p", "d", "q", "seasonal_p", "seasonal_d", "seasonal_q", "season", "mae"],
        )

    scored = models.spread(rows, ["series", "trial"]).groupBy("series", "trial").applyInPandas(run, schema)
    best = Window.partitionBy("series").orderBy("mae", "trial")
    return scored.withColumn("is_best", F.row_number().over(best) == 1)
