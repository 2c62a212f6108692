"""Alert-series jobs over the raw alert lines: cleaning, counting, features, and
the closed-form backtests. Each function takes the session and the folder of
input tables and returns a lazy DataFrame.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window
from pyspark.sql import functions as F

from alertcast.functions.metrics import regression_metrics
from alertcast.operators import events as ev
from alertcast.operators import features as fe
from alertcast.operators import forecast as fc
from alertcast.operators import resample as rs
from alertcast.tables import read_table
from alertcast.workspace import fresh_dir

GLOBAL_SERIES = "__global__"
SEASON = 24
TEST_SIZE = 0.2


def alert_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_rows")


def clean_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validated, localised alert events, one per distinct line."""
    return ev.clean_alert_events(alert_rows(spark, tables_dir))


def contract_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null, empty, unparseable and duplicate counts on the alert input."""
    return ev.event_contract_report(alert_rows(spark, tables_dir))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(instant, region) pairs reported by more than one line."""
    return ev.duplicate_event_keys(alert_rows(spark, tables_dir))


def dst_ambiguous_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines whose wall time is skipped or repeated by a DST change."""
    return ev.ambiguous_wall_times(alert_rows(spark, tables_dir))


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected lines with the first failing reason."""
    return ev.quarantine_alert_rows(alert_rows(spark, tables_dir))


# Counting -------------------------------------------------------------------------


def global_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free hourly counts over all regions."""
    return rs.dense_hourly_counts(clean_events(spark, tables_dir))


def regional_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long regional panel on one shared hourly spine."""
    return rs.dense_hourly_counts(clean_events(spark, tables_dir), ["region"], spine="full")


def regional_hourly_counts_union_spine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional panel on the union of the regions' own spans."""
    return rs.dense_hourly_counts(clean_events(spark, tables_dir), ["region"], spine="union")


def regional_daily_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily counts per region on local calendar days."""
    return rs.dense_daily_counts(clean_events(spark, tables_dir), ["region"])


def location_hourly_counts(spark: SparkSession, tables_dir: str, lags: Sequence[int] = ()) -> DataFrame:
    """Hourly counts per community, each dense over its own span; ``lags`` as in
    :func:`alertcast.operators.resample.fill_gaps`."""
    events = clean_events(spark, tables_dir).where(F.col("location").isNotNull())
    return rs.dense_hourly_counts(events, ["location"], spine="own", lags=lags)


def stored_hourly_counts(spark: SparkSession, tables_dir: str, keys: Sequence[str]) -> DataFrame:
    """Sparse hourly counts per ``keys``, written once to a new folder, so that
    what is made of them does not clean the alert lines again."""
    path = fresh_dir(spark, "hourly-counts")
    rs.bucket_counts(clean_events(spark, tables_dir), keys).write.parquet(path)
    return spark.read.parquet(path)


def hourly_counts_by_level(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The global series, the regional panel (shared spine) and the community
    series (own spans, with lags), all rolled up from one count per (region, community, hour).

    The optimizer pushes different filters into each rollup, so their plans would
    not share the event scan; the fine counts, at most one row per event and
    usually far fewer, are therefore stored once.
    """
    fine = stored_hourly_counts(spark, tables_dir, ["region", "location"])

    def rollup(keys: list[str]) -> DataFrame:
        return fine.groupBy(*keys, "bucket").agg(F.sum("alert_count").alias("alert_count"))

    glob = rs.densify_hourly(rollup([]))
    regional = rs.densify_hourly(rollup(["region"]), ["region"], spine="full")
    by_location = rollup(["location"]).where(F.col("location").isNotNull())
    local = rs.densify_hourly(by_location, ["location"], spine="own", lags=fe.DEFAULT_LAGS)
    return glob, regional, local


def region_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Wide regional panel: one row per hour, one count column per region."""
    return rs.pivot_counts(regional_hourly_counts(spark, tables_dir), "region")


def profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line profile of the clean events."""
    return rs.event_profile(clean_events(spark, tables_dir))


def region_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per region, most frequent first."""
    return rs.key_frequencies(clean_events(spark, tables_dir), "region")


# Features -------------------------------------------------------------------------


def global_calendar_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly global series with local hour, weekday and weekend flag."""
    return fe.calendar_features(global_hourly_counts(spark, tables_dir)).select(
        "bucket", "alert_count", "hour", "day_of_week", "is_weekend"
    )


def regional_lag_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Regional panel with the counts 1 and 24 hours earlier."""
    panel = regional_hourly_counts(spark, tables_dir)
    return fe.lag_features(panel, keys=["region"]).select(
        "region",
        "bucket",
        F.col("alert_count").cast("double").alias("alert_count"),
        "alert_count_lag_1",
        "alert_count_lag_24",
    )


def global_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model-ready global matrix: calendar features, lags 1 and 24, complete rows."""
    return fe.build_features(global_hourly_counts(spark, tables_dir))


def regional_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-region feature matrix on the shared spine."""
    return fe.build_features(regional_hourly_counts(spark, tables_dir), keys=["region"])


def location_feature_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-community feature matrix, each community over its own span."""
    series = location_hourly_counts(spark, tables_dir, fe.DEFAULT_LAGS)
    return fe.build_features(series, keys=["location"], lagged=True)


def regional_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training/holdout flag of every regional hour (first 80% train)."""
    split = fe.chronological_split(regional_hourly_counts(spark, tables_dir), ["region"], test_size=TEST_SIZE)
    return split.select("region", "bucket", F.col("position").cast("int").alias("position"), "is_train")


def regional_forecast_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 48 hours per region by the same hour one day earlier."""
    return fc.seasonal_naive_forecast(regional_hourly_counts(spark, tables_dir), ["region"], season=SEASON, horizon=48)


def location_forecast_ahead(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next 48 hours of every community series (each from its own last hour) by the
    same hour one day earlier; communities with under a day of history are left out."""
    return fc.seasonal_naive_forecast(
        location_hourly_counts(spark, tables_dir), ["location"], season=SEASON, horizon=48, short="skip"
    )


# Closed-form backtests -----------------------------------------------------------


def naive_global(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-hour-yesterday backtest of the global series."""
    return naive_errors(global_hourly_counts(spark, tables_dir))


def naive_errors(series: DataFrame) -> DataFrame:
    """Same-hour-yesterday backtest of a single series."""
    preds = fc.seasonal_naive_backtest(series, season=SEASON, test_size=TEST_SIZE)
    return regression_metrics(preds.withColumn("model", F.lit("seasonal_naive")), ["model"])


def naive_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-hour-yesterday backtest per region (regions with no events left out)."""
    return naive_errors_by_region(regional_hourly_counts(spark, tables_dir))


def naive_errors_by_region(panel: DataFrame) -> DataFrame:
    """The same for a regional panel."""
    # A window total shares the per-region partitioning of the backtest's windows,
    # so the filter costs no second pass over the panel.
    total = F.sum("alert_count").over(Window.partitionBy("region"))
    panel = panel.withColumn("_total", total).where(F.col("_total") > 0).drop("_total")
    preds = fc.seasonal_naive_backtest(panel, ["region"], season=SEASON, test_size=TEST_SIZE)
    return regression_metrics(preds, ["region"])


def naive_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Same-hour-yesterday backtest for every community series at once."""
    preds = fc.seasonal_naive_backtest(
        location_hourly_counts(spark, tables_dir, [SEASON]), ["location"], season=SEASON, test_size=TEST_SIZE, short="skip", lagged=True
    )
    return regression_metrics(preds, ["location"])


def series_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The global series and every regional series stacked under one ``series`` key."""
    return stacked_series(global_hourly_counts(spark, tables_dir), regional_hourly_counts(spark, tables_dir))


def stacked_series(glob: DataFrame, regional: DataFrame) -> DataFrame:
    """The same for a given global series and regional panel."""
    glob = glob.select(F.lit(GLOBAL_SERIES).alias("series"), "bucket", "alert_count")
    regional = regional.select(F.col("region").alias("series"), "bucket", "alert_count")
    return glob.unionByName(regional)


def ar1_by_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """AR(1) backtest of the global and every regional series."""
    return ar1_errors(series_panel(spark, tables_dir))


def ar1_errors(panel: DataFrame) -> DataFrame:
    """The same for given series."""
    preds = fc.ar1_backtest(panel, ["series"], test_size=TEST_SIZE)
    metrics = regression_metrics(preds, ["series"], extra=[F.first("phi").alias("phi")])
    return metrics.select("series", "phi", "n", "mae", "rmse", "mape")
