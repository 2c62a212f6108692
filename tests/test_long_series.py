"""Community series are filled from their sparse counts: no step joins, sorts or shuffles the generated hours."""

import datetime as dt

from alertcast.operators import features as fe
from alertcast.operators import forecast as fc
from alertcast.operators import resample as rs
from alertcast.plans import alerts, monitoring

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def made_up_counts(spark):
    """Two communities with gaps, one of them longer than a chunk of generated hours."""
    hours = {"a": {0: 3, 1: 2, 25: 4, 26: 1, 60: 5}, "b": {5: 1, 1500: 2}}
    rows = [(key, START + dt.timedelta(hours=h), n) for key, counts in hours.items() for h, n in counts.items()]
    return hours, spark.createDataFrame(rows, "location string, bucket timestamp, alert_count long")


def plan_lines(df) -> list[str]:
    return df._jdf.queryExecution().optimizedPlan().toString().splitlines()


def steps_over_hours(df) -> str:
    """The part of the plan that works on generated hours: all above the last expansion."""
    lines = plan_lines(df)
    return "\n".join(lines[: next(i for i, line in enumerate(lines) if "Generate explode" in line)])


def test_gaps_are_filled_with_zeros_without_a_join(spark, small_dir):
    hours, counts = made_up_counts(spark)
    found = {(r.location, r.bucket): r.alert_count for r in rs.densify_hourly(counts, ["location"], spine="own").collect()}
    naive = START.replace(tzinfo=None)
    expected = {
        (key, naive + dt.timedelta(hours=h)): made.get(h, 0) for key, made in hours.items() for h in range(min(made), max(made) + 1)
    }
    assert found == expected
    assert "Join" not in "\n".join(plan_lines(alerts.location_hourly_counts(spark, small_dir)))


def test_lines_are_sorted_in_small_parts(spark, small_dir):
    """Distinct lines need a sort; all lines of a table in one task would not fit in memory."""
    lines = alerts.clean_events(spark, small_dir)
    assert lines.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_forecast_reads_a_series_once(spark, small_dir):
    _, counts = made_up_counts(spark)
    series = rs.densify_hourly(counts, ["location"], spine="own")
    found = {(r.location, r.step): r.prediction for r in fc.seasonal_naive_forecast(series, ["location"], horizon=25).collect()}
    assert len(found) == 50
    assert {k: v for k, v in found.items() if v} == {("a", 24): 5.0, ("b", 24): 2.0}
    assert found["a", 1] == 0 and found["a", 25] is None
    assert "Join" not in "\n".join(plan_lines(alerts.location_forecast_ahead(spark, small_dir)))


def test_backtest_takes_lags_from_the_counts(spark, small_dir):
    _, counts = made_up_counts(spark)
    plain = fc.seasonal_naive_backtest(rs.densify_hourly(counts, ["location"], spine="own"), ["location"], short="skip")
    lagged = fc.seasonal_naive_backtest(
        rs.densify_hourly(counts, ["location"], spine="own", lags=[24]), ["location"], short="skip", lagged=True
    )
    assert sorted(lagged.collect()) == sorted(plain.collect())
    assert "Window" not in steps_over_hours(alerts.naive_by_location(spark, small_dir))


def test_features_take_lags_from_the_counts(spark, small_dir):
    _, counts = made_up_counts(spark)
    plain = fe.build_features(rs.densify_hourly(counts, ["location"], spine="own"), keys=["location"])
    lagged = fe.build_features(
        rs.densify_hourly(counts, ["location"], spine="own", lags=fe.DEFAULT_LAGS), keys=["location"], lagged=True
    )
    assert sorted(lagged.collect()) == sorted(plain.collect())
    assert "Window" not in steps_over_hours(alerts.location_feature_matrix(spark, small_dir))


def test_drift_means_take_community_lags_from_the_counts(spark, small_dir):
    lines = [line for line in plan_lines(monitoring.current_feature_means(spark, small_dir)) if "Window" in line and "[location" in line]
    assert lines and not any("lag(" in line for line in lines)
