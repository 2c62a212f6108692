import pytest

from alertcast.plans import alerts as A
from alertcast.plans import alerts_sql as S
from tests.oracle import assert_matches_sql

CASES = [
    (A.clean_events, S.CLEAN_ALERT_EVENTS),
    (A.contract_report, S.EVENT_CONTRACT_REPORT),
    (A.duplicate_keys, S.DUPLICATE_EVENT_KEYS),
    (A.dst_ambiguous_lines, S.AMBIGUOUS_WALL_TIMES),
    (A.quarantined_lines, S.QUARANTINE),
    (A.global_hourly_counts, S.HOURLY_COUNTS_GLOBAL),
    (A.regional_hourly_counts, S.HOURLY_COUNTS_BY_REGION),
    (A.regional_hourly_counts_union_spine, S.HOURLY_COUNTS_UNION_SPINE),
    (A.regional_daily_counts, S.DAILY_COUNTS_BY_REGION),
    (A.location_hourly_counts, S.HOURLY_COUNTS_BY_LOCATION),
    (A.profile, S.EVENT_PROFILE),
    (A.region_ranking, S.REGION_FREQUENCIES),
    (A.global_calendar_features, S.CALENDAR_FEATURES),
    (A.global_feature_matrix, S.FEATURE_MATRIX_GLOBAL),
    (A.regional_lag_features, S.LAG_FEATURES_BY_REGION),
    (A.regional_split, S.CHRONOLOGICAL_SPLIT_BY_REGION),
    (A.naive_global, S.SEASONAL_NAIVE_BACKTEST_GLOBAL),
    (A.naive_by_region, S.SEASONAL_NAIVE_BACKTEST_BY_REGION),
    (A.naive_by_location, S.SEASONAL_NAIVE_BACKTEST_BY_LOCATION),
    (A.ar1_by_series, S.AR1_BACKTEST),
    (A.regional_forecast_ahead, S.SEASONAL_NAIVE_FORECAST_AHEAD),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, fn, sql):
    assert_matches_sql(fn(spark, odd_dir), sql, odd_dir)


def test_global_counts_sum_to_clean_events(spark, small_dir):
    from pyspark.sql import functions as F

    total = A.global_hourly_counts(spark, small_dir).agg(F.sum("alert_count")).first()[0]
    assert total == A.clean_events(spark, small_dir).count()


def test_regional_counts_add_up_to_global(spark, small_dir):
    from pyspark.sql import functions as F

    reg = A.regional_hourly_counts(spark, small_dir).groupBy("bucket").agg(F.sum("alert_count").alias("s"))
    glob = A.global_hourly_counts(spark, small_dir)
    diff = reg.join(glob, "bucket", "full_outer").where(F.col("s") != F.col("alert_count"))
    assert diff.count() == 0


def test_validation_contract_rejects_bad_tables(spark):
    from datetime import datetime

    from alertcast.operators.events import check_time_zone, validate_events

    rows = [(datetime(2024, 1, 1, 10), "A"), (datetime(2024, 1, 1, 10), "A"), (datetime(2024, 1, 1, 11), "B")]
    df = spark.createDataFrame(rows, "event_ts timestamp, region string")
    with pytest.raises(ValueError, match="duplicate"):
        validate_events(df, "event_ts", "region")
    validate_events(df.dropDuplicates(), "event_ts", "region")
    with pytest.raises(ValueError, match="Missing required columns: \\['location'\\]"):
        validate_events(df, "event_ts", "location")
    with pytest.raises(ValueError, match="Null"):
        validate_events(df.union(spark.createDataFrame([(None, "C")], df.schema)), "event_ts", "region")
    with pytest.raises(ValueError, match="empty"):
        validate_events(df.limit(0), "event_ts", "region")

    check_time_zone(df, "event_ts", "Europe/Kyiv")
    with pytest.raises(ValueError, match="Unknown time zone"):
        check_time_zone(df, "event_ts", "Mars/Olympus")
    naive = df.select(_as_wall_clock())
    with pytest.raises(ValueError, match="instants"):
        check_time_zone(naive, "event_ts", "Europe/Kyiv")


def _as_wall_clock():
    from pyspark.sql import functions as F

    return F.col("event_ts").cast("timestamp_ntz").alias("event_ts")


def test_location_forecast_repeats_the_day_before(spark, small_dir):
    import pandas as pd

    counts = A.location_hourly_counts(spark, small_dir).toPandas()
    fc = A.location_forecast_ahead(spark, small_dir).toPandas()
    sizes = counts.groupby("location").size()
    assert len(fc) > 0
    assert set(fc["location"]) == set(sizes[sizes >= 24].index)
    assert (fc.groupby("location").size() == 48).all()
    by_key = {(r.location, r.bucket): float(r.alert_count) for r in counts.itertuples()}
    day = pd.Timedelta(hours=24)
    for r in fc.itertuples():
        if r.step <= 24:
            assert r.prediction == by_key[(r.location, r.bucket - day)]
        else:
            assert pd.isna(r.prediction)
