"""The streamed limiter over made-up requests that arrive late and twice, in three batches."""

import datetime as dt

from pyspark.sql import functions as F

from alertcast.operators import ratelimit
from alertcast.operators import requests as rq
from alertcast.streaming import jobs
from alertcast.tables import REQUEST_LOG

START = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
DAY = 86_400


def request_rows(spark, made):
    """(request_id, seconds) as full rows of the request log."""
    rows = spark.createDataFrame([(i, START + dt.timedelta(seconds=s)) for i, s in made], "request_id long, ts timestamp")
    fixed = {"method": "POST", "path": "/predict", "remote_host": "10.0.0.1"}
    return rows.select([
        F.col(f.name) if f.name in rows.columns else F.lit(fixed.get(f.name)).cast(f.dataType).alias(f.name) for f in REQUEST_LOG
    ])


def test_late_requests_change_later_decisions_and_old_days_are_not_read(spark, tmp_path):
    source, sink, checkpoint = (str(tmp_path / name) for name in ("source", "sink", "checkpoint"))
    midnight = 5 * DAY
    batches = [
        [(i, i) for i in range(5)] + [(10 + i, midnight - 20 + 5 * i) for i in range(8)],
        [(30, midnight + 9 * DAY), (12, midnight - 10)],
        [(20 + i, midnight - 19 + i) for i in range(3)],
    ]
    for number, made in enumerate(batches):
        request_rows(spark, made).write.mode("append").parquet(source)
        if number == 2:
            # What lies before the day that precedes the late requests is not needed any more.
            for table in ("landed", "decisions"):
                folder = tmp_path / "sink" / table / "batch_id=0"
                first = min(folder.glob("day=*"), key=lambda day: int(day.name[4:]))
                for part in first.glob("*.parquet"):
                    part.write_bytes(b"unreadable")
        jobs.rate_limit_stream(spark, source, sink, checkpoint, limit=4)
    keyed = rq.client_keys(request_rows(spark, sorted({r for made in batches for r in made}))).where("NOT exempt")
    expected = ratelimit.rate_limit_decisions(keyed, limit=4).where("request_id >= 10")
    found = jobs._current_decisions(spark, sink, int(START.timestamp()) // DAY + 4).select(expected.columns)
    assert sorted(found.collect()) == sorted(expected.collect())
    assert {r.request_id for r in found.where("NOT allowed").collect()} >= {13, 14}


def test_bursts_read_the_requests_twice(spark, tmp_path):
    request_rows(spark, [(i, 50 * i) for i in range(200)] + [(300, 20_000)]).write.parquet(str(tmp_path / "log"))
    keyed = spark.read.parquet(str(tmp_path / "log")).select("request_id", "ts", F.col("remote_host").alias("client_key"))
    bursts = ratelimit.assign_bursts(keyed)
    assert bursts._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 2
    first = int(START.timestamp()) * 1_000_000
    found = {r.request_id: r.burst_start - first for r in bursts.collect()}
    assert found == {i: 0 for i in range(200)} | {300: 20_000_000_000}
