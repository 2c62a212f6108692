"""Gap-free count series: events to dense per-bucket counts, globally or per key.

Counting is a hash aggregate (partial counts before the shuffle absorb hot
keys). The dense index is generated from the bucket bounds per key and
left-joined to the counts, so output size is keys x buckets while every array
materialised in a row stays of constant size. Where each key has its own span,
the empty hours are put in between the counts instead, without a join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertcast.functions.time import (
    DEFAULT_ZONE,
    MICROS_PER_HOUR,
    hour_bucket,
    hours_in_local_day,
    local_date,
)
from alertcast.operators.features import lag_column_name

_CHUNK = 1024


def _spread(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deal rows over the session's shuffle partitions, by ``keys`` if given.

    Span rows (one per key, or one in all) and sparse counts are tiny, so adaptive execution packs
    them into a single partition, while the rows generated from them cover every
    step of every span. A fixed spread makes the generation run in parallel;
    later per-key steps shuffle the generated rows by their real size.
    """
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, *keys)


def _count_up(df: DataFrame, n: Column, out: str, spread: bool = False) -> DataFrame:
    """One row per integer ``out`` from 0 to ``n`` for every row, through chunks so that no array is long."""
    zero = F.lit(0).cast("bigint")
    chunks = df.withColumn("_n", n).withColumn("_chunk", F.explode(F.sequence(zero, F.floor(F.col("_n") / _CHUNK))))
    if spread:
        chunks = _spread(chunks)
    left = F.least(F.lit(_CHUNK - 1).cast("bigint"), F.col("_n") - F.col("_chunk") * _CHUNK)
    steps = chunks.withColumn("_j", F.explode(F.sequence(zero, left)))
    return steps.withColumn(out, F.col("_chunk") * _CHUNK + F.col("_j")).drop("_n", "_chunk", "_j")


def expand_instants(df: DataFrame, lo: str, hi: str, step_micros: int, out: str) -> DataFrame:
    """One row per step from ``lo`` to ``hi`` (both included) for every input row.

    Expands in two levels (chunks of 1024 steps, then steps) so that no single
    generated array grows with the length of the range, and spreads the chunks
    over the session's shuffle partitions (see :func:`_spread`).
    """
    lo_m = F.unix_micros(F.col(lo))
    n = F.floor((F.unix_micros(F.col(hi)) - lo_m) / F.lit(step_micros)).cast("bigint")
    steps = _count_up(df, n, "_k", spread=True)
    return steps.withColumn(out, F.timestamp_micros(lo_m + F.col("_k") * F.lit(step_micros))).drop("_k")


def expand_dates(df: DataFrame, lo: str, hi: str, out: str) -> DataFrame:
    """One row per calendar date from ``lo`` to ``hi`` for every input row, in chunks."""
    n = F.datediff(F.col(hi), F.col(lo))
    with_chunk = _spread(
        df.withColumn("_n", n).withColumn("_chunk", F.explode(F.sequence(F.lit(0), F.floor(n / _CHUNK).cast("int"))))
    )
    inner = F.explode(
        F.sequence(F.lit(0), F.least(F.lit(_CHUNK - 1), F.col("_n") - F.col("_chunk") * _CHUNK))
    )
    return (
        with_chunk.withColumn("_j", inner)
        .withColumn(out, F.date_add(F.col(lo), F.col("_chunk") * _CHUNK + F.col("_j")))
        .drop("_n", "_chunk", "_j")
    )


def _attach_global_bounds(per_key: DataFrame, lo: str, hi: str) -> DataFrame:
    """Give every key row the overall bounds through a one-row broadcast equi-join."""
    bounds = per_key.agg(F.min(lo).alias("_glo"), F.max(hi).alias("_ghi")).withColumn("_one", F.lit(1))
    return (
        per_key.withColumn("_one", F.lit(1))
        .join(F.broadcast(bounds), "_one")
        .drop("_one", lo, hi)
        .withColumnsRenamed({"_glo": lo, "_ghi": hi})
    )


def bucket_counts(
    events: DataFrame,
    keys: Sequence[str] = (),
    ts_col: str = "event_ts",
    bucket: Column | None = None,
    out: str = "alert_count",
) -> DataFrame:
    """Sparse counts per ``keys`` and hourly bucket (only buckets with events)."""
    b = hour_bucket(F.col(ts_col)) if bucket is None else bucket
    return events.groupBy(*keys, b.alias("bucket")).agg(F.count("*").alias(out))


def dense_hourly_counts(
    events: DataFrame,
    keys: Sequence[str] = (),
    ts_col: str = "event_ts",
    spine: str = "full",
    out: str = "alert_count",
    lags: Sequence[int] = (),
) -> DataFrame:
    """Gap-free hourly counts per key (``keys=()`` gives one global series).

    ``spine``: ``"full"`` puts every key on every hour from the overall first to
    the overall last bucket; ``"own"`` makes each key dense over its own span;
    ``"union"`` uses the hours lying in at least one key's own span. ``lags`` as in
    :func:`fill_gaps`, for ``"own"`` only.
    """
    return densify_hourly(bucket_counts(events, keys, ts_col, out=out), keys, spine, out, lags)


def fill_gaps(
    counts: DataFrame, keys: Sequence[str], out: str = "alert_count", lags: Sequence[int] = ()
) -> DataFrame:
    """Every hour from each key's first to its last count, 0 where there is none.

    Only the sparse counts are shuffled and sorted; the empty hours up to the next
    count are generated behind each of them. With ``lags`` every hour also gets
    ``<out>_lag_<k>`` (double; null before the first hour), its ``position`` from 1
    and the series' length ``n``, so that many long series need no window over
    their generated hours.
    """
    order = Window.partitionBy(*keys).orderBy("_hour")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sparse = _spread(counts, keys).withColumn("_hour", F.floor(F.unix_micros("bucket") / F.lit(MICROS_PER_HOUR)))
    placed = {"_gap": F.coalesce(F.lead("_hour").over(order) - F.col("_hour") - 1, F.lit(0))}
    if lags:
        entry = F.struct("_hour", F.col(out).cast("double"))
        placed |= {
            "_first": F.min("_hour").over(whole),
            "n": F.max("_hour").over(whole) - F.min("_hour").over(whole) + 1,
            "_recent": F.collect_list(entry).over(order.rangeBetween(-max(lags), 0)),
        }
    sparse = sparse.withColumns(placed)
    if lags:
        sparse = sparse.withColumn("_recent", F.map_from_entries("_recent"))
    steps = _count_up(sparse, F.greatest("_gap", F.lit(0)), "_step").withColumn("_at", F.col("_hour") + F.col("_step"))
    added = {}
    if lags:
        added = {"position": F.col("_at") - F.col("_first") + 1, "n": F.col("n")}
        for k in lags:
            earlier = F.col("_at") - F.lit(k)
            value = F.coalesce(F.try_element_at("_recent", earlier), F.lit(0.0))
            added[lag_column_name(out, k)] = F.when(earlier >= F.col("_first"), value)
    return steps.select(
        *keys,
        F.timestamp_micros(F.col("_at") * F.lit(MICROS_PER_HOUR)).alias("bucket"),
        F.when(F.col("_step") == 0, F.col(out)).otherwise(F.lit(0)).cast("bigint").alias(out),
        *[column.alias(name) for name, column in added.items()],
    )


def densify_hourly(
    counts: DataFrame,
    keys: Sequence[str] = (),
    spine: str = "full",
    out: str = "alert_count",
    lags: Sequence[int] = (),
) -> DataFrame:
    """Zero-fill sparse ``(keys, bucket, out)`` hourly counts; ``spine`` and ``lags`` as in
    :func:`dense_hourly_counts`. Lets one sparse count table feed several rollups."""
    keys = list(keys)
    if spine == "own" and keys:
        return fill_gaps(counts, keys, out, lags)
    if lags:
        raise ValueError("Lags are only added to keyed series over their own spans")
    # The spans are taken from the counts, not from the events: the filter on the
    # summed count (always true) keeps the optimizer from folding this aggregate
    # onto the raw events, so the grid and the join below share one shuffle of
    # the events instead of scanning and cleaning them twice.
    span_aggs = [F.min("bucket").alias("_lo"), F.max("bucket").alias("_hi"), F.sum(out).alias("_total")]
    spans = counts.groupBy(*keys).agg(*span_aggs) if keys else counts.agg(*span_aggs)
    spans = spans.where(F.col("_total") > 0).drop("_total")
    if not keys:
        grid = expand_instants(spans, "_lo", "_hi", MICROS_PER_HOUR, "bucket")
    elif spine == "full":
        grid = expand_instants(_attach_global_bounds(spans, "_lo", "_hi"), "_lo", "_hi", MICROS_PER_HOUR, "bucket")
    elif spine == "union":
        covered = expand_instants(spans, "_lo", "_hi", MICROS_PER_HOUR, "bucket").select("bucket").distinct()
        full = expand_instants(_attach_global_bounds(spans, "_lo", "_hi"), "_lo", "_hi", MICROS_PER_HOUR, "bucket")
        grid = full.join(covered, "bucket", "left_semi")
    else:
        raise ValueError(f"Unknown spine {spine!r}; use 'full', 'own' or 'union'")
    grid = grid.select(*keys, "bucket")
    return grid.join(counts, [*keys, "bucket"], "left").select(
        *keys, "bucket", F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)
    )


def dense_daily_counts(
    events: DataFrame,
    keys: Sequence[str] = (),
    ts_col: str = "event_ts",
    zone: str = DEFAULT_ZONE,
    out: str = "alert_count",
) -> DataFrame:
    """Gap-free counts per key and local calendar date on one shared date spine,
    with the length of each local day in hours."""
    keys = list(keys)
    counts = events.groupBy(*keys, local_date(F.col(ts_col), zone).alias("local_date")).agg(
        F.count("*").alias(out)
    )
    if keys:
        spans = counts.groupBy(*keys).agg(F.min("local_date").alias("_lo"), F.max("local_date").alias("_hi"))
        spans = _attach_global_bounds(spans, "_lo", "_hi")
    else:
        spans = counts.agg(F.min("local_date").alias("_lo"), F.max("local_date").alias("_hi"))
    grid = expand_dates(spans, "_lo", "_hi", "local_date").select(*keys, "local_date")
    return grid.join(counts, [*keys, "local_date"], "left").select(
        *keys,
        "local_date",
        F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out),
        hours_in_local_day(F.col("local_date"), zone).alias("hours_in_day"),
    )


def pivot_counts(panel: DataFrame, key: str, bucket: str = "bucket", value: str = "alert_count") -> DataFrame:
    """Wide view of a long panel: one row per bucket with a map from key to count.

    A map takes any number of keys, also keys that differ only in case.
    """
    entry = F.struct(F.col(key), F.col(value).cast("bigint"))
    return panel.groupBy(bucket).agg(F.map_from_entries(F.sort_array(F.collect_list(entry))).alias("counts"))


def event_profile(events: DataFrame) -> DataFrame:
    """One row: event count, first and last instant, distinct regions and locations."""
    return events.agg(
        F.count("*").alias("n_events"),
        F.min("event_ts").alias("first_event"),
        F.max("event_ts").alias("last_event"),
        F.count_distinct("region").alias("n_regions"),
        F.count_distinct("location").alias("n_locations"),
    )


def key_frequencies(events: DataFrame, key: str = "region") -> DataFrame:
    """Events per key, most frequent first, with a distinct 1-based rank."""
    counts = events.groupBy(key).agg(F.count("*").alias("n_events"))
    w = Window.orderBy(F.desc("n_events"), F.asc(key))
    return counts.withColumn("rank", F.row_number().over(w))
