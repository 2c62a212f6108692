"""Service alert episodes over a request log, evaluated on a dense minute grid.

Requests are first reduced to per-minute aggregates (a request at ``ts``
belongs to tick ``ceil(ts, minute)``, so a tick ``t`` covers ``(t - 1 min, t]``).
Sliding windows over ticks are then row frames on that dense grid, and a rule
fires at ``t`` when its condition held at every tick of its pending period.
The grid has one row per minute of the log's time range whatever the traffic,
so the single ordered window over it stays small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertcast.functions.time import MICROS_PER_SECOND
from alertcast.operators.requests import LATENCY_BOUNDS, distinct_requests, interpolated_quantile
from alertcast.operators.resample import expand_instants

MINUTE = 60 * MICROS_PER_SECOND
MICROSECONDS = MICROS_PER_SECOND

# Rule name, pending minutes.
RULES = (
    ("rate_limited", 5),
    ("auth_failures", 5),
    ("slow_p95", 10),
    ("no_predictions", 60),
)


def _ceil_minute(ts: Column) -> Column:
    m = F.unix_micros(ts)
    return F.timestamp_micros(m + F.pmod(-m, F.lit(MINUTE)))


def minute_grid(log: DataFrame) -> DataFrame:
    """Dense per-minute aggregates from the first request's minute to the minute after the last."""
    reqs = distinct_requests(log)
    lat = F.col("latency_s")
    per_tick = reqs.groupBy(_ceil_minute(F.col("ts")).alias("tick")).agg(
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        F.count_if(F.col("status") == 429).alias("n429"),
        F.count_if(F.col("status") == 401).alias("n401"),
        F.coalesce(F.sum("n_predictions"), F.lit(0)).cast("bigint").alias("preds"),
        *[F.count_if(lat.isNotNull() & (lat <= F.lit(b))).alias(f"h{i}") for i, b in enumerate(LATENCY_BOUNDS)],
    )
    bounds = per_tick.agg(F.min("_first").alias("_lo"), F.max("_last").alias("_hi")).select(
        F.timestamp_micros(F.unix_micros("_lo") - F.pmod(F.unix_micros("_lo"), F.lit(MINUTE))).alias("_lo"),
        F.timestamp_micros(F.unix_micros("_hi") - F.pmod(F.unix_micros("_hi"), F.lit(MINUTE)) + MINUTE).alias("_hi"),
    )
    grid = expand_instants(bounds, "_lo", "_hi", MINUTE, "tick").select("tick")
    filled = grid.join(per_tick.drop("_first", "_last"), "tick", "left")
    return filled.fillna(0)


# Longest look-back: a 60-minute hold of a condition over a 60-minute window needs
# 119 earlier ticks; the halo adds margin.
_HALO_TICKS = 180


def alert_episodes(log: DataFrame) -> DataFrame:
    """``rule, fired_at, resolved_at`` for every maximal run of firing ticks.

    Windows run per UTC day: each day's partition also holds the last
    ``_HALO_TICKS`` minutes of the day before (marked as halo), which covers the
    longest look-back, so days are evaluated in parallel and exactly. A
    condition held for ``D`` minutes is one true at each of the last ``D + 1`` ticks.
    """
    g = minute_grid(log)
    first = g.agg(F.min("tick").alias("_t0")).withColumn("_one", F.lit(1))
    day = F.floor(F.unix_micros("tick") / F.lit(86_400 * MICROSECONDS)).cast("bigint")
    own = g.withColumn("_day", day).withColumn("_halo", F.lit(False))
    tail = (
        g.withColumn("_day", day + 1)
        .where(F.unix_micros("tick") >= (F.col("_day")) * F.lit(86_400 * MICROSECONDS) - F.lit(_HALO_TICKS * MINUTE))
        .withColumn("_halo", F.lit(True))
    )
    parts = own.unionByName(tail).withColumn("_one", F.lit(1)).join(F.broadcast(first), "_one").drop("_one")
    # Minutes since the first tick: a hold of D minutes needs D earlier ticks.
    parts = parts.withColumn("_age", ((F.unix_micros("tick") - F.unix_micros("_t0")) / F.lit(MINUTE)).cast("bigint"))
    order = Window.partitionBy("_day").orderBy("tick")

    def last(col: str, n: int) -> Column:
        """Sum over the last ``n`` ticks (the grid is dense, so rows are minutes)."""
        return F.sum(col).over(order.rowsBetween(-(n - 1), 0))

    sums = {"n429": 5, "n401": 5, "preds": 60, **{f"h{i}": 5 for i in range(len(LATENCY_BOUNDS))}}
    g = parts.select("tick", "_day", "_halo", "_age", *[last(c, n).alias(f"w_{c}") for c, n in sums.items()])
    hist = [F.col(f"w_h{i}") for i in range(len(LATENCY_BOUNDS))]
    cond = g.select(
        "tick",
        "_day",
        "_halo",
        "_age",
        (F.col("w_n429") > 10).cast("int").alias("rate_limited"),
        (F.col("w_n401") > 5).cast("int").alias("auth_failures"),
        F.coalesce(interpolated_quantile(hist, LATENCY_BOUNDS, 0.95) > 1.0, F.lit(False)).cast("int").alias("slow_p95"),
        (F.col("w_preds") == 0).cast("int").alias("no_predictions"),
    )
    held = cond.select(
        "tick",
        "_halo",
        *[((F.col("_age") >= d) & (last(r, d + 1) == d + 1)).alias(r) for r, d in RULES],
    ).where(~F.col("_halo"))
    long = held.select(
        "tick",
        F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.col(r).alias("firing")) for r, _ in RULES])).alias("x"),
    ).select("tick", "x.rule", "x.firing")
    # Run edges: a tick whose firing state differs from the minute before.
    by_rule = Window.partitionBy("rule").orderBy("tick")
    prev = F.coalesce(F.lag("firing").over(by_rule), F.lit(False))
    edges = long.withColumns({"_start": F.col("firing") & ~prev, "_end": ~F.col("firing") & prev}).where(
        F.col("_start") | F.col("_end")
    )
    # Starts and ends alternate, so a run's end is the next edge after its start.
    edges = edges.withColumn("resolved_at", F.lead("tick").over(by_rule))
    return edges.where("_start").select("rule", F.col("tick").alias("fired_at"), "resolved_at")
