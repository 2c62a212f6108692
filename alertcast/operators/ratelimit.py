"""Replay of the per-client sliding-window rate limiter over a request log.

A request is admitted when fewer than ``limit`` earlier *admitted* requests
of the same client lie within the last ``window_seconds`` (an entry expires at
age exactly ``window_seconds``); denied requests take no slot. Decisions
depend on order, so each client's requests are scanned in ``(ts, request_id)``
order, but a gap of at least one window empties the limiter state. The scan
therefore runs per *burst* (a maximal run of one client's requests without
such a gap): bursts are independent, so a hot client's traffic spreads over
many groups instead of one task. Burst boundaries themselves are found with
windows partitioned by client and time chunk, never by client alone.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StringType, StructField, StructType

DECISION_SCHEMA = StructType(
    [
        StructField("request_id", LongType()),
        StructField("client_key", StringType()),
        StructField("_us", LongType()),
        StructField("allowed", BooleanType()),
        StructField("remaining", IntegerType()),
        StructField("retry_after", IntegerType()),
    ]
)


def _decide_partitions(limit: int, window_micros: int):
    """Scan a partition sorted by (client, burst, time, id); state resets per burst.

    Rows flagged ``_seed`` are requests admitted before the replayed range: they
    only fill the limiter state and are not emitted.
    """

    def run(batches):
        admitted: deque[int] = deque()
        current = None
        for pdf in batches:
            n = len(pdf)
            allowed = np.zeros(n, dtype=bool)
            remaining = np.zeros(n, dtype=np.int32)
            retry = np.zeros(n, dtype=np.int32)
            clients = pdf["client_key"].to_numpy()
            bursts = pdf["burst_start"].to_numpy()
            times = pdf["_us"].to_numpy()
            seeds = pdf["_seed"].to_numpy() if "_seed" in pdf else np.zeros(n, dtype=bool)
            for i in range(n):
                key = (clients[i], bursts[i])
                if key != current:
                    current = key
                    admitted.clear()
                t = int(times[i])
                while admitted and t - admitted[0] >= window_micros:
                    admitted.popleft()
                if seeds[i]:
                    admitted.append(t)
                    continue
                if len(admitted) < limit:
                    admitted.append(t)
                    allowed[i] = True
                    remaining[i] = limit - len(admitted)
                else:
                    retry[i] = max(1, (window_micros - (t - admitted[0])) // 1_000_000 + 1)
            out = pd.DataFrame(
                {
                    "request_id": pdf["request_id"].to_numpy(),
                    "client_key": clients,
                    "_us": times,
                    "allowed": allowed,
                    "remaining": remaining,
                    "retry_after": retry,
                }
            )
            yield out[~seeds] if seeds.any() else out

    return run


def assign_bursts(keyed: DataFrame, window_seconds: int = 60, chunk_seconds: int = 3600) -> DataFrame:
    """Add ``burst_start``: the time of the first request of the burst holding each request.

    A request opens a burst when the client's previous request is at least one
    window earlier (or absent). Previous requests are found within (client,
    chunk) windows; the first request of a chunk looks at the last request of
    the client's previous non-empty chunk through one small per-chunk table.
    """
    w_us = window_seconds * 1_000_000
    c_us = chunk_seconds * 1_000_000
    df = keyed.withColumn("_us", F.unix_micros("ts")).withColumn("_chunk", F.floor(F.col("_us") / c_us))
    within = Window.partitionBy("client_key", "_chunk").orderBy("_us", "request_id")
    # Latest burst opened at or before each request by a gap inside its chunk.
    df = df.withColumn("_opened", F.when(F.col("_us") - F.lag("_us").over(within) >= w_us, F.col("_us")))
    df = df.withColumn("_opened", F.max("_opened").over(within.rowsBetween(Window.unboundedPreceding, 0)))
    # Requests before the first such gap belong to the burst that the chunk's first request opens or continues.
    chunks = df.groupBy("client_key", "_chunk").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.max("_opened").alias("_opened_last")
    )
    by_chunk = Window.partitionBy("client_key").orderBy("_chunk")
    gap = F.col("_first") - F.lag("_last").over(by_chunk)
    chunks = chunks.withColumn("_entry", F.when(gap.isNull() | (gap >= w_us), F.col("_first")))
    chunks = chunks.withColumn("_open_max", F.coalesce("_opened_last", "_entry"))
    before = F.max("_open_max").over(by_chunk.rowsBetween(Window.unboundedPreceding, -1))
    chunks = chunks.select("client_key", "_chunk", F.coalesce("_entry", before).alias("_entry"))
    df = df.join(chunks, ["client_key", "_chunk"])
    return df.withColumn("burst_start", F.coalesce("_opened", "_entry")).drop("_chunk", "_opened", "_entry")


def _decided(ordered: DataFrame, limit: int, window_seconds: int) -> DataFrame:
    """Run the scan. Times cross to Python as microseconds, so no session zone can shift them."""
    decided = ordered.mapInPandas(_decide_partitions(limit, window_seconds * 1_000_000), DECISION_SCHEMA)
    return decided.select(
        "request_id", "client_key", F.timestamp_micros("_us").alias("ts"), "allowed", "remaining", "retry_after"
    )


def rate_limit_decisions(keyed: DataFrame, limit: int = 60, window_seconds: int = 60) -> DataFrame:
    """Replay the limiter over ``request_id, ts, client_key`` rows (exempt rows removed first).

    Output: ``request_id, client_key, ts, allowed, remaining, retry_after``.
    """
    bursts = assign_bursts(keyed.select("request_id", "ts", "client_key"), window_seconds)
    ordered = bursts.repartition("client_key", "burst_start").sortWithinPartitions(
        "client_key", "burst_start", "_us", "request_id"
    )
    return _decided(ordered.select("request_id", "client_key", "burst_start", "_us"), limit, window_seconds)


def rate_limit_decisions_seeded(rows: DataFrame, limit: int = 60, window_seconds: int = 60) -> DataFrame:
    """Replay with a known starting state: rows with ``_seed`` true are requests
    admitted just before the replayed range; they are not decided again."""
    bursts = assign_bursts(rows.select("request_id", "ts", "client_key", "_seed"), window_seconds)
    ordered = bursts.repartition("client_key", "burst_start").sortWithinPartitions(
        "client_key", "burst_start", "_us", "request_id"
    )
    return _decided(ordered.select("request_id", "client_key", "burst_start", "_us", "_seed"), limit, window_seconds)


def throttled_clients(decisions: DataFrame, top: int = 20) -> DataFrame:
    """Clients most often denied: the top ``top`` by denials, ties by key."""
    per = decisions.groupBy("client_key").agg(
        F.count("*").alias("requests"), F.count_if(~F.col("allowed")).cast("bigint").alias("denied")
    )
    per = per.where(F.col("denied") > 0).withColumn("denial_rate", F.col("denied") / F.col("requests"))
    ranked = per.orderBy(F.desc("denied"), F.asc("client_key")).limit(top)
    w = Window.orderBy(F.desc("denied"), F.asc("client_key"))
    return ranked.withColumn("rank", F.row_number().over(w)).select(
        "rank", "client_key", "requests", "denied", "denial_rate"
    )
