"""Byte-balanced shards by Karmarkar-Karp differencing.

Equal texts form one indivisible group, so copies always land in one shard. The
groups' byte sums are partitioned by differencing: the two partial partitions
with the largest spread are combined with their shards in opposite order until
one partition is left. Small groups are first summed into a fixed number of
bundles, which bounds what is partitioned in one place at any corpus size;
groups above a bundle's share stay items of their own.

Rows: a null text counts as an empty one and is grouped with the empty texts;
null or repeated doc_ids are sharded like any other row; an empty table gives an
empty result; further columns are ignored.
"""

from __future__ import annotations

import heapq
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from alertcast.llm.staging import staged

BUNDLES_PER_SHARD = 1000
SLOT_PARTS = 1024


def difference(sizes: list[int], shards: int) -> list[int]:
    """The shard of each item, by repeated differencing of partial partitions."""
    order = count()
    heap = []
    for item, size in enumerate(sizes):
        sums = [0] * (shards - 1) + [size]
        heap.append((-size, next(order), sums, [[] for _ in range(shards - 1)] + [[item]]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, _, sums, items = heapq.heappop(heap)
        _, _, other_sums, other_items = heapq.heappop(heap)
        joined = []
        for total, own, other_total, others in zip(
            sums, items, reversed(other_sums), reversed(other_items), strict=True
        ):
            more, fewer = (own, others) if len(own) >= len(others) else (others, own)
            more.extend(fewer)
            joined.append((total + other_total, more))
        joined.sort(key=lambda pair: pair[0])
        sums, items = [total for total, _ in joined], [members for _, members in joined]
        heapq.heappush(heap, (sums[0] - sums[-1], next(order), sums, items))
    shard_of = [0] * len(sizes)
    for shard, members in enumerate(heap[0][3] if heap else []):
        for item in members:
            shard_of[item] = shard
    return shard_of


def balanced_shards(docs: DataFrame, shards: int = 8) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot.

    ``size`` is the text's UTF-8 length plus one; ``slot`` numbers the rows of a
    shard from 0 without gaps.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = staged(
        docs.select(
            "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("content"),
        ),
        "text-sizes",
    )
    group = ["content", "text_crc32", "size"]
    groups = rows.groupBy(*group).agg(F.sum("size").alias("bytes"))
    total = groups.agg(F.sum("bytes")).first()[0] or 0
    bundles = shards * BUNDLES_PER_SHARD
    large = F.col("bytes") * bundles > total * 4
    items = groups.select(
        *group, "bytes",
        F.when(large, F.struct(*group)).alias("alone"),
        F.when(~large, F.pmod(F.xxhash64(*group), F.lit(bundles))).alias("bundle"),
    )
    sums = items.groupBy("alone", "bundle").agg(F.sum("bytes").alias("bytes")).orderBy("alone", "bundle").collect()
    placed = spark.createDataFrame(
        [(row.alone, row.bundle, shard) for row, shard in zip(sums, difference([row.bytes for row in sums], shards), strict=True)],
        "alone struct<content: long, text_crc32: long, size: long>, bundle long, shard int",
    )
    alone = placed.where("alone IS NOT NULL").select("alone.*", F.col("shard").alias("own_shard"))
    bundled = placed.where("bundle IS NOT NULL").select("bundle", F.col("shard").alias("bundle_shard"))
    sharded = (
        rows.withColumn("bundle", F.pmod(F.xxhash64(*group), F.lit(bundles)))
        .join(F.broadcast(alone), group, "left").join(F.broadcast(bundled), "bundle", "left")
        .withColumn("shard", F.coalesce("own_shard", "bundle_shard"))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "content"), F.lit(SLOT_PARTS)))
    )
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sharded.groupBy("shard", "part").agg(F.count("*").alias("n")).select(
        "shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_slot")
    )
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "content"))
    return (
        sharded.withColumn("place", within - 1).join(F.broadcast(offsets), ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"))
    )
