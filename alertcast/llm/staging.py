"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import operator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from alertcast.workspace import fresh_dir

BROADCAST_IDS = 1_000_000
FEW_ARRAYS = 8
BITMAP_BITS = 1 << 15
BITMAPS = 1 << 12


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to a new shared folder and read it from there.

    What follows neither recomputes ``df`` nor depends on the executors that
    made it.
    """
    path = fresh_dir(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def rows_with(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """The rows of ``df`` whose ``key`` is among the distinct ``ids``.

    Up to ``BROADCAST_IDS`` ids are sent to every executor, which spares a shuffle of
    all rows; more are joined by one.
    """
    ids = staged(ids, "ids")
    return df.join(F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids, key, "left_semi")


def split_by_keys(df: DataFrame, keys: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Two parts of ``df`` without a shuffle: rows whose hashed ``key`` may be among ``keys``, and rows whose is not.

    Every executor gets one bit per hash instead of the keys, 16 MB at most. Few other rows share a bit with one
    of the ``keys`` (4 in 100 at five million keys); a join of the first part tells them apart.
    """
    place = F.pmod(F.col(key), F.lit(BITMAPS * BITMAP_BITS))
    bit = place % BITMAP_BITS
    bitmaps = staged(
        keys.groupBy(F.floor(place / BITMAP_BITS).alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits")), "bitmaps"
    )
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = (F.floor(place / BITMAP_BITS) == F.col("bitmap")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return df.join(F.broadcast(bitmaps), is_set, "left_semi"), df.join(F.broadcast(bitmaps), is_set, "left_anti")


def summed(parts: DataFrame, dtype: type) -> np.ndarray:
    """Sum of equally long arrays packed in a binary column; 0 without rows.

    Each task makes and adds up the arrays of several partitions, so that what is sent
    follows the cores and not the number of partitions. A few sums are added on the driver, more in a tree of tasks.
    """
    tasks = max(parts.sparkSession.sparkContext.defaultParallelism, FEW_ARRAYS)
    arrays = parts.coalesce(tasks).rdd.map(lambda row: np.frombuffer(row[0], dtype))
    if arrays.getNumPartitions() <= FEW_ARRAYS:
        return arrays.fold(0, operator.add)
    return arrays.treeAggregate(0, operator.add, operator.add, depth=3)
