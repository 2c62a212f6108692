"""Exactly-once incremental jobs over arriving files.

A stream is processed with ``foreachBatch`` under a checkpoint and the
``availableNow`` trigger. Every micro-batch writes its outputs to folders
named by its batch id in overwrite mode, so a batch replayed after a failure
replaces its own output instead of adding to it. Late rows are never dropped:
a batch either emits mergeable partial results (counts of distinct keys,
minima, flags) or recomputes the keys it touched, and a read-time view keeps,
per key, the output of the latest batch that produced it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_stream(spark: SparkSession, source_dir: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``source_dir``; all that have arrived form one micro-batch unless limited."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def run_available(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint_dir: str) -> None:
    """Process everything that has arrived, then stop; resumes from the checkpoint."""
    query = (
        stream.writeStream.foreachBatch(process)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def write_batch(df: DataFrame, folder: str, batch_id: int, by: str | None = None) -> None:
    """Write one micro-batch's output under ``batch_id=<n>``, replacing a replay.

    With ``by``, rows lie in one folder per value of that column, so later batches
    read only the values they need.
    """
    writer = df.hint("rebalance", F.col(by)).write.partitionBy(by) if by else df.write
    writer.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def folder_exists(spark: SparkSession, folder: str) -> bool:
    """Whether earlier batches have written ``folder``; failures to look are errors."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)


def read_batches(spark: SparkSession, folder: str, schema: StructType | str | None = None) -> DataFrame:
    """All batch outputs with their ``batch_id``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("basePath", folder).parquet(folder)


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch that wrote each key (older outputs are superseded)."""
    newest = F.max("batch_id").over(Window.partitionBy(*keys))
    return df.withColumn("_newest", newest).where(F.col("batch_id") == F.col("_newest")).drop("_newest")
