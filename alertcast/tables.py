"""Explicit schemas of the input tables and a pruning-friendly reader.

Every reader passes a schema, so no job infers types from the data and a
projection after the read reaches the Parquet scan as a narrow ``ReadSchema``.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AREAS = StructType(
    [
        StructField("area_uid", IntegerType()),
        StructField("title", StringType()),
        StructField("latin_name", StringType()),
        StructField("kind", StringType()),
    ]
)

ALERT_ROWS = StructType(
    [
        StructField("row_id", LongType()),
        StructField("timestamp", StringType()),
        StructField("region", StringType()),
        StructField("location", StringType()),
        StructField("alert_type", StringType()),
        StructField("source_file", StringType()),
        StructField("loaded_at", TimestampType()),
        StructField("note", StringType()),
    ]
)

FEED_PAYLOADS = StructType(
    [
        StructField("payload_id", LongType()),
        StructField("fetched_at", TimestampType()),
        StructField("endpoint", StringType()),
        StructField("area_uid", IntegerType()),
        StructField("period", StringType()),
        StructField("http_status", IntegerType()),
        StructField("attempt", IntegerType()),
        StructField("body", StringType()),
    ]
)

REQUEST_LOG = StructType(
    [
        StructField("request_id", LongType()),
        StructField("ts", TimestampType()),
        StructField("method", StringType()),
        StructField("path", StringType()),
        StructField("status", IntegerType()),
        StructField("latency_s", DoubleType()),
        StructField("forwarded_for", StringType()),
        StructField("remote_host", StringType()),
        StructField("model_name", StringType()),
        StructField("n_predictions", IntegerType()),
    ]
)

MODEL_VERSIONS = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", StringType()),
        StructField("created_at_utc", TimestampType()),
        StructField("metrics", MapType(StringType(), DoubleType())),
        StructField("feature_columns", ArrayType(StringType())),
        StructField("metadata", MapType(StringType(), StringType())),
    ]
)

MODEL_PROMOTIONS = StructType(
    [
        StructField("promotion_id", LongType()),
        StructField("model_name", StringType()),
        StructField("version", StringType()),
        StructField("promoted_at", TimestampType()),
        StructField("action", StringType()),
    ]
)

SCORING_ROWS = StructType(
    [
        StructField("score_id", LongType()),
        StructField("batch_id", LongType()),
        StructField("submitted_at", TimestampType()),
        StructField("model_name", StringType()),
        StructField("region", StringType()),
        StructField("features", MapType(StringType(), DoubleType())),
    ]
)

FEATURE_BASELINES = StructType(
    [
        StructField("series", StringType()),
        StructField("feature", StringType()),
        StructField("mean", DoubleType()),
        StructField("stored_at", TimestampType()),
    ]
)

MODEL_ARTIFACTS = StructType(
    [
        StructField("model_name", StringType()),
        StructField("version", StringType()),
        StructField("intercept", DoubleType()),
        StructField("weights", ArrayType(DoubleType())),
        StructField(
            "nodes",
            ArrayType(
                StructType(
                    [
                        StructField("tree", IntegerType()),
                        StructField("node", IntegerType()),
                        StructField("split_on", StringType()),
                        StructField("threshold", DoubleType()),
                        StructField("value", DoubleType()),
                    ]
                )
            ),
        ),
    ]
)

SCHEMAS: dict[str, StructType] = {
    "areas": AREAS,
    "alert_rows": ALERT_ROWS,
    "feed_payloads": FEED_PAYLOADS,
    "request_log": REQUEST_LOG,
    "model_versions": MODEL_VERSIONS,
    "model_promotions": MODEL_PROMOTIONS,
    "scoring_rows": SCORING_ROWS,
    "feature_baselines": FEATURE_BASELINES,
    "model_artifacts": MODEL_ARTIFACTS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset per table) under ``tables_dir``."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_if_present(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet folder that earlier runs may not have written yet.

    Only a missing path is an empty table; any other failure to read is an error.
    """
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
