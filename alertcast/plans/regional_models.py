"""A boosted-tree forecaster for every region, fitted side by side and registered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from alertcast.operators.boosting import leafwise_params, stored_trees
from alertcast.plans import alerts, forecasting, monitoring
from alertcast.session import ship_package
from alertcast.tables import MODEL_ARTIFACTS
from alertcast.workspace import fresh_dir

MIN_ROWS = 5
PREFIX = "gbt_region_"
TREES = StructType([MODEL_ARTIFACTS["intercept"], MODEL_ARTIFACTS["nodes"]])


def fit_regional_models_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Fit, store and promote one model per region with at least five complete hours.

    Regions are told apart by their exact spelling. The first four fifths of a region's
    hours train its trees and the others give its errors. The trees are written to
    ``fits`` under ``out_dir`` (a new folder unless given). A region whose fit fails stands
    there with its ``failure``, keeps the model it had, and is not returned.
    """
    ship_package(spark)
    out_dir = out_dir or fresh_dir(spark, "regional-models")
    matrix = alerts.regional_feature_matrix(spark, tables_dir)
    long_enough = matrix.groupBy("region").count().where(F.col("count") >= MIN_ROWS)
    params = leafwise_params(100, 0.1, 31, 20, forecasting.SEED)
    fits = forecasting.fit_boosters(matrix.join(long_enough, "region", "left_semi"), ["region"], params, strict=False)
    fits.withColumn("model_name", F.concat(F.lit(PREFIX), "region")).write.parquet(f"{out_dir}/fits")
    fitted = spark.read.parquet(f"{out_dir}/fits").where("failure IS NULL")

    errors = F.create_map(*[x for name in ("mae", "rmse", "mape") for x in (F.lit(name), F.col(name))])
    about = {"series": F.col("region"), "target_column": F.lit(forecasting.TARGET), "tuned": F.lit("false"), "artifact_path": F.lit(f"{out_dir}/fits")}
    version = monitoring.working_registry(spark, tables_dir).register_all(
        fitted.withColumn("trees", F.udf(stored_trees, TREES, useArrow=False)("model_json")).select(
            "model_name", errors.alias("metrics"), F.array(*map(F.lit, forecasting.FEATURES)).alias("feature_columns"),
            F.create_map(*[x for key, value in about.items() for x in (F.lit(key), value)]).alias("metadata"),
            "trees.intercept", F.array().cast("array<double>").alias("weights"), "trees.nodes",
        )
    )
    return fitted.select("region", "model_name", F.lit(version).alias("version"), "n_train", "n_holdout", "mae", "rmse", "mape")
