"""Every stored version of the global models, scored on the same recent hours."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertcast.functions.metrics import regression_metrics
from alertcast.operators import features as fe
from alertcast.operators import registry as reg
from alertcast.operators import scoring
from alertcast.operators.models import spread
from alertcast.plans import alerts, forecasting, monitoring
from alertcast.workspace import fresh_dir

KEY = ["model_name", "version"]
BLOCKS = 16
TARGET, FEATURES = forecasting.TARGET, forecasting.FEATURES


def candidates(versions: DataFrame, artifacts: DataFrame) -> DataFrame:
    """Stored global models that need no input besides the feature matrix's."""
    known = F.array(*map(F.lit, FEATURES))
    stored = reg.distinct_versions(versions).where(F.col("model_name").endswith("_global")).select(*KEY, "feature_columns")
    tests = F.transform("leaves", lambda leaf: F.transform(F.coalesce(leaf["path"], F.array()), lambda step: step["split_on"]))
    needed = F.concat(F.coalesce("feature_columns", F.array()), F.coalesce(F.flatten(tests), F.array()))
    return stored.join(scoring.scoring_models(artifacts), KEY).where(F.size(F.array_except(needed, known)) == 0)


def holdout_errors(models: DataFrame, holdout: DataFrame) -> DataFrame:
    """model_name, version, n, mae, rmse, mape over all holdout hours; models with an output that is no finite number are left out.

    The holdout has one row per hour, so it is bounded by the time range and broadcast
    to the models. Each model meets it in blocks, which different tasks score.
    """
    inputs = F.create_map(*[x for name in FEATURES for x in (F.lit(name), F.col(name).cast("double"))])
    block = F.pmod(F.xxhash64(TARGET, *FEATURES), F.lit(BLOCKS)).cast("int")
    hours = holdout.select(F.col(TARGET).alias("actual"), inputs.alias("features"), block.alias("block"))
    by_block = models.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(BLOCKS - 1))))
    scored = spread(by_block, [*KEY, "block"]).join(F.broadcast(hours), "block").select(*KEY, "actual", scoring.model_output(F.col("features")).alias("prediction"))
    # Behind a shuffle each prediction is computed once, not for every measure that uses it.
    scored = scored.repartition(*KEY)
    # Infinity times 0 and NaN times 0 are NaN, every other number gives 0.
    unusable = F.count_if(~F.coalesce(F.col("prediction") * 0 == 0, F.lit(False))).alias("unusable")
    return regression_metrics(scored, KEY, extra=[unusable]).where("unusable = 0").drop("unusable")


def compare_versions_on_holdout_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank each global model's versions by their error on the newest fifth of the hours.

    Shows whether the current version is still the best, and which one to roll back
    to. Writes the table as a JSON ``report`` under ``out_dir`` (a new folder unless given).
    """
    out_dir = out_dir or fresh_dir(spark, "version-comparison")
    split = fe.chronological_split(alerts.global_feature_matrix(spark, tables_dir), test_size=forecasting.TEST_SIZE)
    split.where("NOT is_train").select("bucket", TARGET, *FEATURES).write.parquet(f"{out_dir}/holdout")
    holdout = spark.read.parquet(f"{out_dir}/holdout")
    if holdout.isEmpty():
        raise ValueError("There are no hours to compare versions on")
    versions = monitoring.versions(spark, tables_dir)
    errors = holdout_errors(candidates(versions, monitoring.artifacts(spark, tables_dir)), holdout)
    current = reg.current_promotions(monitoring.promotions(spark, tables_dir)).select("model_name", "current_version")
    best_first = Window.partitionBy("model_name").orderBy("mae", F.desc("version"))
    ranked = errors.join(current, "model_name", "left").select(
        *KEY, "n", "mae", "rmse", "mape", F.row_number().over(best_first).alias("rank"),
        F.coalesce(F.col("version") == F.col("current_version"), F.lit(False)).alias("is_current"),
    )
    ranked.write.parquet(f"{out_dir}/comparison")
    result = spark.read.parquet(f"{out_dir}/comparison")
    result.coalesce(1).write.json(f"{out_dir}/report")
    return result
