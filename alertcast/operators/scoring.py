"""Scoring feature rows with the model version current when they were submitted.

Version resolution is an as-of join: each promotion is valid from its
``promoted_at`` until the model's next promotion. Validity intervals are cut
into days and joined on ``(model_name, day)``, so rows of a hot model spread
over as many join keys as there are days and each row meets only the one or
two intervals of its own day. Stored models, linear or trees, become one row per
version that is joined to the request rows and evaluated there with array
functions; boosted-tree documents are scored in Arrow batches.
"""

import json

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from alertcast.functions.time import MICROS_PER_DAY
from alertcast.operators.boosting import booster_from_json
from alertcast.operators.registry import distinct_versions

UNKNOWN_MODEL = "unknown_model"
EMPTY = "empty"
MISSING_FEATURE = "missing_feature"
NO_ARTIFACT = "no_artifact"
OK = "ok"


def _day(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("bigint")


def promotion_intervals(promotions: DataFrame) -> DataFrame:
    """``model_name, version, valid_from, valid_to`` (exclusive end; open for the last)."""
    w = Window.partitionBy("model_name").orderBy("promoted_at", "promotion_id")
    nxt = F.lead("promoted_at").over(w)
    return promotions.select(
        "model_name",
        "version",
        "promotion_id",
        F.col("promoted_at").alias("valid_from"),
        nxt.alias("valid_to"),
    )


def resolve_versions(rows: DataFrame, promotions: DataFrame, ts_col: str = "submitted_at") -> DataFrame:
    """Add ``version``: the promotion in force at ``ts_col`` for the row's model
    (latest ``promoted_at`` not after it, ties to the larger promotion id)."""
    iv = promotion_intervals(promotions)
    # Equal promotion times: only the larger id is in force from that instant.
    iv = iv.where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from")))
    days = iv.withColumn("_from_day", _day(F.col("valid_from"))).withColumn(
        "_to_day", F.coalesce(_day(F.col("valid_to")), F.lit(None).cast("bigint"))
    )
    # Open intervals cover every day up to the latest row day.
    last_day = rows.agg(F.max(_day(F.col(ts_col))).alias("_last")).withColumn("_one", F.lit(1))
    days = days.withColumn("_one", F.lit(1)).join(F.broadcast(last_day), "_one").drop("_one")
    days = days.withColumn("_end_day", F.coalesce(F.col("_to_day"), F.greatest(F.col("_last"), F.col("_from_day"))))
    days = days.withColumn("_d", F.explode(F.sequence(F.col("_from_day"), F.col("_end_day"))))
    keyed = rows.withColumn("_d", _day(F.col(ts_col)))
    cond = (
        (keyed["model_name"] == days["model_name"])
        & (keyed["_d"] == days["_d"])
        & (days["valid_from"] <= keyed[ts_col])
        & (days["valid_to"].isNull() | (keyed[ts_col] < days["valid_to"]))
    )
    joined = keyed.join(days.select("model_name", "_d", "valid_from", "valid_to", F.col("version").alias("_v")), cond, "left")
    return joined.select(*[keyed[c] for c in rows.columns], F.col("_v").alias("version"))


def check_rows(rows: DataFrame, promotions: DataFrame, versions: DataFrame) -> DataFrame:
    """Resolve versions and validate each row's feature map against the version's
    ordered inputs: ``version, status, missing, feature_columns, batch_ok``."""
    stored = distinct_versions(versions).select("model_name", F.col("version").alias("_sv"), "feature_columns")
    resolved = resolve_versions(rows, promotions)
    joined = resolved.join(
        stored, (resolved["model_name"] == stored["model_name"]) & (resolved["version"] == stored["_sv"]), "left"
    ).select(*[resolved[c] for c in resolved.columns], stored["_sv"], stored["feature_columns"])
    version = F.when(F.col("_sv").isNotNull(), F.col("version"))
    feats = F.col("features")
    absent = F.filter(F.col("feature_columns"), lambda f: F.try_element_at(feats, f).isNull())
    missing = F.when(F.col("_sv").isNull(), F.array().cast("array<string>")).when(
        feats.isNull(), F.col("feature_columns")
    ).otherwise(absent)
    status = (
        F.when(F.col("_sv").isNull(), F.lit(UNKNOWN_MODEL))
        .when(feats.isNull() | (F.size(F.map_keys(feats)) == 0), F.lit(EMPTY))
        .when(F.size(absent) > 0, F.lit(MISSING_FEATURE))
        .otherwise(F.lit(OK))
    )
    checked = joined.withColumns({"version": version, "status": status, "missing": missing}).drop("_sv")
    batch_ok = F.min((F.col("status") == OK).cast("int")).over(Window.partitionBy("batch_id")) == 1
    return checked.withColumn("batch_ok", batch_ok)


def scoring_models(artifacts: DataFrame) -> DataFrame:
    """``model_name, version, intercept, weights, leaves`` from stored artifacts.

    Each leaf comes with its value and the path of tests that leads to it from
    the root, so a row falls on the one leaf per tree whose tests all agree with
    it. Leaves that no path from the root reaches are left out. Repeated
    artifacts count once.
    """
    key = ["model_name", "version"]
    stored = artifacts.dropDuplicates(key)
    nodes = stored.select(*key, F.explode("nodes").alias("n")).select(*key, "n.*")
    below_root = F.expr(
        "filter(transform(sequence(0, length(bin(node)) - 1), k -> shiftright(node, k)), child -> child > 1)"
    )
    steps = (
        nodes.where("split_on IS NULL")
        .withColumn("depth", F.size(below_root))
        .select(*key, "tree", "node", "value", "depth", F.explode_outer(below_root).alias("child"))
        .withColumn("parent", F.shiftright("child", 1))
    )
    splits = nodes.where("split_on IS NOT NULL").select(*key, "tree", F.col("node").alias("parent"), "split_on", "threshold")
    step = F.struct("split_on", "threshold", (F.col("child") % 2 == 0).alias("below"))
    leaves = (
        steps.join(splits, [*key, "tree", "parent"], "left")
        .groupBy(*key, "tree", "node", "value", "depth")
        .agg(F.collect_list(F.when(F.col("split_on").isNotNull(), step)).alias("path"))
        .where(F.size("path") == F.col("depth"))
        .groupBy(*key)
        .agg(F.collect_list(F.struct("value", "path")).alias("leaves"))
    )
    return stored.select(*key, "intercept", "weights").join(leaves, key, "left")


def model_output(features: Column) -> Column:
    """Output of the model in ``feature_columns, intercept, weights, leaves`` for a map of inputs."""

    def add(total: Column, x: Column) -> Column:
        return total + x

    def reached(leaf: Column) -> Column:
        def agrees(step: Column) -> Column:
            # NaN sorts above every number, so it is below no threshold.
            below = F.try_element_at(features, step["split_on"]) < step["threshold"]
            return F.coalesce(below, F.lit(False)) == step["below"]

        return F.forall(leaf["path"], agrees)

    terms = F.zip_with(
        F.slice("feature_columns", 1, F.size("weights")), "weights", lambda name, w: F.try_element_at(features, name) * w
    )
    values = F.transform(F.filter("leaves", reached), lambda leaf: leaf["value"])
    trees = F.coalesce(F.aggregate(values, F.lit(0.0), add), F.lit(0.0))
    return F.col("intercept") + F.aggregate(terms, F.lit(0.0), add) + trees


def predict_rows(checked: DataFrame, models: DataFrame) -> DataFrame:
    """Add ``has_model`` and, for rows of ok batches whose version has a stored model, ``prediction``."""
    key = ["model_name", "version"]
    joined = checked.join(models.withColumn("has_model", F.lit(True)), key, "left")
    prediction = F.when(F.col("batch_ok") & F.col("has_model"), model_output(F.col("features")))
    return joined.withColumns(
        {"prediction": prediction, "has_model": F.coalesce("has_model", F.lit(False))}
    ).drop("intercept", "weights", "leaves")


def booster_predictions(df: DataFrame, model_json: str) -> Column:
    """Prediction column of a serialised boosted-tree model over its input columns."""
    features = json.loads(model_json)["features"]

    @F.pandas_udf("double")
    def predict(x: pd.DataFrame) -> pd.Series:
        model, order = booster_from_json(model_json)
        return pd.Series(model.predict(x[order].to_numpy(dtype=float)))

    return predict(F.struct(*[F.col(c).cast("double").alias(c) for c in features]))
