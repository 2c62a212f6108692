"""Model version table: normalised metrics, version history, current version
resolution from an append-only promotion log, rollback and registration.

A registry is three append-only Parquet tables, ``versions``, ``promotions`` and
``artifacts``, the fitted models as numbers. :class:`ModelRegistry` reads an optional base copy of each
(an existing log) together with whatever it has appended under its own
folder, so a job can extend a read-only log without rewriting it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from alertcast.functions.metrics import fixed, relative_change
from alertcast.tables import MODEL_ARTIFACTS, MODEL_PROMOTIONS, MODEL_VERSIONS, read_if_present
from alertcast.workspace import claim

METRICS = ("mae", "rmse", "mape")


def distinct_versions(versions: DataFrame) -> DataFrame:
    """One row per (model_name, version); repeated rows are exact copies."""
    return versions.dropDuplicates(["model_name", "version"])


def normalize_metrics(versions: DataFrame) -> DataFrame:
    """``model_name, version, tuned, mae, rmse, mape`` from plain or tuned metric maps.

    Tuned maps (holding ``best_mae``) give ``best_*`` values; RMSE falls back to
    ``best_mae`` and MAPE to 0. Plain maps give their own keys, NULL when absent.
    """
    m = F.col("metrics")
    tuned = F.map_contains_key(m, "best_mae")

    def key(k: str) -> Column:
        return F.try_element_at(m, F.lit(k))

    return distinct_versions(versions).select(
        "model_name",
        "version",
        tuned.alias("tuned"),
        F.when(tuned, key("best_mae")).otherwise(key("mae")).alias("mae"),
        F.when(tuned, F.coalesce(key("best_rmse"), key("best_mae"))).otherwise(key("rmse")).alias("rmse"),
        F.when(tuned, F.coalesce(key("best_mape"), F.lit(0.0))).otherwise(key("mape")).alias("mape"),
    )


def version_history(versions: DataFrame) -> DataFrame:
    """Versions newest first per model, with rank, predecessor and version count."""
    v = distinct_versions(versions).select("model_name", "version", "created_at_utc")
    newest_first = Window.partitionBy("model_name").orderBy(F.desc("version"))
    return v.select(
        "model_name",
        "version",
        F.row_number().over(newest_first).alias("rank"),
        F.lead("version").over(newest_first).alias("previous_version"),
        F.count("*").over(Window.partitionBy("model_name")).alias("n_versions"),
        "created_at_utc",
    )


def current_promotions(promotions: DataFrame, as_of: Column | None = None) -> DataFrame:
    """The promotion in force per model: latest ``promoted_at``, ties to the larger id."""
    chosen = F.max_by(
        F.struct("version", "action", "promoted_at", "promotion_id"), F.struct("promoted_at", "promotion_id")
    )
    cur = promotions.groupBy("model_name").agg(chosen.alias("c"))
    return cur.select(
        "model_name",
        F.col("c.version").alias("current_version"),
        F.col("c.action").alias("action"),
        F.col("c.promoted_at").alias("promoted_at"),
    )


def current_versions(promotions: DataFrame, versions: DataFrame) -> DataFrame:
    """Current version per promoted model and whether that version is stored."""
    stored = distinct_versions(versions).select(
        "model_name", F.col("version").alias("current_version"), F.lit(True).alias("_stored")
    )
    cur = current_promotions(promotions)
    return cur.join(stored, ["model_name", "current_version"], "left").select(
        "model_name",
        "current_version",
        "action",
        "promoted_at",
        F.coalesce(F.col("_stored"), F.lit(False)).alias("version_known"),
    )


def registry_snapshot(versions: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per model: stored versions, newest, current, and whether a rollback is in force."""
    stats = distinct_versions(versions).groupBy("model_name").agg(
        F.count("*").alias("n_versions"), F.max("version").alias("newest_version")
    )
    known = current_versions(promotions, versions).select("model_name", "current_version", "version_known")
    out = stats.join(known, "model_name", "full_outer")
    return out.select(
        "model_name",
        F.coalesce(F.col("n_versions"), F.lit(0)).cast("bigint").alias("n_versions"),
        "newest_version",
        "current_version",
        F.coalesce(
            F.col("version_known") & (F.col("current_version") != F.col("newest_version")), F.lit(False)
        ).alias("rolled_back"),
    )


def consecutive_pairs(versions: DataFrame) -> DataFrame:
    """(model_name, version, previous_version) with both normalised metric sets."""
    hist = version_history(versions).where(F.col("previous_version").isNotNull())
    norm = normalize_metrics(versions)
    cur = norm.select("model_name", "version", *[F.col(m).alias(f"{m}_b") for m in METRICS])
    prev = norm.select(
        "model_name", F.col("version").alias("previous_version"), *[F.col(m).alias(f"{m}_a") for m in METRICS]
    )
    return hist.select("model_name", "version", "previous_version").join(cur, ["model_name", "version"]).join(
        prev, ["model_name", "previous_version"]
    )


def compare_metrics(a: Column, b: Column, label_a: Column, label_b: Column) -> dict[str, Column]:
    """A/B outcome on a lower-is-better metric: delta, relative delta, winner."""
    delta = b - a
    return {
        "delta": delta,
        "relative_delta": F.when(b == 0, delta).otherwise(delta / b),
        "winner": F.when(a < b, label_a).when(a > b, label_b).otherwise(F.lit("tie")),
    }


def compare_consecutive_versions(versions: DataFrame) -> DataFrame:
    """Every version against its immediate predecessor by normalised MAE."""
    pairs = consecutive_pairs(versions).where(F.col("mae_a").isNotNull() & F.col("mae_b").isNotNull())
    label_a = F.concat_ws("@", "model_name", "previous_version")
    label_b = F.concat_ws("@", "model_name", "version")
    cmp = compare_metrics(F.col("mae_a"), F.col("mae_b"), label_a, label_b)
    return pairs.select(
        "model_name",
        label_a.alias("label_a"),
        label_b.alias("label_b"),
        "mae_a",
        "mae_b",
        cmp["delta"].alias("delta"),
        cmp["relative_delta"].alias("relative_delta"),
        cmp["winner"].alias("winner"),
        F.lit("registry_metadata_ab").alias("source"),
    )


def degradation_alerts(versions: DataFrame, threshold: float = 0.15) -> DataFrame:
    """One row per version and metric whose value rose more than ``threshold`` over
    the predecessor, with a readable message."""
    pairs = consecutive_pairs(versions)
    long = pairs.select(
        "model_name",
        "version",
        "previous_version",
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(m).alias("metric"), F.col(f"{m}_a").alias("previous"), F.col(f"{m}_b").alias("current")
                    )
                    for m in METRICS
                ]
            )
        ).alias("x"),
    ).select("model_name", "version", "previous_version", "x.*")
    long = long.where(F.col("previous").isNotNull() & F.col("current").isNotNull()).withColumn(
        "relative_change", relative_change(F.col("previous"), F.col("current"))
    )
    alerts = long.where(F.col("relative_change") > F.lit(threshold)).withColumn("threshold", F.lit(threshold))
    return alerts.withColumn(
        "message",
        F.concat(
            F.upper("metric"),
            F.lit(" degraded: "),
            fixed(F.col("previous"), 4),
            F.lit(" -> "),
            fixed(F.col("current"), 4),
            F.lit(" (+"),
            fixed(F.col("relative_change") * 100, 1),
            F.lit("%)"),
        ),
    )


def monitoring_history(versions: DataFrame, threshold: float = 0.15) -> DataFrame:
    """One entry per version: predecessor, normalised metrics and degradation messages
    (in the order mae, rmse, mape; empty when none)."""
    hist = version_history(versions).select("model_name", "version", "previous_version")
    norm = normalize_metrics(versions).select(
        "model_name", "version", F.struct(*[F.col(m) for m in METRICS]).alias("metrics")
    )
    order = F.when(F.col("metric") == "mae", 0).when(F.col("metric") == "rmse", 1).otherwise(2)
    msgs = (
        degradation_alerts(versions, threshold)
        .groupBy("model_name", "version")
        .agg(F.sort_array(F.collect_list(F.struct(order.alias("o"), F.col("message").alias("m")))).alias("_msgs"))
        .select("model_name", "version", F.col("_msgs.m").alias("alerts"))
    )
    return (
        hist.join(norm, ["model_name", "version"])
        .join(msgs, ["model_name", "version"], "left")
        .select(
            "model_name",
            "version",
            "previous_version",
            "metrics",
            F.coalesce(F.col("alerts"), F.array().cast("array<string>")).alias("alerts"),
        )
    )


def version_stamp(now: dt.datetime | None = None) -> str:
    """UTC version stamp ``YYYYMMDDTHHMMSS.ffffffZ``; sorts as text in time order."""
    now = now or dt.datetime.now(dt.timezone.utc)
    return now.astimezone(dt.timezone.utc).strftime("%Y%m%dT%H%M%S.%fZ")


class ModelRegistry:
    """Append-only version and promotion tables under ``root``, optionally on top of
    existing (read-only) base tables."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base_versions: DataFrame | None = None,
        base_promotions: DataFrame | None = None,
        base_artifacts: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_versions = base_versions
        self.base_promotions = base_promotions
        self.base_artifacts = base_artifacts

    def _read(self, name: str, schema, base: DataFrame | None) -> DataFrame:
        own = read_if_present(self.spark, f"{self.root}/{name}", schema)
        return own if base is None else base.select(*schema.fieldNames()).unionByName(own)

    def versions(self) -> DataFrame:
        return self._read("versions", MODEL_VERSIONS, self.base_versions)

    def promotions(self) -> DataFrame:
        return self._read("promotions", MODEL_PROMOTIONS, self.base_promotions)

    def artifacts(self) -> DataFrame:
        return self._read("artifacts", MODEL_ARTIFACTS, self.base_artifacts)

    def model_path(self, model_name: str, version: str) -> str:
        return f"{self.root}/models/{model_name}/{version}"

    def _new_promotion_ids(self, n: int) -> list[int]:
        """``n`` ids above all stored ones that no other writer has or gets."""
        number, ids = int(self.promotions().agg(F.max("promotion_id")).first()[0] or 0), []
        while len(ids) < n:
            number += 1
            if claim(self.spark, f"{self.root}/claims/promotion-{number}"):
                ids.append(number)
        return ids

    def _new_version(self, model_names: DataFrame, now: dt.datetime) -> tuple[str, dt.datetime]:
        """A version stamp above all stored ones of these models that no other writer has or gets."""
        newest = self.versions().join(model_names, "model_name", "left_semi").agg(F.max("version")).first()[0]
        if newest and newest >= version_stamp(now):
            now = dt.datetime.strptime(newest, "%Y%m%dT%H%M%S.%fZ").replace(tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=1)
        while not claim(self.spark, f"{self.root}/claims/version-{version_stamp(now)}"):
            now += dt.timedelta(microseconds=1)
        return version_stamp(now), now

    def _append_promotions(self, model_names: Sequence[str], version: str, action: str, at: dt.datetime) -> None:
        ids = self._new_promotion_ids(len(model_names))
        rows = [(number, name, version, at, action) for number, name in zip(ids, model_names, strict=True)]
        self.spark.createDataFrame(rows, MODEL_PROMOTIONS).coalesce(1).write.mode("append").parquet(
            f"{self.root}/promotions"
        )

    def current(self, model_name: str) -> str | None:
        row = current_promotions(self.promotions().where(F.col("model_name") == model_name)).first()
        return None if row is None else row["current_version"]

    def register(
        self,
        model_name: str,
        metrics: dict[str, float],
        feature_columns: Sequence[str],
        metadata: dict[str, str] | None = None,
        save_model=None,
        now: dt.datetime | None = None,
        artifact: tuple[float, Sequence[float], Sequence[tuple]] | None = None,
    ) -> dict:
        """Store a model, append its version row, then append the promotion that makes it current.

        ``save_model(path)`` writes the model in its own form. ``artifact`` has its start
        value, weights and tree nodes; with it, batch scoring can serve the version.
        Writers that register at once all succeed, and the last promotion decides.
        """
        now = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
        version, now = self._new_version(self.spark.createDataFrame([(model_name,)], "model_name string"), now)
        path = self.model_path(model_name, version)
        if save_model is not None:
            save_model(path)
        if artifact is not None:
            intercept, weights, nodes = artifact
            stored = [(model_name, version, float(intercept), [float(w) for w in weights], list(nodes))]
            self.spark.createDataFrame(stored, MODEL_ARTIFACTS).coalesce(1).write.mode("append").parquet(f"{self.root}/artifacts")
        meta = dict(metadata or {})
        meta.setdefault("artifact_path", path)
        row = [(model_name, version, now, {k: float(v) for k, v in metrics.items()}, list(feature_columns), meta)]
        self.spark.createDataFrame(row, MODEL_VERSIONS).coalesce(1).write.mode("append").parquet(f"{self.root}/versions")
        self._append_promotions([model_name], version, "register", now)
        return {"model_name": model_name, "version": version, "created_at_utc": now, "artifact_path": path}

    def register_all(self, models: DataFrame, now: dt.datetime | None = None) -> str:
        """Register many models under one new version, which becomes current for each; returns the version.

        ``models`` has a row per model: model_name, metrics, feature_columns, metadata, and the
        intercept, weights and nodes of its artifact. All are stored before the first is promoted.
        Only the names pass through the driver.
        """
        now = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
        version, now = self._new_version(models.select("model_name"), now)
        stamped = models.withColumns({"version": F.lit(version), "created_at_utc": F.timestamp_micros(F.lit(round(now.timestamp() * 1_000_000)))})
        stamped.select(*MODEL_ARTIFACTS.fieldNames()).write.mode("append").parquet(f"{self.root}/artifacts")
        stamped.select(*MODEL_VERSIONS.fieldNames()).write.mode("append").parquet(f"{self.root}/versions")
        self._append_promotions(sorted(row.model_name for row in models.select("model_name").collect()), version, "register", now)
        return version

    def rollback(self, model_name: str, version: str, now: dt.datetime | None = None) -> dict:
        """Point ``model_name`` at a stored older ``version``; fails, writing nothing,
        when that version is not stored."""
        exists = (
            self.versions()
            .where((F.col("model_name") == model_name) & (F.col("version") == version))
            .limit(1)
            .count()
        )
        if not exists:
            raise ValueError(f"Unknown version {version!r} of model {model_name!r}")
        before = self.current(model_name)
        now = (now or dt.datetime.now(dt.timezone.utc)).astimezone(dt.timezone.utc)
        self._append_promotions([model_name], version, "rollback", now)
        return {"model_name": model_name, "current_version": version, "previous_current": before, "action": "rollback"}
