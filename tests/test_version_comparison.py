"""Stored versions on one holdout, against walking every tree by hand."""

import math

import pytest
from pyspark.sql import functions as F

from alertcast.operators import features as fe
from alertcast.plans import alerts, forecasting, monitoring, version_comparison
from alertcast.tables import MODEL_ARTIFACTS, read_table


def output(artifact, inputs, row):
    """The model's output for one hour."""
    total = artifact.intercept + sum(w * row[name] for w, name in zip(artifact.weights or [], inputs))
    nodes = {(n.tree, n.node): n for n in artifact.nodes or []}
    for tree in {tree for tree, _ in nodes}:
        at = nodes[tree, 1]
        while at.split_on is not None:
            at = nodes[tree, 2 * at.node + (0 if row[at.split_on] < at.threshold else 1)]
        total += at.value
    return total


def test_errors_and_ranks(spark, odd_dir, tmp_path):
    found = version_comparison.compare_versions_on_holdout_job(spark, odd_dir, str(tmp_path / "out")).collect()
    split = fe.chronological_split(alerts.global_feature_matrix(spark, odd_dir), test_size=0.2)
    hours = split.where("NOT is_train").collect()
    inputs = {(v.model_name, v.version): v.feature_columns for v in monitoring.versions(spark, odd_dir).collect()}
    expected = {}
    stored = read_table(spark, odd_dir, "model_artifacts").where(F.col("model_name").endswith("_global")).orderBy("model_name", "version")
    # Walking trees here is slow, so every twentieth model is checked.
    checked = stored.collect()[::20]
    for a in checked:
        key = a.model_name, a.version
        needed = {*inputs.get(key, ["not stored"]), *(n.split_on for n in a.nodes or [] if n.split_on)}
        if needed <= set(forecasting.FEATURES):
            errors = [abs(h.alert_count - output(a, inputs[key], h)) for h in hours]
            if all(map(math.isfinite, errors)):
                expected[key] = sum(errors) / len(errors)
    assert expected
    keys = {(a.model_name, a.version) for a in checked}
    assert {(r.model_name, r.version): r.mae for r in found if (r.model_name, r.version) in keys} == pytest.approx(expected)
    for model in {r.model_name for r in found}:
        mine = sorted((r for r in found if r.model_name == model), key=lambda r: r["rank"])
        assert [r["rank"] for r in mine] == list(range(1, len(mine) + 1))
        assert [r.mae for r in mine] == sorted(r.mae for r in mine)
    current = {(r.model_name, r.current_version) for r in monitoring.current(spark, odd_dir).collect()}
    assert all(r.is_current == ((r.model_name, r.version) in current) for r in found)


def test_unusable_models_are_left_out(spark):
    """Made-up models: one is fine, one needs wind, one gives no number, one is not global."""
    inputs = [*forecasting.FEATURES]
    rows = [("a_global", "1", 1.0, inputs), ("b_global", "1", 1.0, [*inputs, "wind"]), ("c_global", "1", math.inf, inputs), ("d_local", "1", 1.0, inputs)]
    versions = spark.createDataFrame([(m, v, i) for m, v, _, i in rows], "model_name string, version string, feature_columns array<string>")
    artifacts = spark.createDataFrame([(m, v, start, [0.0] * 5, []) for m, v, start, _ in rows], MODEL_ARTIFACTS)
    hours = spark.createDataFrame([(3.0, 1, 1, 0, 2.0, 2.0), (1.0, 2, 1, 0, 2.0, 2.0)], ["alert_count", *inputs])
    models = version_comparison.candidates(versions.unionByName(versions), artifacts.unionByName(artifacts))
    assert [tuple(r)[:4] for r in version_comparison.holdout_errors(models, hours).collect()] == [("a_global", "1", 2, 1.0)]
