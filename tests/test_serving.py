"""Scoring with stored models, against walking each tree in plain Python."""

from collections import defaultdict

from pyspark.sql import functions as F

from alertcast.operators import scoring
from alertcast.plans import serving
from alertcast.tables import MODEL_ARTIFACTS, read_table


def _output(artifact, names, features):
    """One prediction, walking every tree from its root."""
    total = artifact.intercept + sum(w * features[name] for name, w in zip(names, artifact.weights))
    trees = defaultdict(dict)
    for node in artifact.nodes:
        trees[node.tree][node.node] = node
    for nodes in trees.values():
        at = 1
        while nodes[at].split_on is not None:
            at = 2 * at + (0 if features[nodes[at].split_on] < nodes[at].threshold else 1)
        total += nodes[at].value
    return total


def test_outputs_by_hand(spark):
    nodes = [(1, 2, None, None, 1.0), (1, 1, "hour", 5.0, None), (1, 3, "lag", 2.0, None), (1, 6, None, None, 10.0),
             (1, 7, None, None, 100.0), (2, 1, None, None, 1000.0), (2, 9, None, None, 7.0)]
    artifact = ("m", "v", 0.5, [2.0], nodes)
    models = scoring.scoring_models(spark.createDataFrame([artifact, artifact], MODEL_ARTIFACTS))
    cases = [(1, {"hour": 4.0, "lag": 9.0}), (2, {"hour": 5.0, "lag": 1.0}), (3, {"hour": 6.0, "lag": 2.0}),
             (4, {"hour": 6.0, "lag": float("nan")})]
    rows = spark.createDataFrame(cases, "id int, features map<string, double>").withColumn(
        "feature_columns", F.array(F.lit("hour"), F.lit("lag"))
    )
    got = dict(rows.crossJoin(models).select("id", scoring.model_output(F.col("features"))).collect())
    assert got == {1: 1009.5, 2: 1020.5, 3: 1112.5, 4: 1112.5}


def test_served_batches_and_refusals(spark, odd_dir, tmp_path):
    got = {r.score_id: r for r in serving.score_batches_job(spark, odd_dir, str(tmp_path)).collect()}
    checked = scoring.check_rows(*(read_table(spark, odd_dir, t) for t in ("scoring_rows", "model_promotions", "model_versions")))
    artifacts = {(a.model_name, a.version): a for a in read_table(spark, odd_dir, "model_artifacts").collect()}
    batches = defaultdict(list)
    for row in checked.collect():
        batches[row.batch_id].append(row)
    refused, expected = {}, {}
    for batch_id, rows in batches.items():
        reasons = {r.status for r in rows if r.status != "ok"}
        reasons |= {"no_artifact" for r in rows if r.status == "ok" and (r.model_name, r.version) not in artifacts}
        if reasons:
            refused[batch_id] = sorted(reasons)
        else:
            expected |= {r.score_id: _output(artifacts[r.model_name, r.version], r.feature_columns, r.features) for r in rows}
    assert expected and refused
    assert {k: r.prediction for k, r in got.items()} == expected
    assert {r.batch_id: r.reasons for r in spark.read.parquet(f"{tmp_path}/refused_batches").collect()} == refused
