"""Filtering operators return every column of the caller, whatever its name."""

import importlib

import pytest

from alertcast.llm import contamination, line_rules, near_duplicates, repeats

NAMES = [
    "boilerplate", "_content", "_first", "whole_text", "content", "host", "row", "lines", "line", "document", "copy", "order", "starts", "kept",
    "a", "b", "words", "place", "key",
]


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts of 60 words each, two of them nearly equal."""
    texts = [" ".join(f"t{k}w{j}" for j in range(60)) for k in range(5)]
    texts.append(texts[0] + " end")
    return spark.createDataFrame(
        [(k, t, "en", "s", len(t), *(f"{name}{k}" for name in NAMES)) for k, t in enumerate(texts)],
        "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{name} string" for name in NAMES),
    )


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, " ".join(f"t4w{j}" for j in range(12)))], "item_id long, text string")


def test_extra_columns_stay(docs, items):
    results = {
        "rules": (line_rules.kept_documents(docs), {0, 1, 2, 3, 4, 5}),
        "copies": (near_duplicates.one_of_each_group(docs), {0, 1, 2, 3, 4}),
        "benchmark": (contamination.uncontaminated(docs, items), {0, 1, 2, 3, 5}),
        "repeats": (repeats.without_repeats(docs).select("row.*"), {0, 1, 2, 3, 4, 5}),
    }
    given = {row.doc_id: row for row in docs.collect()}
    for name, (result, expected) in results.items():
        assert result.columns == docs.columns, name
        found = {row.doc_id: row for row in result.collect()}
        assert found == {k: given[k] for k in expected}, name


def test_pipeline_keeps_columns_and_decides(spark, docs, items, tmp_path):
    """The stages in order: one near copy and the benchmark text go, all else is encoded."""
    try:
        pipeline = importlib.import_module("corpus_pipeline")
    except ModuleNotFoundError:
        pytest.skip("the pipeline module is not installed")
    items.write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    left = docs
    for (name, stage), expected in zip(pipeline.STAGES[:4], [6, 5, 5, 4], strict=True):
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
        assert left.count() == expected, name
    tokens = pipeline.run(spark, str(tmp_path)).collect()
    assert {row.doc_id for row in tokens} == {0, 1, 2, 3}
    assert all(row.n_tokens >= 60 for row in tokens)
