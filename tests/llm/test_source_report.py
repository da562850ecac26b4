"""Counts per source after each stage of the pipeline, against a plain reading."""

import pyarrow.parquet as pq
import pytest
from conftest import sf_dir

import corpus_pipeline
from scoreline.llm.source_report import stage_counts


def plain_counts(rows):
    """source -> [documents, words, copies] of (doc_id, source, text)."""
    seen, counts = set(), {}
    for _, source, text in sorted(rows, key=lambda r: r[0]):
        row = counts.setdefault(source, [0, 0, 0])
        row[0] += 1
        row[1] += len((text or "").split())
        row[2] += text is not None and text in seen
        seen.add(text)
    return counts


def test_small_stages(spark):
    rows = [(1, "a", "x y"), (2, None, "x y"), (3, "b", None), (4, "b", None), (5, "a", " p q　"), (6, "c", ""), (7, "c", "X y")]
    schema = "doc_id long, source string, text string"
    docs = spark.createDataFrame(rows, schema)
    kept = [r for r in rows if r[0] in (2, 3, 5)]
    pieces = spark.createDataFrame([(2, 0), (5, 0), (5, 1)], "doc_id long, piece int")
    counts = stage_counts([("all", docs), ("kept", spark.createDataFrame(kept * 2, schema)), ("packed", pieces)]).collect()
    for stage, left in enumerate([rows, kept, [r for r in kept if r[0] != 3]]):
        assert {r.source: [r.documents, r.words, r.copies] for r in counts if r.stage == stage} == plain_counts(left)
    assert stage_counts([("all", docs.limit(0))]).count() == 0


def test_texts_are_read_once(spark):
    docs = spark.range(9).selectExpr("id AS doc_id", "'a' AS source", "concat('word ', id) AS text")
    pieces = docs.select("doc_id")
    plan = stage_counts([("all", docs), ("kept", docs), ("packed", pieces)])._jdf.queryExecution().toString()
    assert "regexp_count" not in plan.lower() and "sha2" not in plan.lower()


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_report(spark, folder):
    want = plain_counts(tuple(r.values()) for r in pq.read_table(f"{sf_dir(folder)}/documents.parquet", columns=["doc_id", "source", "text"]).to_pylist())
    got = {r.source: r for r in corpus_pipeline.source_report(spark, sf_dir(folder)).collect()}
    assert {source: [r.documents_before, r.words_before, r.copies_before] for source, r in got.items()} == want
    assert all(r.documents_after <= r.documents_before and r.words_after <= r.words_before and r.copies_after == 0 for r in got.values())
    assert sum(r.documents_after for r in got.values()) > 0
