from __future__ import annotations

import os
import zlib

import pytest
from pyspark.sql import functions as F

from skupulse.llm.quality import accepted, document_quality, score_documents, train, tree_paths
from tests.llm.rows import frame, odd_texts, prose


def test_held_out_accuracy(spark):
    """Labels of every fifth document are not used to fit, only here."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    found = document_quality(spark, folder).join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 and 0 <= r.score <= 1 for r in found)
    assert sum(r.predicted == r.quality for r in found) >= 0.95 * len(found)


@pytest.fixture(scope="module")
def model(spark):
    """Made-up texts; the bad ones shout."""
    texts = [(i, prose(i, 60).upper() + "!!" * 20 if i % 3 == 0 else prose(i, 60)) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 != 0), None) for i in range(300)] + [(None, 1, None), (5, None, None)],
                                   "doc_id long, quality int, text string")
    return train(frame(spark, texts), labels)


def test_odd_rows_get_a_score(spark, model):
    docs = frame(spark, odd_texts())
    scores = score_documents(docs, model).collect()
    assert len(scores) == len(odd_texts()) and all(0 <= r.score <= 1 for r in scores)
    assert score_documents(frame(spark, []), model).count() == 0
    kept = accepted(docs, model, 0.5)
    assert kept.columns == docs.columns
    assert kept.count() == sum(r.score >= 0.5 for r in scores)


def test_filter_computes_statistics_once(spark, model):
    plan = accepted(frame(spark, odd_texts()), model)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("regexp_replace") <= 5


def test_without_labels_of_both_kinds(spark):
    docs = frame(spark, [(i, prose(i, 9)) for i in range(20)])
    for quality, low, high in ((1, 0.9, 1), (0, 0, 0.1), (None, 0.5, 0.5)):
        labels = docs.select("doc_id", F.lit(quality).cast("int").alias("quality"))
        assert all(low <= r.score <= high for r in score_documents(docs, train(docs, labels)).collect())


def test_tree_paths_are_conjunctions():
    described = """  Tree 0 (weight 1.0):
    If (feature 0 <= 1.5)
     If (feature 1 > 2.0)
      Predict: 0.0
     Else (feature 1 <= 2.0)
      Predict: 1.0
    Else (feature 0 > 1.5)
     Predict: 1.0
"""
    first = ("length", "<=", 1.5)
    assert tree_paths(described) == {
        (first,), (("length", ">", 1.5),), tuple(sorted([first, ("letter_share", ">", 2.0)])),
        tuple(sorted([first, ("letter_share", "<=", 2.0)]))}
