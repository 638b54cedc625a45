from __future__ import annotations

import os

import corpus_pipeline
from skupulse.llm.tables import intermediate_tables, stored
from skupulse.session import shared_dir
from tests.llm.rows import frame, odd_texts


def test_stages_keep_columns_and_one_copy(spark):
    """Odd rows under the columns of documents, and columns of other names."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = frame(spark, odd_texts())
    texts = dict(odd_texts())
    stages = dict(corpus_pipeline.STAGES)
    assert set(r.doc_id for r in stages["quality"](spark, docs, folder).collect()) <= set(dict(odd_texts()))
    for name in ("exact copies", "near copies", "benchmark passages"):
        docs = stages[name](spark, docs, folder)
        assert docs.columns == frame(spark, []).columns
    encoded = stages["tokens"](spark, docs, folder)
    assert encoded.where("n_tokens != size(ids)").isEmpty() and encoded.count() == docs.count()
    ids = [r.doc_id for r in docs.collect()]
    assert len(set(ids)) == len(ids)
    assert len({2, 3, 4, 5} & set(ids)) == 1 and len({6, 7, 8} & set(ids)) <= 1
    assert {1, 12, 14} <= set(ids) <= set(texts)


def test_tables_on_the_way_are_removed(spark):
    def files() -> set[str]:
        return set(os.listdir(os.path.join(shared_dir(spark), "corpus")))

    stored(spark.range(3), "before")
    known = files()
    with intermediate_tables(spark):
        half = stored(spark.range(10), "half")
        with intermediate_tables(spark):
            result = stored(half.join(stored(spark.range(5), "inner"), "id"), "result", keep=True)
        assert half.count() == 10
    assert result.count() == 5
    assert [name.split("-")[0] for name in files() - known] == ["result"]


def test_run(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    found = corpus_pipeline.run(spark, folder)
    assert found.columns == ["doc_id", "n_tokens", "ids"]
    assert 100 < found.count() < 200
    assert found.where("n_tokens != size(ids)").count() == 0
