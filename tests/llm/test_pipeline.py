"""Stages of the corpus pipeline on odd rows made up for the tests."""

import os

import pytest

import corpus_pipeline as pipeline
from goalpath.storage import read_table

SCHEMA = "doc_id long, text string, n_words string, row_key string, toxicity string, others string, n_chars int"
PASSAGE = " ".join(f"shared{i}" for i in range(40))


def documents(spark):
    own = " ".join(f"word{i}" for i in range(60))
    texts = [(1, own), (2, own), (None, own), (2, own), (3, None), (4, ""), (5, f"a b {PASSAGE} c"), (6, f"d {PASSAGE}"), (6, f"d {PASSAGE}")]
    return spark.createDataFrame([(i, t, "n", "r", "t", "o", len(t or "")) for i, t in texts], SCHEMA)


def run(stage, spark, docs):
    out = stage(spark, docs, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    rows = out.collect()
    if stage is not pipeline.encode:
        assert out.columns == docs.columns
        assert all((r.n_words, r.row_key, r.toxicity, r.others) == ("n", "r", "t", "o") for r in rows)
    return sorted(((r.doc_id, r.text) for r in rows), key=str) if "text" in out.columns else rows


def test_one_row_of_each_class_stays(spark):
    found = run(pipeline.remove_near_duplicates, spark, documents(spark))
    assert [i for i, _ in found] == [1, 3, 4, 5]


def test_repeated_passages_go_and_columns_stay(spark):
    docs = documents(spark).where("doc_id > 2").dropDuplicates()
    assert run(pipeline.remove_repeated_passages, spark, docs) == [(3, None), (4, ""), (5, "a b c"), (6, "d ")]


def test_clean_documents_pass_the_toxicity_stage(spark):
    assert len(run(pipeline.remove_toxic, spark, documents(spark))) == 9


@pytest.mark.parametrize("stage", [stage for _, stage in pipeline.STAGES])
def test_no_documents(spark, stage):
    assert run(stage, spark, documents(spark).limit(0)) == []


def test_whole_pipeline(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    kept = pipeline.run(spark, folder)
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert ids and ids < {r.doc_id for r in read_table(spark, folder, "documents").collect()}
