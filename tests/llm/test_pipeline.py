"""The stages of the corpus pipeline, on documents made up for the test."""

import os

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, kept string"


def _prose(seed: int, n: int = 80) -> str:
    return " ".join(f"w{(seed * 7919 + i * i * 31 + i) % 9973}" for i in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Two texts that fail, a near copy, a copied passage and a null; extra columns have names that stages use."""
    texts = {i: _prose(i) for i in range(40)}
    texts |= {40: None, 41: "too short", 42: texts[3], 43: _prose(43) + " " + " ".join(texts[5].split()[10:70])}
    path = tmp_path_factory.mktemp("corpus")
    rows = [(i, t, "en", "ab"[i % 2], len(t or ""), f"own {i}", "own") for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_stages_decide_and_keep_the_columns(spark, folder, tmp_path):
    stages, docs = dict(corpus_pipeline.STAGES), spark.read.parquet(f"{folder}/documents.parquet")
    columns, ids = docs.columns, []
    for name in ("quality rules", "near duplicates", "repeated passages", "source mix"):
        stages[name](spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
        rows = docs.collect()
        ids.append({r.doc_id for r in rows})
        assert docs.columns == columns and all(r.n_words == f"own {r.doc_id}" and r.kept == "own" for r in rows)
        if name == "repeated passages":
            assert {r.doc_id: len(r.text.split()) for r in rows}[43] == 80 and all(r.n_chars == len(r.text) for r in rows)
    assert ids[0] == set(range(44)) - {40, 41} and ids[1] == ids[2] == ids[0] - {42} and ids[3] <= ids[2]


def test_stages_take_an_empty_table(spark, folder):
    none = spark.read.parquet(f"{folder}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        if name != "sequence packing" or "TOKENIZER_DIR" in os.environ:
            assert stage(spark, none, folder).count() == 0, name
