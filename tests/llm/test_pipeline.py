"""The corpus pipeline, stage by stage, on rows with nulls, copies and repeated keys."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_on_odd_documents(spark, scratch_dir):
    lake = f"{os.environ['TEST_DATA_DIR']}/odd"
    docs = spark.read.parquet(f"{lake}/documents.parquet")
    columns, left = docs.dtypes, docs.count()
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, lake).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
        if name != "packing":
            assert docs.dtypes == columns and 0.8 * left < docs.count() <= left
            left = docs.count()
    assert docs.select("doc_id").distinct().count() <= left <= docs.where("start = 0").count()


def test_documents_without_any_language_label_stay(spark, scratch_dir):
    docs = spark.createDataFrame([(1, "some words", None), (2, "12 + 3", None), (3, None, None), (4, "中文", None)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, scratch_dir).collect()} == {1, 4}


def test_stages_on_clashing_columns_and_no_documents(spark, scratch_dir):
    texts = ["token = q8w7e6r5t4y3, made up for this test", "some words of a text that stands here once", "some words of a text that stands here once", None]
    names = ["_row", "score", "lang_pred", "live", "text_", "_text", "doc", "kept", "spans"]
    rows = [(i, t, "en" if i else None, "s", 1, *(f"{n}{i}" for n in names)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{n}` string" for n in names))
    lake = f"{os.environ['TEST_DATA_DIR']}/odd"
    for name, stage in corpus_pipeline.STAGES:
        for part, given in (("all", docs), ("none", docs.limit(0))):
            got = stage(spark, given, lake)
            assert (got.count() == 0) == (part == "none")
            if name != "packing":
                assert got.dtypes == docs.dtypes
                assert all(r[n] == f"{n}{r.doc_id}" for r in got.collect() for n in names)
    assert corpus_pipeline.distinct_documents(spark, docs, lake).count() == 3
