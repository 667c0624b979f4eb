"""The stages of the corpus pipeline, each on what the one before it kept."""

from __future__ import annotations

import corpus_pipeline
from conftest import data_dir


def test_stages_keep_the_columns_of_documents(spark, scratch):
    path = data_dir("odd")
    docs = spark.read.parquet(f"{path}/documents.parquet")
    columns, ids = docs.columns, {}
    before = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, path).write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        ids[name] = {r.doc_id for r in docs.select("doc_id").collect()}
        assert ids[name] and ids[name] <= before
        assert docs.columns == columns or name == "shards"
        before = ids[name]
    assert len(ids["near_duplicates"]) < len(ids["languages"])
    assert len(ids["benchmarks"]) < len(ids["near_duplicates"])
    assert ids["benchmarks"] == ids["mixture"] == ids["shards"]
    sizes = [r["count"] for r in docs.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1


def test_foreign_rows_go_whatever_their_ids(spark):
    """Made-up languages that differ in their letters."""
    text = "abcd bcda cdab dabc " * 5
    rows = [(i, text, "aa") for i in range(20)] + [(None, text, "aa"), (None, "漢字漢字漢字", None), (3, "12 3", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    kept = corpus_pipeline.known_languages(spark, docs, "").collect()
    assert len(kept) == 21 and all(r.text == text for r in kept)
