"""Stages of the corpus pipeline on rows made up for the test."""

import corpus_pipeline


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{k}" for k in range(400))
    other = " ".join(f"term{k}" for k in range(400))
    third = " ".join(f"name{k}" for k in range(400))
    fourth = " ".join(f"sign{k}" for k in range(400))
    rows = [
        (5, long), (2, long), (2, long), (None, long),
        (2, other),
        (None, third), (None, third), (None, fourth),
        (9, None), (8, ""),
    ]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    got = sorted(((r["doc_id"], r["text"]) for r in kept.collect()), key=str)
    assert got == sorted([(2, long), (2, other), (None, third), (None, fourth), (8, "")], key=str)
    assert corpus_pipeline.one_of_each_group(spark, docs.limit(0), "").count() == 0
