"""Stages of the corpus preparation."""

from corpus_pipeline import encode


def test_the_last_stage_decodes_what_it_encoded(spark):
    texts = {1: "plain words", 2: "漢字 and\n\tmore", 3: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    assert {r.doc_id: bytes(r.decoded).decode() for r in encode(spark, docs, "").collect()} == texts
