"""The stages one after the other over the smallest tables."""

import os

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf0001)
        assert after.columns == docs.columns, name
        after = spark.createDataFrame(after.collect(), docs.schema)
        assert 0.8 * docs.count() <= after.count() <= docs.count(), name
        docs = after
    tokens = corpus_pipeline.tokens(spark, docs, sf0001).collect()
    assert {r.doc_id: r.decoded for r in tokens} == {r.doc_id: r.text for r in docs.collect()}


def test_clean_documents_stay_beside_rejected_ones_with_the_same_id(spark, sf0001):
    docs = spark.read.parquet(os.path.join(sf0001, "documents.parquet"))
    clean = docs.filter("length(text) > 500").orderBy("doc_id").first().asDict()
    # Made-up rows: a clean text and one without letters, both without an id, and both with the same one.
    made = [{**clean, "doc_id": i, "text": text} for i in (None, -1) for text in (clean["text"], "12 34")]
    kept = corpus_pipeline.known_language(spark, docs.unionByName(spark.createDataFrame(made, docs.schema)), sf0001)
    assert [r.text for r in kept.filter("doc_id is null or doc_id = -1").collect()] == [clean["text"]] * 2
