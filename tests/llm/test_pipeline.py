"""The corpus pipeline from documents to tokens."""

import os

import corpus_pipeline


def test_stages_narrow_the_documents_and_keep_their_columns(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    ids = {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        left = {r.doc_id for r in kept.select("doc_id").collect()}
        assert left <= ids and len(left) > len(ids) / 2, name
    result = corpus_pipeline.run(spark, folder)
    assert result.columns == ["doc_id", "ids", "n_tokens"]
    assert 0 < result.count() < docs.count()
    assert result.where("n_tokens < 50").count() == 0
