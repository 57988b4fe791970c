"""The stages one after the other."""

import corpus_pipeline


def test_stages(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, odd_dir)
        assert result.columns == docs.columns, name
        docs = corpus_pipeline.keep(result, name)
        assert 0 < docs.count() <= before
        before = docs.count()
    tokens = corpus_pipeline.as_tokens(spark, docs, odd_dir)
    texts = {(r["doc_id"], r["text"] or "") for r in docs.collect()}
    assert {(r["doc_id"], r["text"]) for r in tokens.collect()} == texts
