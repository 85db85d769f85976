from __future__ import annotations

import corpus_pipeline
from tests.llm.inputs import odd_documents


def test_stages_keep_the_columns_of_documents(spark, smallest):
    docs = spark.read.parquet(f"{smallest}/documents.parquet")
    for name, function in corpus_pipeline.STAGES[:-1]:
        after = function(spark, docs, smallest)
        assert after.columns == docs.columns, name
        docs = after
    sequences = corpus_pipeline.pack_sequences(spark, docs, smallest)
    assert sequences.select("doc_id").distinct().exceptAll(docs.select("doc_id").distinct()).count() == 0


def test_stages_cope_with_odd_and_missing_rows(spark, smallest):
    odd = odd_documents(spark)
    for name, function in corpus_pipeline.STAGES:
        assert function(spark, odd.limit(0), smallest).count() == 0, name
        assert function(spark, odd, smallest).count() > 0, name
