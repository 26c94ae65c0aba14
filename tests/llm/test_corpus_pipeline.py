"""The whole preparation on the small and the odd tables."""

import corpus_pipeline
from pyspark.sql import functions as F

from tollgate.llm import secrets


def test_stages(spark, odd):
    docs = spark.read.parquet(f"{odd}/documents.parquet")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = spark.createDataFrame(stage(spark, docs, odd).toPandas().astype(object).where(
            lambda x: x.notna(), None), docs.schema)
        assert docs.columns == columns, name
        if name == "near_dedup":
            assert docs.count() == docs.select("doc_id").distinct().count() < rows
        if name == "secrets":
            assert not any(secrets.pattern_spans(r.text or "") for r in docs.collect())
    coded = corpus_pipeline.STAGES[-1][1](spark, docs, odd)
    assert coded.count() == docs.count() and coded.where("n_tokens = 0").count() == 0


def test_run_agrees_with_itself(spark, sf001):
    first, second = (corpus_pipeline.run(spark, sf001).agg(
        F.count("*"), F.sum("n_tokens"), F.bit_xor(F.xxhash64("doc_id", "token_ids"))).first() for _ in range(2))
    assert first == second and first[0] > 0
