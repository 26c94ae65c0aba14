"""Languages of held-out documents, and odd texts."""

import os

from pyspark.sql import functions as F

from tollgate.llm import language_id as li


def test_held_out_accuracy(spark, sf01):
    labels = {r.doc_id: r.lang for r in spark.read.parquet(os.path.join(sf01, "documents.parquet")).collect()}
    found = li.document_languages(spark, sf01).collect()
    assert len(found) == len(labels)
    tested = [r for r in found if r.held_out]
    assert 0.15 < len(tested) / len(found) < 0.25
    assert sum(r.lang_pred == labels[r.doc_id] for r in tested) >= 0.97 * len(tested)
    assert all(0 <= r.score <= 1 for r in found)
    assert sum(r.rejected for r in found) < 0.01 * len(found)


def test_odd_texts(spark, odd):
    docs = spark.read.parquet(os.path.join(odd, "documents.parquet"))
    model = li.learn_languages(docs)
    rows = [(None, 1, "x"), ("", 2, "x"), ("12 ½ !?", 3, "x"), ("A", 4, "x"), ("the " * 100_000, None, None)]
    made = spark.createDataFrame(rows, "text string, doc_id int, score string")
    found = li.identify_languages(made, model).collect()
    assert [r.lang_pred for r in found][:3] == ["und"] * 3 and all(r.rejected for r in found[:3])
    assert {r.lang_pred for r in found[3:]} <= set(model.samples)
    clashing = docs.withColumns({"score": F.lit("own"), "Rejected": F.col("doc_id")})
    kept = li.keep_known_languages(clashing)
    assert kept.columns == clashing.columns and kept.where("score = 'own' and Rejected <=> doc_id").count() == kept.count() > 0
    nobody = li.learn_languages(docs.limit(0))
    assert {r.lang_pred for r in li.identify_languages(made, nobody).collect()} == {"und"}
    assert li.identify_languages(made.limit(0), model).count() == 0
    alone = li.identify_languages(made, li.LanguageModel({"en": model.samples["en"]})).collect()
    assert alone[4].lang_pred == "en"


def test_sample_without_ids_is_bounded(spark):
    rows = spark.range(40_000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("en").alias("lang"), F.concat(
        F.lit("some words "), F.when(F.col("id") < 20_000, F.col("id")).otherwise(0)).alias("text"))
    assert 0.7 * li.SAMPLE_DOCS < li.sample_documents(rows, {"en": 20_000}).count() < 1.3 * li.SAMPLE_DOCS
