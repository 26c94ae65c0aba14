"""Prepare a document table for training: filter, deduplicate, clean, mix and tokenise it.

Each stage takes the documents that the one before it kept, as columns doc_id, text, lang, source
and n_chars, and returns the same columns; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm import language_id, mixing, near_duplicates, secrets, tokens
from tollgate.session import new_run_dir, remove_run_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language; name the language of the others."""
    return language_id.keep_known_languages(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each(docs)


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return secrets.remove_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out the documents of each source to its share of the mix."""
    return mixing.mix_documents(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of each document, with the text that they stand for as a record of the cuts."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)
    coded = tokens.decode_documents(tokens.encode_documents(docs, path).drop("text"), path)
    return coded.select("doc_id", "lang", "source", "token_ids", "decoded_text",
                        F.expr("octet_length(token_ids) div 4").alias("n_tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each),
    ("secrets", remove_secrets),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table.

    Each result but the last is written under the shared checkpoint folder, so that a failure
    costs no more than the stage it hits; it is removed when the next one is there.
    """
    docs, before = spark.read.parquet(f"{sf_dir}/documents.parquet"), None
    for name, stage in STAGES[:-1]:
        path = new_run_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        if before:
            remove_run_dir(spark, before)
        docs, before = spark.read.parquet(path), path
    return STAGES[-1][1](spark, docs, sf_dir)
