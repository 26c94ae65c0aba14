"""Token counts of whole documents, for length limits and budgets, without making the ids."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.columns import map_column
from tollgate.llm.word_bpe import Remembered, WordBpe, read_bpe, share_file

TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048


def piece_tokens(bpe: WordBpe, piece: str) -> int:
    """Tokens of one piece: its starting symbols less the merges made."""
    symbols = bpe.symbols(piece)
    return len(symbols) - bpe.merge(symbols)[2]


def count_tokens(docs: DataFrame, tokenizer_file: str, text: str = "text",
                 into: str = "n_tokens") -> DataFrame:
    """Add the number of tokens of each whole text.

    A null or empty text has 0.  A special token written out in a text counts as one.  All
    rows and columns stay; a column already named ``into`` is replaced.
    """
    spec = share_file(docs.sparkSession, tokenizer_file)

    def start() -> Callable[[str | None], int]:
        bpe = read_bpe(spec.value)
        known = Remembered(lambda piece: piece_tokens(bpe, piece))
        return lambda text: sum(
            1 if special is not None else sum(map(known.__getitem__, pieces))
            for special, pieces in bpe.parts(text or ""))

    return docs.withColumn(into, map_column(start, "long")(F.col(text)))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: bytes, tokens, and whether it is longer than a training context."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, path).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"))
