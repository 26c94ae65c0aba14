"""Byte-pair encoding of whole documents, and back to text."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate.llm.columns import map_column
from tollgate.llm.word_bpe import Remembered, WordBpe, read_bpe, share_file

TOKENIZER = "word_bpe_49k.json"


def piece_ids(bpe: WordBpe, piece: str) -> bytes:
    """The token ids of one piece, packed as little-endian unsigned 32-bit integers."""
    merged, after, _ = bpe.merge(bpe.symbols(piece))
    ids, i = array("I"), 0
    while i < len(merged):
        ids.append(merged[i])
        i = after[i]
    return ids.tobytes()


def encode_documents(docs: DataFrame, tokenizer_file: str, text: str = "text",
                     into: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text, packed as little-endian unsigned 32-bit integers.

    A null or empty text, or one of white space alone, has no ids (an empty value).
    Special tokens written out in a text get their own id.  All rows and columns stay; a
    column already named ``into`` is replaced.  Equal texts have equal ids.
    """
    spec = share_file(docs.sparkSession, tokenizer_file)

    def start() -> Callable[[str | None], bytes]:
        bpe = read_bpe(spec.value)
        known = Remembered(lambda piece: piece_ids(bpe, piece))
        return lambda text: b"".join(
            array("I", [special]).tobytes() if special is not None
            else b"".join(map(known.__getitem__, pieces))
            for special, pieces in bpe.parts(text or ""))

    return docs.withColumn(into, map_column(start, "binary")(F.col(text)))


def decode_documents(docs: DataFrame, tokenizer_file: str, ids: str = "token_ids",
                     into: str = "decoded_text") -> DataFrame:
    """Add the text of packed token ids: their vocabulary strings, a space between each two.

    The vocabulary is lower-case and marks word ends, so the text shows how a document was
    cut into tokens.  Null or no ids give an empty text.  A column already named ``into``
    is replaced.
    """
    spec = share_file(docs.sparkSession, tokenizer_file)

    def start() -> Callable[[bytes | None], str]:
        string = read_bpe(spec.value).strings.__getitem__
        return lambda packed: " ".join(map(string, array("I", packed or b"")))

    return docs.withColumn(into, map_column(start, "string")(F.col(ids)))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of tokens, and digests of its ids and of the text they decode to."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    coded = decode_documents(encode_documents(docs, path).drop("text"), path)
    return coded.select(
        "doc_id",
        F.expr("octet_length(token_ids) div 4").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded_text").cast("binary"), 256).alias("decoded_sha256"))
