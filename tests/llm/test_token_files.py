"""Token files against the tokenizers library, and their coding against a round trip."""

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tollgate.llm import token_files


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER)


def test_units_match_library(tokenizer_file, monkeypatch):
    monkeypatch.setattr(token_files, "REMEMBERED_UNITS", 1000)
    library = Tokenizer.from_file(tokenizer_file)
    with open(tokenizer_file, encoding="utf-8") as file:
        encoder = token_files.UnitEncoder(file.read())
    rnd = random.Random(1)
    signs = "aB'st é中😀́   \t\n\r\x0b\x1c\x85\xa0 123½<|>_-.!?"
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(14))) for _ in range(20_000)]
    texts += ["", " ", "a <|endoftext|> b<|endoftext|>  c", "x" * 30_000, " don't we'll ", "word  " * 20_000]
    coded = [packed for i in range(0, len(texts), 100) for packed in encoder.encode_all(texts[i:i + 100])]
    for text, packed, found in zip(texts, coded, library.encode_batch(texts, add_special_tokens=False)):
        assert np.frombuffer(packed, "<u4").tolist() == found.ids, repr(text)


def test_coding_round_trip():
    rnd = np.random.default_rng(2)
    for size, top in [(1, 1), (7, 300), (1000, 70_000), (600_001, 300), (300_000, 20_000_000)]:
        ids = (rnd.random(size) ** 3 * top).astype("<u4")
        packed = token_files.pack_ids(ids)
        assert (token_files.unpack_ids(**packed, n=size) == ids).all()


def test_documents_come_back(spark, tokenizer_file, tmp_path):
    rnd = random.Random(3)
    rows = [(rnd.randrange(10**12) - 5 * 10**11, " ".join(rnd.choices(["one", "two,", "é!", "\n"], k=rnd.randrange(60))), i)
            for i in range(900)]
    rows += [(None, "no id", 0)] * 40 + [(7, None, 0), (7, "", 0), (7, "same", 0), (7, "same", 0), (8, "long " * 50_000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, start long").repartition(6)
    token_files.write_token_files(docs, tokenizer_file, f"file://{tmp_path}/out", ids_in_file=2000)
    found = token_files.read_token_files(spark, f"file://{tmp_path}/out").orderBy("start").collect()
    library = Tokenizer.from_file(tokenizer_file)
    coded = lambda text: np.array(library.encode(text or "", add_special_tokens=False).ids + [0], "<u4").tobytes()
    key = lambda i: (i is not None, i or 0)
    assert [r.doc_id for r in found] == sorted((r[0] for r in rows), key=key)
    assert sorted((key(r.doc_id), bytes(r.token_ids)) for r in found) == sorted((key(i), coded(t)) for i, t, _ in rows)
    start = 0
    for row in found:
        assert (row.start, row.n_tokens) == (start, len(row.token_ids) // 4)
        start += row.n_tokens


def test_query(spark, sf001, tokenizer_file):
    library, start = Tokenizer.from_file(tokenizer_file), 0
    docs = spark.read.parquet(f"{sf001}/documents.parquet").orderBy("doc_id").collect()
    found = {r.doc_id: r for r in token_files.stored_tokens(spark, sf001).collect()}
    assert len(found) == len(docs)
    for doc in docs:
        ids = np.array(library.encode(doc.text or "", add_special_tokens=False).ids + [0], "<u4")
        assert tuple(found[doc.doc_id]) == (doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_empty_table(spark, tokenizer_file, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_token_files(docs, tokenizer_file, f"{tmp_path}/out")
    assert token_files.read_token_files(spark, f"{tmp_path}/out").count() == 0
