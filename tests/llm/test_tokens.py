"""Token ids, counts and decoded text against the tokenizers library."""

import os
import random
from array import array

import pytest
from tokenizers import Tokenizer

from tollgate.llm import token_counts, tokens


@pytest.fixture(scope="module")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], tokens.TOKENIZER)


def test_matches_library(spark, tokenizer_file):
    rnd = random.Random(1)
    signs = "aAbB'sSTtdDΣσİıßéÉñ中文😀 \t\n\r\x0b\x1c\x85  123½Ⅷ<|>_-.!?ǅＡﬁ́ͅ"
    texts = ["".join(rnd.choices(signs, k=rnd.randrange(14))) for _ in range(3000)]
    texts += ["", " ", "a<|endoftext|>B <|startoftext|>", "x" * 30_000, "don't we'll HE'S", "word " * 20_000]
    docs = spark.createDataFrame([*enumerate(texts), (None, None)], "doc_id long, text string")
    docs = docs.selectExpr("*", "1 as token_ids", "2 as n_tokens")
    found = token_counts.count_tokens(tokens.decode_documents(
        tokens.encode_documents(docs, tokenizer_file), tokenizer_file), tokenizer_file).collect()
    assert len(found) == len(texts) + 1
    library = Tokenizer.from_file(tokenizer_file)
    for row in found:
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        assert array("I", row.token_ids).tolist() == ids
        assert row.decoded_text == library.decode(ids, skip_special_tokens=False)
        assert row.n_tokens == len(ids)


def test_empty_table(spark, tokenizer_file):
    docs = spark.createDataFrame([], "doc_id long, text string")
    coded = tokens.decode_documents(tokens.encode_documents(docs, tokenizer_file), tokenizer_file)
    assert coded.count() == token_counts.count_tokens(docs, tokenizer_file).count() == 0
