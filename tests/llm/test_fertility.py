"""Word and repeat counts against plain loops, and verdicts on texts made up for the test."""

import os
import random
import re

import pytest

from tollgate.llm import fertility


@pytest.fixture(scope="module")
def model_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], fertility.TOKENIZER)


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    repeated = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = text.split("\n")
    copies = sum(bool(re.search(r"[^\x20\x09-\x0D]", x)) and x in lines[:i] for i, x in enumerate(lines))
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated))


def test_counts(spark, model_file):
    rnd = random.Random(6)
    texts = [None, "", " \n\n ", "a b c a b c", "a a a a", "a b a b a", "x\nx\n \n \nx \nx", "\x1c\x85\xa0 #*é😀<|"]
    texts += ["".join(rnd.choices(["a", "bé", " ", " ", "\n", "\t", "%", "\x0b", "\x1c"], k=rnd.randrange(300)))
              for _ in range(300)]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id int, text string, n_words string")
    for row in fertility.measure_texts(docs, model_file).collect():
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")) \
            == plain_counts(row.text)


def test_verdicts(spark, model_file):
    rnd = random.Random(8)
    words = "the cat sat on a long mat and went home again with some bread for all its old friends near us".split()
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randrange(60, 400))), "en") for i in range(300)]
    rows += [(1000, "short text", "en"), (1001, "the same words " * 40, "en"), (1002, None, None), (None, "", "fr"),
             (1003, " ".join(chr(0x13000 + rnd.randrange(900)) * 3 for _ in range(100)), "en"),
             (1004, " ".join("%08x" % rnd.getrandbits(32) for _ in range(100)), "en")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = {r.doc_id: r.kept for r in fertility.judge_texts(docs, model_file).collect()}
    assert len(kept) == len(rows)
    assert all(kept[i] for i in range(300))
    assert not any(kept[i] for i in (1000, 1001, 1002, 1003, 1004, None))
    assert fertility.judge_texts(docs.limit(0), model_file).count() == 0


def test_one_source_of_junk_and_rare_languages(spark, model_file):
    """A third of the rows is junk from one source; all texts are made up for the test."""
    rnd = random.Random(9)
    words = "the cat sat on a long mat and went home again with some bread for all its old friends near us".split()
    rows = [(i, " ".join(rnd.choices(words, k=rnd.randrange(60, 400))), "en", f"good{i % 2}") for i in range(200)]
    junk = [" ".join("%08x" % rnd.getrandbits(32) for _ in range(100)) for _ in range(102)]
    rows += [(1000 + i, text, "en", "hot") for i, text in enumerate(junk[:100])]
    rows += [(2000, junk[100], "xx", "hot"), (2001, junk[101], None, "good0"),
             (2002, " ".join(rnd.choices(words, k=200)), "yy", "good1")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {r.doc_id for r in fertility.judge_texts(docs, model_file, source="source").where("kept").collect()}
    assert kept == {*range(200), 2002}


def test_labelled_documents(spark, sf01, model_file):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf01, "labels.parquet")).where("quality = 1")
    for source in (None, "source"):
        good = fertility.judge_texts(docs, model_file, source=source).join(labels, "doc_id").where("not base_failed")
        assert good.where("not kept").count() <= 0.01 * good.count()
