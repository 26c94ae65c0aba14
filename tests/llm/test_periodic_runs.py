"""Runs of repeated words against a search over every period."""

import hashlib
import random
import re
from fractions import Fraction

import numpy as np

from tollgate.llm.common_prefixes import CommonPrefixes
from tollgate.llm.periodic_runs import collapse_repeats, run_digests


def plain_runs(words):
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            if i + q - start >= max(6, 4 * q):
                found.setdefault((start, i + q - start), q)
            i += 1
    return sorted(((s, n, q) for (s, n), q in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapse(words, runs):
    gone = {i for s, n, q in runs for i in range(s + q, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def repeating_words(rnd):
    words = [rnd.choice("abcdé"[:rnd.randrange(1, 6)]) for _ in range(rnd.randrange(90))]
    for _ in range(rnd.randrange(3) if words else 0):
        a, p = rnd.randrange(len(words)), rnd.randrange(1, 12)
        for i in range(a, rnd.randrange(a, len(words))):
            words[i] = words[a + (i - a) % p]
    return words


def test_common_prefixes():
    rnd = random.Random(2)
    for _ in range(300):
        items = [ord(w) for w in repeating_words(rnd)]
        if len(items) < 2:
            continue
        pairs = np.array([rnd.sample(range(len(items)), 2) for _ in range(20)])
        expected = [next((d for d in range(len(items)) if max(a, b) + d == len(items) or items[a + d] != items[b + d]), 0)
                    for a, b in pairs]
        assert CommonPrefixes(np.array(items)).at(*pairs.T).tolist() == expected


def test_runs_match_plain_search(spark):
    rnd = random.Random(7)
    texts = [rnd.choice([" ", "\n", " \t\x0b"]).join(repeating_words(rnd)) for _ in range(1500)]
    texts += [None, "", " \n", "a\x85a a\x1ca " * 9, "x y " * 30_000, *["one two " * 5] * 3]
    rows = [(i if t else None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs long")
    found = collapse_repeats(docs).collect()
    assert len(found) == len(texts)
    for row in found:
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        if len(words) > 1000:
            assert [tuple(r) for r in row.runs] == [(0, len(words), 2)]
            continue
        runs = plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs
        assert row.collapsed == plain_collapse(words, runs)


def test_digests(spark):
    texts = ["a a a a a a b c b c b c b c", "u v w u v w u v w u v w u v w x x x x x x", "no repeat", None]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    for row in run_digests(collapse_repeats(docs)).collect():
        words = (texts[row.doc_id] or "").split()
        runs = plain_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[1], r[2]), -r[0], -r[2]), default=(None, None, None))
        assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
        assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)
        assert row.runs_sha256 == hashlib.sha256("".join("%d,%d,%d\n" % r for r in runs).encode()).hexdigest()
        assert row.collapsed_sha256 == hashlib.sha256(plain_collapse(words, runs).encode()).hexdigest()


def test_empty_table(spark):
    assert run_digests(collapse_repeats(spark.createDataFrame([], "doc_id long, text string"))).count() == 0
