"""Personal data against plain patterns; all of it here is made up for the test."""

import random
import re
import time

from pyspark.sql import functions as F

from tollgate.llm import personal_data as pd
from tollgate.llm.spans import apart_from


def luhn(number):
    doubled = [int(c) * (1 + i % 2) for i, c in enumerate(reversed(number))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def count(value):
    return len(re.sub("[^0-9]", "", value))


PLAIN = (
    (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
    (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
    (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= count(v) <= 19 and luhn(re.sub("[^0-9]", "", v))),
    (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= count(v) <= 15))

MADE_UP = [
    None, "", "nothing", "é😀 a.b+c@mail-1.example.com, x@y and a@b.c_d@e.f g@@h.i", "1.2.3.4.5.6.7.8 999.1.1.1 001.02.3.255",
    "4111 1111 1111 1111 or 4111-1111-1111-1112 and 4111111111111111 0 000000000000", "+1 (555) 010-2030 +44 20 7946 0958. +12 +1234567890123456",
    "1" * 30_000, "a" * 30_000, "1 " * 20_000, "x@y.z " * 2_000, "+1" + " " * 20_000 + "2", "99999999999999999999.1.1.1", "１.2.3.4 ٣.2.3.4"]


def plain(text):
    return sorted((m.start(), place, m.end()) for place, (pattern, holds) in enumerate(PLAIN)
                  for m in re.finditer(pattern, text or "") if holds(m[0]))


def test_fixed_formats(spark, sf01):
    docs = spark.read.parquet(f"{sf01}/documents.parquet")
    texts = MADE_UP + [r.text for r in docs.collect()]
    rows = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "id int, text string, personal string")
    found = pd.find_personal(rows, pd.learn_personal(docs)).collect()
    assert len(found) == len(texts)
    added = 0
    for row in found:
        spans = [(s.start, pd.KINDS.index(s.kind), s.end) for s in row.personal]
        assert spans == sorted(spans)
        assert [s for s in spans if s[1] < 4] == plain(row.text)
        added += sum(s[1] == 4 for s in spans) if row.id >= len(MADE_UP) else 0
    assert added <= 0.01 * len(texts)


def test_reliabilities(spark):
    """Two good labelers and one that guesses: the guesser counts for little."""
    rows = [([1, 1, 1], 400), ([1, 1, -1], 390), ([-1, -1, 1], 410), ([-1, -1, -1], 400),
            ([1, -1, 1], 20), ([-1, 1, -1], 20), ([0, 0, 1], 50), ([1, 0, 0], 30)]
    patterns = spark.createDataFrame(rows, "votes array<int>, n long")
    found = {tuple(r.votes): r.personal for r in pd.reliabilities(patterns, 3).collect()}
    assert found[1, 1, -1] > 0.95 and found[-1, -1, 1] < 0.05
    assert abs(found[0, 0, 1] - 0.5) < 0.1 and found[1, 0, 0] > 0.9


def test_labelers_add_spans(spark):
    near = [f"please call me on phone (555) 010-{i:04d} soon" for i in range(200)]
    far = [f"in table 2019-05-{i % 28 + 1:02d} was noted, page 2010 2011 there" for i in range(200)]
    docs = spark.createDataFrame([*enumerate(near + far)], "id int, text string")
    classifier = pd.learn_personal(docs)
    found = {r.id: r.personal for r in pd.find_personal(docs, classifier).collect()}
    assert all([s.kind for s in found[i]] == ["other"] for i in range(200))
    assert not any(found[i] for i in range(200, 400))
    empty = docs.limit(0)
    assert pd.find_personal(empty, pd.learn_personal(empty)).count() == 0


def test_long_log_in_linear_time(spark):
    """A made-up log of addresses and numbers, long enough that comparing all pairs would take minutes."""
    lines = [f"10.{i // 65536}.{i // 256 % 256}.{i % 256} order 12 34 56 78 {i % 10}" for i in range(100_000)]
    docs = spark.createDataFrame([(1, "\n".join(lines))], "doc_id long, text string")
    known = docs.select(F.posexplode(pd.fixed_spans(F.col("text")))).select("pos", "col.*")
    place, expected = 0, []
    for line in lines:
        expected.append((place, place + line.index(" ")))
        place += len(line) + 1
    start = time.monotonic()
    assert [(r.start, r.end) for r in known.orderBy("pos").collect()] == expected
    found = docs.select(F.size(pd.candidates(F.col("text"), pd.fixed_spans(F.col("text")))).alias("n")).first().n
    assert found == len(lines)
    assert time.monotonic() - start < 100


def test_spans_apart_from_others(spark):
    rnd = random.Random(8)
    span = lambda: (a := rnd.randrange(60), a + rnd.randrange(1, 12))
    rows = [([span() for _ in range(rnd.randrange(9))], [span() for _ in range(rnd.randrange(9))]) for _ in range(400)]
    kind = "array<struct<start: int, end: int>>"
    table = spark.createDataFrame(rows, f"a {kind}, b {kind}")
    for row in table.withColumn("kept", apart_from(F.col("a"), F.col("b"))).collect():
        assert row.kept == [s for s in row.a if not any(s.start < t.end and t.start < s.end for t in row.b)]
