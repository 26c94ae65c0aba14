"""Weighted SimHash and the permuted block tables against plain loops."""

import random

import numpy as np
import xxhash

from tollgate.llm import fingerprints as fp


def plain_fingerprint(text):
    words = [w for w in (text or "").lower().split() if w]
    total, ones = 0, [0] * 64
    for word in words:
        weight, value = min(len(word), 16) ** 2, xxhash.xxh64_intdigest(word.encode(), 42)
        total += weight
        for b in range(64):
            ones[b] += weight * (value >> b & 1)
    return fp.signed(sum(1 << b for b in range(64) if 2 * ones[b] > total))


def test_fingerprints_match_plain_votes(spark):
    rnd = random.Random(2)
    texts = [None, "", " \n ", "one", "One ONE", "é ß word", *(
        " ".join("x" * rnd.randrange(1, 25) + str(rnd.randrange(99)) for _ in range(n)) for n in (2, 50, 5000))]
    docs = spark.createDataFrame([*enumerate(texts), (3, "one"), (None, "no id"), (None, "other")],
                                 "id long, text string")
    found = {(r.id, r.fingerprint) for r in fp.text_fingerprints(docs, ["id"]).collect()}
    assert found == {*((i, plain_fingerprint(t)) for i, t in enumerate(texts)),
                     (None, plain_fingerprint("no id")), (None, plain_fingerprint("other"))}
    assert fp.text_fingerprints(docs.limit(0), ["id"]).count() == 0


def test_tables_find_every_near_fingerprint(spark):
    rnd = random.Random(4)
    values = {0}
    for _ in range(80):
        value = rnd.getrandbits(64)
        for _ in range(8):
            values.add(value)
            for b in rnd.sample(range(64), rnd.randrange(1, 4)):
                value ^= 1 << b
    signed = [int(np.uint64(v).astype(np.int64)) for v in values]
    stored = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    for radius, blocks in ((3, 6), (2, 5)):
        found = [tuple(r) for r in fp.near_fingerprints(stored, stored, radius, blocks).collect()]
        expected = {(a, b) for a in signed for b in signed if ((a ^ b) & (1 << 64) - 1).bit_count() <= radius}
        assert len(found) == len(expected) and set(found) == expected
