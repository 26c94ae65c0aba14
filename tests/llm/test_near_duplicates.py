"""Near-duplicate groups against a comparison of every pair, on texts made up for the test."""

import random

import numpy as np
import xxhash

from tollgate.llm import near_duplicates as nd


def plain_simhash(text, n=3):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
             .translate({9: " ", 10: " ", 11: " ", 12: " ", 13: " "}).split(" ") if w]
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups_by_pairs(prints):
    root = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 3 and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def test_groups_match_all_pairs(spark):
    rnd = random.Random(7)
    words = [f"w{i}é" for i in range(400)]
    texts = [None, "", " \n", "Solo", "solo", "two words", "a\x0bb\tc d", "A B C D", "x y z q"]
    for _ in range(12):
        base = rnd.choices(words, k=rnd.choice([40, 300, 900]))
        for _ in range(10):
            copy = list(base)
            for _ in range(rnd.randrange(4)):
                copy[rnd.randrange(len(copy))] = rnd.choice(words)
            texts.append(" ".join(copy))
    rows = list(enumerate(texts, start=5))
    rnd.shuffle(rows)
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, fingerprint int")
    found = {r.doc_id: r for r in nd.near_duplicates(docs).collect()}
    prints = {i: plain_simhash(t) for i, t in rows}
    assert {i: r.fingerprint & (1 << 64) - 1 for i, r in found.items()} == prints
    expected = groups_by_pairs(prints)
    assert {i: r.component_id for i, r in found.items()} == expected
    assert len(set(expected.values())) < len(set(prints.values()))
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == set(expected.values())


def test_links_of_random_flips(spark):
    rnd = random.Random(3)
    values = set()
    for _ in range(60):
        value = rnd.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for b in rnd.sample(range(64), rnd.randrange(1, 6)):
                value ^= 1 << b
    prints = dict(enumerate(values))
    frame = spark.createDataFrame(
        [(int(np.uint64(v).astype(np.int64)), i) for i, v in prints.items()], "fingerprint long, node long")
    from tollgate.llm.components import component_roots

    expected = groups_by_pairs(prints)
    for segments in (2, 3, 5):
        roots = {r.node: r.low for r in component_roots(
            nd.fingerprint_links(frame, 3, segments)).collect()}
        assert {i: roots.get(i, i) for i in prints} == expected


def test_odd_rows_and_empty_table(spark):
    rows = [(None, "a b c d"), (3, "a b c d"), (3, "a b c d"), (None, "alone here now")]
    found = nd.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in found) == [(0, 0), (0, 3), (3, 3), (3, 3)]
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert nd.near_duplicates(empty).count() == 0
    assert nd.keep_one_of_each(empty).count() == 0


def test_one_row_of_each_group_stays(spark):
    rnd = random.Random(4)
    a, b, c, d, e = (" ".join(rnd.choices([f"w{i}" for i in range(300)], k=80)) for _ in range(5))
    rows = [(1, a, "x"), (1, a, "x"), (1, a, "y"), (2, a, "x"), (None, a, "x"),  # repeated, copied, without id
            (None, b, "x"), (None, b, "x"), (None, b.upper(), "x"),  # a group without any id
            (3, c, "x"), (4, c, "x"), (4, d, "x"),  # an id on a copy and on a text of its own
            (5, e, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    kept = nd.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    found = sorted((r.text.lower(), r.doc_id, r.source) for r in kept.collect())
    assert found == sorted([(a, 1, "x"), (b, None, "x"), (c, 3, "x"), (d, 4, "x"), (e, 5, None)])
