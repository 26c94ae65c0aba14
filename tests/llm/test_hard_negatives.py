"""Hard negatives against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from tollgate.llm import hard_negatives
from tollgate.llm.hard_negatives import mine_hard_negatives


def plain_negatives(rows, step, positives=5, negatives=10):
    used = {}
    for vec_id, label, vector in rows:
        if None not in (vec_id, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            row = label, [math.floor(256 * x) for x in vector]
            used[vec_id] = min(used.get(vec_id, row), row)
    found = set()
    for anchor, (label, vector) in used.items():
        if anchor % step:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), i, own) for i, (own, other) in used.items()
                        if i != anchor and len(other) == len(vector))
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            inside = [s for s in scored if s[2] != label and 30 * -score <= 100 * -s[0] <= 90 * -score]
            found |= {(anchor, positive, rank, i, -score, -s) for rank, (s, i, _) in enumerate(inside[:negatives], 1)}
    return found


def vectors(rnd, n, width=20):
    centres = [[rnd.gauss(0, 0.2) for _ in range(width)] for _ in range(4)]
    return [(i, rnd.randrange(4), [x + rnd.gauss(0, 0.1) for x in rnd.choice(centres)]) for i in range(n)]


def test_matches_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_IN_BLOCK", 150)
    monkeypatch.setattr(hard_negatives, "ANCHORS_IN_BLOCK", 20)
    rnd = random.Random(4)
    rows = vectors(rnd, 700)
    # One vector that many rows share, and rows that take no part or are odd.
    rows += [(1000 + i, i % 3, rows[7][2]) for i in range(300)]
    rows += [(2000, None, rows[1][2]), (2010, 1, None), (2020, 1, [None] * 20), (2030, 1, [float("nan")] * 20),
             (2040, 2, [float("inf")] + [0.1] * 19), (None, 1, rows[2][2]), rows[0], rows[10],
             (2050, 1, []), (2060, 1, [0.5, 0.2]), (2070, 1, [0.5, 0.1]), (2071, 2, [0.2, 0.1]), (2080, 3, [0.0] * 20)]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, label int, embedding array<float>, score string")
    table = table.repartition(5)
    rows = [(r.vec_id, r.label, r.embedding) for r in table.collect()]
    found = [tuple(r) for r in mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(found) > 500
    assert len(found) == len(set(found))
    assert set(found) == plain_negatives(rows, 10)


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert mine_hard_negatives(table, F.col("vec_id") % 10 == 0).count() == 0
