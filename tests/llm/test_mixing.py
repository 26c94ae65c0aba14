"""Source mixing against a plain loop that shares out the excess round by round."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tollgate.llm import mixing


def targets_by_rounds(sizes, weights, share, most):
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    full, total = set(), share * sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: most * sizes[s] if s in full else rest * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > most * sizes[s]}
        if not above:
            return target
        full |= above


def test_targets_and_copies(spark):
    rnd = random.Random(5)
    rows = [(i, " ".join(["w"] * rnd.randrange(1, 40)), rnd.choice(["a", "b", "b", "b", "é", "Z", "😀", "￮", None]))
            for i in range(4000)]
    rows += [(9001, None, "a"), (9002, "", "empty"), (9003, " \n\t\x0b", "empty"), (9004, " ", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.plan_copies(docs).collect()
    assert len(found) == len(rows)
    counts = {i: len((t or "").encode().split()) for i, t, _ in rows}
    assert {r.doc_id: r["size"] for r in found} == counts
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[r.source] += r["size"]
        taken[r.source] += r["size"] * r.copies
    expected = targets_by_rounds(sizes, (3, 1, 2), 1.5, 2.0)
    for r in found:
        assert abs(r.target - expected[r.source]) < 1e-6 * (1 + r.target)
        assert 0 <= r.copies <= 2
    for source, target in expected.items():
        assert abs(taken[source] - target) <= 0.1 * target
    again = {(r.doc_id, r.copies) for r in mixing.plan_copies(docs.repartition(3)).collect()}
    assert again == {(r.doc_id, r.copies) for r in found}


def test_mixed_rows_keep_columns(spark):
    rows = [(i, "one two three", s, i) for i, s in enumerate(["a"] * 30 + ["b"] * 3)] + [(None, "x", None, 0)] * 2
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, Size int").withColumn("target", F.lit("own"))
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns
    assert set(map(tuple, mixed.collect())) <= set(map(tuple, docs.collect()))
    copies = Counter(r.doc_id for r in mixed.collect())
    assert copies == {r.doc_id: r.n for r in mixing.plan_copies(docs.drop("Size")).groupBy("doc_id").agg(
        {"copies": "sum"}).toDF("doc_id", "n").collect() if r.n}
    empty = docs.limit(0)
    assert mixing.mix_documents(empty).count() == 0
