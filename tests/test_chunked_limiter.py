"""Rules that need the limiter request by request, against a plain loop per client."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tollgate.operators.chunked_limiter import skip_late
from tollgate.operators.decide import TOPIC_ORDER, decide
from tollgate.operators.decode import decode_requests
from tollgate.operators.policies import policy_table
from tollgate.plans import backfill, topic
from tollgate.session import new_run_dir

FAR = 9_223_372_036_854_775_807
COLUMNS = ("topic string, partition int, offset long, request_key string, client_id string, received_ms long, "
           "expires_at_ms long, burst int, period_ms long, granted_ms long")


def patient_grants(rows):
    """Position to grant time, or None for a request that gives up first."""
    queues, found = defaultdict(list), {}
    for r in sorted(rows, key=lambda r: (r.received_ms, r.partition, r.offset)):
        held = queues[r.request_key, r.client_id]
        g = r.received_ms if len(held) < r.burst else max(r.received_ms, held[-r.burst] + r.period_ms)
        late = r.expires_at_ms is not None and g > r.expires_at_ms + 5000
        found[r.partition, r.offset] = None if late else g
        if not late:
            held.append(g)
    return found


def check_skipped(found, granted):
    expected = patient_grants(granted)
    first = {(r.partition, r.offset): r.granted_ms for r in granted}
    assert len(found) == len(expected)
    for r in found:
        g = expected[r.partition, r.offset]
        assert r.outcome == ("too_late" if g is None else "granted")
        assert r.granted_ms == g
        if g is not None:
            assert r.wait_ms == g - r.received_ms
            assert r.earlier_ms == first[r.partition, r.offset] - g >= 0


@pytest.mark.parametrize("chunk_ms", [700, 20_000])
def test_skips_late_like_a_loop(spark, chunk_ms):
    rnd = random.Random(chunk_ms)
    rows = []
    for i in range(3000):
        # One overloaded client has a third of all requests.
        client, burst, period = rnd.choice([("hot", 1, 300), ("b", 3, 900), (f"c{i % 40}", 2, 1000)])
        at = rnd.randrange(300_000) if client != "hot" else rnd.randrange(250) * 1000
        expires = rnd.choice([None, FAR, at - 4000, at + rnd.randrange(-4990, 3000)])
        rows.append(("t", i % 3, i, "k", client, at, expires, burst, period, 0))
    table = spark.createDataFrame(rows, COLUMNS)
    found = skip_late(table, chunk_ms=chunk_ms).drop("earlier_ms").collect()
    expected = patient_grants(table.collect())
    assert {(r.partition, r.offset): r.granted_ms for r in found} == expected
    assert sum(g is None for g in expected.values()) > 100


def test_skips_late_on_stored_topic(spark, sf001):
    granted = topic.decided_topic(spark, sf001).where("outcome = 'granted'").collect()
    check_skipped(topic.topic_without_late_grants(spark, sf001).collect(), granted)


def decisions(table):
    columns = [*backfill.SAVED]
    return {(r.partition, r.offset): tuple(r[c] for c in columns) for r in table.select(*columns).collect()}


@pytest.mark.parametrize("late", ["partition % 2 = 1", "offset % 5 = 1"])
def test_late_partitions(spark, sf001, late):
    requests = decode_requests(topic.topic_records(spark, sf001))
    policies = topic.policies_of(spark, sf001)
    whole = decisions(decide(requests, policies, order=TOPIC_ORDER))
    path = new_run_dir(spark, "backfill-test")
    is_late = F.expr(late)
    first = decide(requests.where(~is_late), policies, order=TOPIC_ORDER)
    backfill.save_decisions(first, f"{path}/decisions")
    before = decisions(first)
    run = lambda: backfill.add_late_requests(spark, requests.where(is_late), policies, f"{path}/decisions",
                                             f"{path}/changes", chunk_ms=60_000)
    changes = {(r.partition, r.offset): r for r in run().collect()}
    assert decisions(spark.read.parquet(f"{path}/decisions")) == whole
    assert {p for p, r in changes.items() if r.change == "new"} == whole.keys() - before.keys()
    corrected = {p for p in before if before[p] != whole[p]}
    assert {p for p, r in changes.items() if r.change == "corrected"} == corrected
    # In these tables each client keeps to one partition.
    assert bool(corrected) == late.startswith("offset")
    granted = backfill.SAVED.index("granted_ms")
    for position, r in changes.items():
        assert r.granted_ms == whole[position][granted]
        assert r.previous_granted_ms == (before[position][granted] if r.change == "corrected" else None)
        assert r.change == "new" or r.granted_ms > r.previous_granted_ms
    files = set(spark.read.parquet(f"{path}/decisions").inputFiles())
    assert run().count() == 0
    assert set(spark.read.parquet(f"{path}/decisions").inputFiles()) == files


def test_few_clients_run_again(spark):
    policies = policy_table(spark, [("k", 1, 1000)])
    rows = [("t", 0, i, i, "k", f"c{i % 5}", None, i * 400, None) for i in range(500)]
    rows += [("t", 1, 0, 0, "k", "c1", None, 40_000, None)]
    requests = spark.createDataFrame(rows, (
        "topic string, partition int, offset long, request_id long, request_key string, client_id string, "
        "source_cluster string, received_ms long, expires_at_ms long"))
    saved = decide(requests.where("partition = 0"), policies, order=TOPIC_ORDER)
    late = requests.where("partition = 1").crossJoin(F.broadcast(policies.drop("request_key")))
    again = backfill.with_late_requests(saved, late, chunk_ms=10_000).collect()
    assert {r.client_id for r in again} == {"c1"}
    assert all(40_000 <= r.received_ms < 60_000 for r in again)


def test_late_requests_are_read_once(spark):
    """Half of the late requests delay saved ones; each is counted where it is read."""
    policies = policy_table(spark, [("k", 1, 1000)])
    columns = ("topic string, partition int, offset long, request_id long, request_key string, client_id string, "
               "source_cluster string, received_ms long, expires_at_ms long")
    saved = spark.createDataFrame([("t", 0, i, i, "k", f"c{i % 5}", None, i * 100, None) for i in range(100)], columns)
    late = spark.createDataFrame([("t", 1, i, i, "k", f"c{i % 10}", None, i * 100, None) for i in range(50)], columns)
    path, read = new_run_dir(spark, "read-once"), spark.sparkContext.accumulator(0)
    backfill.save_decisions(decide(saved, policies, order=TOPIC_ORDER), f"{path}/decisions")

    def counted(client):
        read.add(1)
        return client

    late = late.withColumn("client_id", F.udf(counted, "string").asNondeterministic()("client_id"))
    changes = backfill.add_late_requests(spark, late, policies, f"{path}/decisions", f"{path}/changes").collect()
    assert sum(r.change == "new" for r in changes) == 50 < len(changes)
    assert read.value == 50
