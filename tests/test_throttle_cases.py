"""Hand cases and brute-force checks of the throttle and the handler rules.

The rows are small and built here; they include ties, a client spread over
many time chunks, null deadlines and deadlines at the exact grace boundary.
"""

import math
import random

import numpy as np

from tollgate.operators.decide import LOG_ORDER, decide
from tollgate.operators.policies import policy_table
from tollgate.operators.reports import wait_percentiles
from tollgate.operators.throttle import throttle

REQUEST_SCHEMA = ("request_id long, request_key string, client_id string, source_cluster string, "
                  "received_ms long, expires_at_ms long")


def sequential_grants(arrivals, burst, period):
    """The sliding-log limiter as a plain loop over one queue."""
    grants = []
    for a in arrivals:
        g = a if len(grants) < burst else max(a, grants[-burst] + period)
        grants.append(g)
    return grants


def _requests(spark, rows):
    return spark.createDataFrame(rows, REQUEST_SCHEMA)


def _decided(spark, rows, policies=(("global", 50, 1000), ("identify", 1, 5000)), grace_ms=5000):
    result = decide(_requests(spark, rows), policy_table(spark, list(policies)), LOG_ORDER,
                    grace_ms=grace_ms, materialize=False)
    return {r.request_id: r for r in result.collect()}


def test_small_queue_matches_hand_values(spark):
    rows = [(i, "k", "c", None, a, None) for i, a in enumerate([0, 900, 900, 1000, 1000])]
    got = _decided(spark, rows, policies=[("k", 2, 1000)])
    assert [got[i].granted_ms for i in range(5)] == [0, 900, 1000, 1900, 2000]
    assert [got[i].wait_ms for i in range(5)] == [0, 0, 100, 900, 1000]


def test_expiry_rules(spark):
    rows = [
        (1, "identify", "c", "a", 10_000, 5_000),    # exactly grace past: admitted
        (2, "identify", "c", "a", 10_001, 5_000),    # one ms more: expired
        (3, "identify", "c", "a", 10_002, None),     # no deadline: never expires
        (4, "identify", "c", "a", 10_003, 9_223_372_036_854_775_807),  # far deadline: no overflow
        (5, "nobody", "c", "a", 10_004, 0),          # unknown key: unrouted, not expired
    ]
    got = _decided(spark, rows)
    assert {i: got[i].outcome for i in got} == {1: "granted", 2: "expired", 3: "granted",
                                                4: "granted", 5: "unrouted"}
    # The expired request used no quota: 1, 3, 4 are granted 5 s apart.
    assert (got[1].granted_ms, got[3].granted_ms, got[4].granted_ms) == (10_000, 15_000, 20_000)
    assert got[2].granted_ms is None and got[5].granted_ms is None
    # Expiry is tested on receipt only, so request 4's grant may be past a deadline.
    assert got[3].wait_ms == 4_998


def test_policies_and_clients_have_separate_limiters(spark):
    rows = [(1, "identify", "c1", "a", 0, None), (2, "identify", "c1", "b", 0, None),
            (3, "identify", "c2", "a", 0, None), (4, "global", "c1", "a", 0, None)]
    got = _decided(spark, rows)
    # Clusters share a client's quota; other clients and the other key do not.
    assert sorted([got[1].granted_ms, got[2].granted_ms]) == [0, 5_000]
    assert got[3].granted_ms == 0 and got[4].granted_ms == 0


def test_repeated_request_uses_quota_again(spark):
    rows = [(1, "identify", "c", "a", 0, None), (2, "identify", "c", "a", 0, None)]
    got = _decided(spark, rows)
    assert sorted(r.granted_ms for r in got.values()) == [0, 5_000]


def test_throttle_equals_loop_over_many_chunks(spark):
    rng = random.Random(7)
    rows = []
    for client, count, spread in [("hot", 3000, 400_000), ("warm", 300, 200_000), ("cold", 5, 50_000)]:
        for _ in range(count):
            rows.append((len(rows), "k", client, None, rng.randrange(spread), None))
    for burst, period in [(1, 700), (3, 1000), (50, 1000)]:
        df = _requests(spark, rows)
        # Small chunks force the hot client across many chunks and tasks.
        result = throttle(df, ["request_key", "client_id"], "received_ms", LOG_ORDER, burst, period,
                          chunk_ms=7_000, num_partitions=5).collect()
        got = {r.request_id: r.granted_ms for r in result}
        for client in ("hot", "warm", "cold"):
            queue = sorted((a, i) for i, _, c, _, a, _ in rows if c == client)
            expected = sequential_grants([a for a, _ in queue], burst, period)
            assert [got[i] for _, i in queue] == expected, (client, burst, period)


def test_partitioning_changes_nothing(spark):
    rng = random.Random(3)
    rows = [(i, "k", f"c{rng.randrange(4)}", None, rng.randrange(100_000), None) for i in range(800)]
    df = _requests(spark, rows)
    one = throttle(df, ["request_key", "client_id"], "received_ms", LOG_ORDER, 2, 900,
                   chunk_ms=5_000, num_partitions=1)
    many = throttle(df.repartition(7), ["request_key", "client_id"], "received_ms", LOG_ORDER, 2, 900,
                    chunk_ms=20_000, num_partitions=9)
    assert (sorted((r.request_id, r.granted_ms) for r in one.collect())
            == sorted((r.request_id, r.granted_ms) for r in many.collect()))


def test_grant_laws(spark):
    rng = random.Random(11)
    rows = [(i, "k", "c", None, rng.randrange(60_000), None) for i in range(500)]
    result = throttle(_requests(spark, rows), ["request_key", "client_id"], "received_ms", LOG_ORDER,
                      4, 1000, chunk_ms=3_000).collect()
    queue = sorted(result, key=lambda r: (r.received_ms, r.request_id))
    grants = [r.granted_ms for r in queue]
    assert all(r.granted_ms >= r.received_ms for r in queue)
    assert grants == sorted(grants)
    assert all(grants[i] - grants[i - 4] >= 1000 for i in range(4, len(grants)))


def test_wait_percentiles_within_rank_error(spark):
    rng = random.Random(2)
    waits = [int(rng.expovariate(1 / 800)) for _ in range(4000)] + [0] * 500
    rows = [("k", "granted", w) for w in waits] + [("k", "expired", None)]
    decisions = spark.createDataFrame(rows, "request_key string, outcome string, wait_ms long")
    row = wait_percentiles(decisions).collect()[0]
    ordered = sorted(waits)
    n = len(ordered)
    assert row.granted == n and row.max_ms == ordered[-1]
    slack = max(1, math.ceil(0.01 * n))
    for q, value in [(0.5, row.p50_ms), (0.9, row.p90_ms), (0.99, row.p99_ms)]:
        rank = math.ceil(q * n)
        window = ordered[max(0, rank - 1 - slack):min(n, rank + slack)]
        assert value in window, (q, value)
    assert row.p50_ms <= row.p90_ms <= row.p99_ms <= row.max_ms
