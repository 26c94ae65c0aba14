"""Reports on decisions built here: ties, and hourly clients."""

import random

from tollgate.operators import reports

ROWS = "request_key string, client_id string, received_ms long, granted_ms long, wait_ms long, outcome string"


def test_bursts_keep_equal_times_together(spark):
    """Many requests share a time; the window buffers are forced to spill between them."""
    rnd = random.Random(3)
    times = [i * 15_000 for i in range(4)]
    rows = [("global", "a", t, t + rnd.randrange(99), 0, "granted") for t in times for _ in range(50)]
    rnd.shuffle(rows)
    limits = {"spark.sql.windowExec.buffer.in.memory.threshold": "20",
              "spark.sql.windowExec.buffer.spill.threshold": "20"}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        found = reports.client_bursts(spark.createDataFrame(rows, ROWS)).collect()
    finally:
        for key in limits:
            spark.conf.unset(key)
    assert sorted((r.burst_start_ms, r.burst_end_ms, r.requests) for r in found) == [(t, t, 50) for t in times]


def test_active_clients(spark):
    hour = 3_600_000
    rows = [("global", f"c{i % 40}", i % 2 * hour + i, None, None, ("granted", "expired", "unrouted")[i % 3])
            for i in range(1200)]
    found = reports.active_clients_per_hour(spark.createDataFrame(rows, ROWS)).collect()
    assert {(r.request_key, r.hour_start_ms, r.requests) for r in found} == {("global", 0, 400), ("global", hour, 400)}
    assert all(abs(r.clients - 20) <= 1 for r in found)
