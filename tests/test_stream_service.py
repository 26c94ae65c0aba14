"""The streaming service against the batch handler, over records built here.

The records are made up for the test: two clients, both policies, a record
stored twice, an expired request, an unknown key and an undecodable payload.
They arrive in two slices with a stop and restart between them.
"""

import datetime
import json
import uuid

from pyspark.sql import functions as F

from tollgate import schemas
from tollgate.operators.decide import TOPIC_ORDER, decide
from tollgate.operators.decode import decode_requests
from tollgate.operators.policies import policy_table
from tollgate.session import new_run_dir
from tollgate.sources.tables import distinct_records, read_records
from tollgate.streaming import minutes, service

BASE_MS = 1_700_000_000_000


def _record(offset, key, client, at_ms, expires=None, payload=None, request_id=None):
    value = payload if payload is not None else json.dumps({"requestExpiresAt": expires}).encode()
    headers = [("clientId", client.encode()), ("sourceCluster", b"eu-1"),
               ("requestId", str(request_id if request_id is not None else 1000 + offset).encode())]
    stamp = datetime.datetime.fromtimestamp(at_ms / 1000, tz=datetime.timezone.utc).replace(tzinfo=None)
    return (key.encode(), value, "requests", 0, offset, stamp, 0, headers)


def _slices():
    first, second = [], []
    offset = 0
    for i in range(12):
        first.append(_record(offset, "identify", "a", BASE_MS + i * 700))
        offset += 1
    for i in range(80):
        first.append(_record(offset, "global", "b", BASE_MS + i * 10))
        offset += 1
    first.append(_record(offset, "global", "b", BASE_MS + 900, expires=BASE_MS - 10_000))
    offset += 1
    first.append(_record(offset, "nobody", "b", BASE_MS + 900))
    offset += 1
    first.append(_record(offset, "global", "b", BASE_MS + 901, payload=b'{"requestExpiresAt": "1"}'))
    offset += 1
    for i in range(40):
        second.append(_record(offset, "global", "b", BASE_MS + 2_000 + i * 5,
                              request_id=9_007_199_254_740_993 + i))
        offset += 1
    for i in range(5):
        second.append(_record(offset, "identify", "a", BASE_MS + 9_000 + i))
        offset += 1
    second.append(first[3])  # the same record stored again
    return first, second


def test_stream_equals_batch_across_a_restart(spark):
    run = new_run_dir(spark, f"stream-test-{uuid.uuid4().hex[:6]}")
    stage, out, checkpoints = f"{run}/stage", f"{run}/out", f"{run}/checkpoints"
    policies = policy_table(spark, [("global", 50, 1000), ("identify", 1, 5000)])
    first, second = _slices()
    for part in (first, second):
        spark.createDataFrame(part, schemas.RECORD).coalesce(1).write.mode("append").parquet(stage)
        records = read_records(spark, stage, streaming=True, options={"maxFilesPerTrigger": "1"})
        service.start_intake(records, out, checkpoints).awaitTermination()
        service.drain(service.start_limiter(spark, out, policies, checkpoints))

    batch_records = distinct_records(spark.createDataFrame(first + second, schemas.RECORD))
    batch = decide(decode_requests(batch_records), policies, TOPIC_ORDER, materialize=False)
    expected = {(r.offset, r.granted_ms) for r in batch.where("outcome = 'granted'").collect()}
    grants = service.stream_grants(spark, out).collect()
    assert {(r.offset, r.granted_ms) for r in grants} == expected
    assert len(grants) == len(expected)

    replies = service.stream_releases(spark, out).collect()
    assert sorted(r.request_offset for r in replies) == sorted(o for o, _ in expected)
    assert all(r.released_ms >= r.granted_ms for r in replies)
    published = service.stream_replies(spark, out).collect()
    assert len(published) == len(expected) and all(r.value is None for r in published)
    assert all([h.key for h in r.headers] == ["clientId", "requestId", "sourceCluster"] for r in published)
    ids = {r.request_offset: r.request_id for r in replies}
    assert ids[first[-1][4] + 1] == 9_007_199_254_740_993

    intake = service.stream_intake(spark, out)
    assert intake.count() == len(first) + len(second) - 1
    assert intake.where(F.col("status") == "bad_payload").count() == 1

    summary = {r.request_key: r for r in service.stream_summary(spark, out).collect()}
    assert summary["global"].expired == 1 and summary["global"].granted == 120
    assert summary["identify"].granted == 17
    registry = service.stream_registry(spark, out).collect()
    assert sorted((r.request_key, r.client_id, r.first_seen_ms) for r in registry) == [
        ("global", "b", BASE_MS), ("identify", "a", BASE_MS)]


def test_late_requests_are_handled_and_minutes_written_once(spark):
    """Requests far behind the others, one after its minute was written, all leave their traces."""
    run = new_run_dir(spark, f"stream-late-{uuid.uuid4().hex[:6]}")
    stage, out, checkpoints = f"{run}/stage", f"{run}/out", f"{run}/checkpoints"
    policies = policy_table(spark, [("identify", 1, 5000)])
    hour = 3_600_000
    parts = [[_record(i, "identify", f"c{i}", BASE_MS + i * hour) for i in range(4)],
             [_record(9, "identify", "late", BASE_MS - 5 * hour), _record(10, "identify", "c3", BASE_MS + 9 * hour)]]
    for part in parts:
        spark.createDataFrame(part, schemas.RECORD).write.mode("append").parquet(stage)
        service.start_intake(read_records(spark, stage, streaming=True), out, checkpoints).awaitTermination()
        service.drain(service.start_limiter(spark, out, policies, checkpoints))
        minutes.start_grant_rate(spark, out, checkpoints).awaitTermination()
    minutes.end_input(spark, out)
    minutes.start_grant_rate(spark, out, checkpoints).awaitTermination()
    offsets = [r[4] for part in parts for r in part]
    assert sorted(r.offset for r in service.stream_grants(spark, out).collect()) == offsets
    audit = service.stream_audit(spark, out)
    assert sorted(r.offset for r in audit.where("event = 'granted'").collect()) == offsets
    written = [r.minute_start_ms for r in minutes.read_grant_rate(spark, out).collect()]
    assert len(written) == len(set(written)) == 5
    late = minutes.missed_grants(spark, out).collect()
    assert [(r.minute_start_ms, r.grants) for r in late] == [((BASE_MS - 5 * hour) // 60_000 * 60_000, 1)]
