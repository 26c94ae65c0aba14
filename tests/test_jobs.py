"""The jobs' written tables, and runs that continue one another."""

import datetime
import os

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, duck, rows_of_spark
from tollgate import schemas
from tollgate.plans import replay, request_log, topic
from tollgate.plans import topic_sql as sql
from tollgate.session import new_run_dir
from tollgate.sources.tables import table_path

def test_replay_writes_every_table_once(spark, sf001):
    out = new_run_dir(spark, "replay-test")
    for _ in range(2):
        replay.run_topic_replay(spark, table_path(sf001, "quota_messages"), table_path(sf001, "quota_policies"), out)
    read = lambda name: spark.read.parquet(f"{out}/{name}")
    granted = read("decisions").where("outcome = 'granted'").count()
    assert read("replies").count() == granted > 0
    con = duck(sf001)
    assert_same_rows(read("decisions").select(*topic.DECISION_COLUMNS), con, sql.TOPIC_DECISIONS_SQL)
    assert_same_rows(read("audit"), con, sql.TOPIC_AUDIT_SQL)
    assert_same_rows(read("registry"), con, sql.TOPIC_REGISTRY_SQL)
    assert_same_rows(read("quarantine"), con, sql.TOPIC_QUARANTINE_SQL)


@pytest.mark.parametrize("share", [0.0, 0.1, 0.9, 1.1])
def test_resume_at_any_cut(spark, sf001, share):
    low, high = topic.topic_requests(spark, sf001).agg(F.min("received_ms"), F.max("received_ms")).first()
    cut = int(low + share * (high - low))
    found = replay.run_resume_replay(spark, sf001, new_run_dir(spark, "resume-test"), cut)
    assert_same_rows(found, duck(sf001), sql.TOPIC_DECISIONS_SQL, f"cut at {share}")


def test_resumed_runs_share_the_decoded_topic(spark):
    """Three requests and a broken payload, all made up for the test."""
    root, at = new_run_dir(spark, "resume-decoded"), datetime.datetime(2026, 3, 2, tzinfo=datetime.UTC)
    records = [(b"identify", b"{x" if i == 3 else b'{"requestExpiresAt":null}', "t", 0, i, at + datetime.timedelta(seconds=i),
                0, [("clientId", b"7")]) for i in range(4)]
    spark.createDataFrame(records, schemas.RECORD).write.parquet(table_path(root, "quota_messages"))
    spark.createDataFrame([("identify", 1, 5000)], "request_key string, burst int, period_ms long").write.parquet(
        table_path(root, "quota_policies"))
    found = replay.run_resume_replay(spark, root, f"{root}/out").orderBy("offset")
    assert [r.wait_ms for r in found.collect()] == [0, 4000, 8000]
    decoded = spark.read.parquet(f"{root}/out/requests")
    assert sorted(decoded.collect()) == sorted(topic.topic_requests(spark, root).collect())


def test_second_day_continues_the_first(spark, sf001):
    """The log cut in two days, each with its own tables folder, equals one run over both."""
    root = new_run_dir(spark, "two-days")
    log = spark.read.parquet(table_path(sf001, "request_log"))
    cut = log.agg(F.expr("percentile_approx(received_ms, 0.5)")).first()[0]
    days = {"2026-03-02": log.where(F.col("received_ms") < cut), "2026-03-03": log.where(F.col("received_ms") >= cut)}
    found = []
    for day, rows in days.items():
        tables = os.path.join(root, day)
        rows.write.parquet(table_path(tables, "request_log"))
        for name in ("quota_policies", "limiter_snapshot"):
            spark.read.parquet(table_path(sf001, name)).write.parquet(table_path(tables, name))
        for _ in range(2):  # running a day again changes nothing
            result = request_log.run_daily_carryover(spark, tables, f"{root}/out-{day}", f"{root}/state", day)
        found += rows_of_spark(result)
    assert sorted(found, key=repr) == rows_of_spark(request_log.carryover_decisions(spark, sf001))


def test_daily_report_agrees_with_decisions(spark, sf001):
    out = new_run_dir(spark, "report-test")
    daily = replay.run_daily_report(spark, sf001, out)
    counted = daily.where("requests > 0").drop("peak_minute_grants", "peak_waiting")
    con = duck(sf001)
    assert_same_rows(counted.withColumn("day", F.col("day").cast("string")), con, sql.DAILY_COUNTS_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/grant_rate_per_minute"), con, sql.TOPIC_GRANT_RATE_SQL)
    assert_same_rows(spark.read.parquet(f"{out}/backlog_per_minute"), con, sql.TOPIC_BACKLOG_SQL)
    peak = spark.read.parquet(f"{out}/backlog_per_minute").groupBy("request_key").agg(F.max("waiting"))
    assert rows_of_spark(peak) == rows_of_spark(
        daily.where("peak_waiting > 0").groupBy("request_key").agg(F.max("peak_waiting")))


def test_published_replies(spark, sf001):
    records = replay.published_replies(spark, sf001).collect()
    replies = topic.topic_replies(spark, sf001).collect()
    expected = sorted((bytes(r.key), [(k, str(v).encode()) for k, v in (
        ("clientId", r.client_id), ("requestId", r.request_id), ("sourceCluster", r.source_cluster))
        if v is not None]) for r in replies)
    assert sorted((bytes(r.key), [(h.key, bytes(h.value)) for h in r.headers]) for r in records) == expected
    assert all(r.value is None for r in records)


def test_candidates_match_single_runs(spark, sf001):
    found = topic.policy_candidates(spark, sf001).cache()
    for key, burst, period in (("global", 50, 1000), ("global", 25, 1000), ("identify", 2, 10000)):
        one = found.where((F.col("request_key") == key) & (F.col("burst") == burst) & (F.col("period_ms") == period))
        assert rows_of_spark(one.drop("request_key", "burst", "period_ms")) == rows_of_spark(
            topic.custom_grants(spark, sf001, key, burst, period))


@pytest.mark.parametrize("tables", ["sf001", "odd"])
def test_cluster_blocking_adds_up(spark, request, tables):
    tables_dir = request.getfixturevalue(tables)
    blocked = topic.topic_cluster_blocking(spark, tables_dir).groupBy("request_key", "client_id").agg(
        F.sum("delayed"), F.sum("total_wait_ms"), F.max("max_wait_ms"))
    waits = topic.topic_client_waits(spark, tables_dir).where("delayed > 0").select(
        "request_key", "client_id", "delayed", "total_wait_ms", "max_wait_ms")
    assert rows_of_spark(blocked) == rows_of_spark(waits)


def test_one_scan_and_one_shuffle(spark, sf001):
    """The throttle of one key reads a written copy: no scan of the topic, no shuffle of all requests."""
    plan = topic.global_grants(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" not in plan and "REPARTITION_BY_NUM" not in plan
