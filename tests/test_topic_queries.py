"""Each topic query against its reference SQL, on clean and on dirty tables."""

import pytest

from tests.compare import assert_same_rows, duck
from tollgate.plans import replay, topic, topic_health
from tollgate.plans import topic_sql as sql

CASES = {
    "records": (topic.topic_records, sql.TOPIC_RECORDS_SQL),
    "requests": (topic.topic_requests, sql.TOPIC_REQUESTS_SQL),
    "quarantine": (topic.topic_quarantine, sql.TOPIC_QUARANTINE_SQL),
    "fresh": (topic.fresh_topic_requests, sql.FRESH_TOPIC_REQUESTS_SQL),
    "routed": (topic.routed_topic_requests, sql.ROUTED_TOPIC_REQUESTS_SQL),
    "policies": (topic.checked_policies, sql.CHECKED_POLICIES_SQL),
    "decisions": (topic.topic_decisions, sql.TOPIC_DECISIONS_SQL),
    "global": (topic.global_grants, sql.GLOBAL_GRANTS_SQL),
    "identify": (topic.identify_grants, sql.IDENTIFY_GRANTS_SQL),
    "custom": (topic.custom_grants, sql.CUSTOM_GRANTS_SQL),
    "registry": (topic.topic_registry, sql.TOPIC_REGISTRY_SQL),
    "audit": (topic.topic_audit, sql.TOPIC_AUDIT_SQL),
    "replies": (topic.topic_replies, sql.TOPIC_REPLIES_SQL),
    "summary": (topic.topic_summary, sql.TOPIC_SUMMARY_SQL),
    "client_waits": (topic.topic_client_waits, sql.TOPIC_CLIENT_WAITS_SQL),
    "top_waiting": (topic.topic_top_waiting, sql.TOPIC_TOP_WAITING_SQL),
    "late": (topic.topic_late_grants, sql.TOPIC_LATE_GRANTS_SQL),
    "grant_rate": (topic.topic_grant_rate, sql.TOPIC_GRANT_RATE_SQL),
    "histogram": (topic.topic_wait_histogram, sql.TOPIC_WAIT_HISTOGRAM_SQL),
    "expired_by_cluster": (topic.topic_expired_by_cluster, sql.TOPIC_EXPIRED_BY_CLUSTER_SQL),
    "cluster_share": (topic.topic_cluster_share, sql.TOPIC_CLUSTER_SHARE_SQL),
    "unrouted": (topic.topic_unrouted_keys, sql.TOPIC_UNROUTED_KEYS_SQL),
    "retries": (topic.topic_producer_retries, sql.TOPIC_PRODUCER_RETRIES_SQL),
    "bursts": (topic.topic_client_bursts, sql.TOPIC_CLIENT_BURSTS_SQL),
    "peaks": (topic.topic_peak_windows, sql.TOPIC_PEAK_WINDOWS_SQL),
    "backlog": (topic.topic_backlog, sql.TOPIC_BACKLOG_SQL),
    "partition_summary": (topic_health.partition_summary, sql.PARTITION_SUMMARY_SQL),
    "offset_gaps": (topic_health.offset_gaps, sql.OFFSET_GAPS_SQL),
    "out_of_order": (topic_health.out_of_order_records, sql.OUT_OF_ORDER_RECORDS_SQL),
    "replay_job": (replay.topic_replay_job, sql.TOPIC_DECISIONS_SQL),
    "resume_job": (replay.resume_replay_job, sql.TOPIC_DECISIONS_SQL),
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    query, reference = CASES[name]
    assert_same_rows(query(spark, tables_dir), duck(tables_dir), reference, f"{name}@{tables}")
