"""Queries over the stored request topic (``quota_messages``).

They share one lazy pipeline: read records with the fixed schema, decode,
route to valid policies (``quota_policies``), test expiry, throttle.  Only
the throttle shuffles the requests; copies of a stored record are removed
inside that shuffle rather than by a shuffle of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollgate import schemas
from tollgate.operators import outputs, reports
from tollgate.operators.chunked_limiter import skip_late
from tollgate.operators.decide import (
    GRANTED,
    LIMITER_KEY,
    TOPIC_ORDER,
    checkpoint_clustered,
    decide,
    request_outcomes,
)
from tollgate.operators.decode import decode_requests, quarantine
from tollgate.operators.expiry import drop_expired
from tollgate.operators.policies import valid_policies, validate_policies
from tollgate.operators.route import route_requests
from tollgate.operators.throttle import cluster_by_chunk, throttle_clustered
from tollgate.sources.tables import distinct_records, read_policies, read_records, table_path

# Policies to compare on real traffic: request key, burst and period in ms.
CANDIDATES = (("global", 50, 1000), ("global", 25, 1000), ("global", 100, 2000),
              ("identify", 1, 5000), ("identify", 2, 5000), ("identify", 2, 10000))

DECISION_COLUMNS = schemas.TOPIC_REQUEST_COLUMNS + ["outcome", "granted_ms", "wait_ms"]
LATE_COLUMNS = schemas.TOPIC_REQUEST_COLUMNS + ["granted_ms", "lateness_ms"]


def topic_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored records of the request topic, one row per record position."""
    return distinct_records(read_records(spark, table_path(tables_dir, "quota_messages")))


def _raw_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_records(spark, table_path(tables_dir, "quota_messages"))


def policies_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valid_policies(read_policies(spark, table_path(tables_dir, "quota_policies")))


def checked_policies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct policy row, marked valid or rejected with a reason."""
    return validate_policies(read_policies(spark, table_path(tables_dir, "quota_policies")))


def topic_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests, one per distinct record that decodes."""
    return decode_requests(topic_records(spark, tables_dir))


def topic_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct records that cannot be decoded, with the reason."""
    return quarantine(topic_records(spark, tables_dir))


def fresh_topic_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests that had not expired on receipt."""
    return drop_expired(topic_requests(spark, tables_dir))


def routed_topic_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests whose key has a valid policy, with burst and period."""
    routed = route_requests(topic_requests(spark, tables_dir), policies_of(spark, tables_dir))
    return routed.select(*schemas.TOPIC_REQUEST_COLUMNS, "burst", "period_ms")


def decided_topic(spark: SparkSession, tables_dir: str, keep_key: bool = False) -> DataFrame:
    """Every decoded request decided, keeping the policy columns.

    Decoding is narrow; the copies of a record are dropped inside the
    throttle's shuffle (granted rows) or by a shuffle of the other rows.
    """
    columns = schemas.TOPIC_REQUEST_COLUMNS + (["key"] if keep_key else [])
    records = _raw_records(spark, tables_dir)
    requests = decode_requests(records) if not keep_key else _decode_keeping_key(records)
    return decide(requests.select(*columns), policies_of(spark, tables_dir), order=TOPIC_ORDER,
                  dedupe_on=schemas.RECORD_POSITION)


def topic_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded request with its outcome and policy, without grant times."""
    return request_outcomes(decode_requests(_raw_records(spark, tables_dir)), policies_of(spark, tables_dir),
                            dedupe_on=schemas.RECORD_POSITION)


def _decode_keeping_key(records: DataFrame) -> DataFrame:
    from tollgate.operators.decode import with_decoded_fields
    return with_decoded_fields(records).where(F.col("reason").isNull())


def topic_decisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole handler: each decoded request granted, expired or unrouted."""
    return decided_topic(spark, tables_dir).select(*DECISION_COLUMNS)


def throttle_key(spark: SparkSession, tables_dir: str, request_key: str, burst: int,
                 period_ms: int) -> DataFrame:
    """Throttle the fresh requests of one key under a given burst and period.

    The policy table is not consulted, so candidate policies can be tried on
    real traffic before they are deployed.
    """
    requests = drop_expired(decode_requests(_raw_records(spark, tables_dir)))
    one_key = requests.where(F.col("request_key") == F.lit(request_key))
    return _throttle_once(one_key, ["client_id"], int(burst), int(period_ms))


def _throttle_once(requests: DataFrame, keys: list[str], burst: int | str, period: int | str) -> DataFrame:
    """Read and shuffle the requests once; every step of the throttle works on the written result."""
    clustered = checkpoint_clustered(cluster_by_chunk(requests, keys, "received_ms",
                                                      dedupe_on=schemas.RECORD_POSITION))
    return throttle_clustered(clustered, keys, "received_ms", TOPIC_ORDER, burst, period)


def policy_candidates(spark: SparkSession, tables_dir: str,
                      candidates: tuple[tuple[str, int, int], ...] = CANDIDATES) -> DataFrame:
    """Grant times and waits of the same requests under several candidate policies.

    All candidates share one pass: each request is copied to the candidates
    of its key, and a candidate is part of the limiter key.
    """
    requests = drop_expired(decode_requests(_raw_records(spark, tables_dir)))
    table = spark.createDataFrame(sorted(set(candidates)), "request_key string, burst int, period_ms long")
    copied = requests.join(F.broadcast(table), "request_key")
    granted = _throttle_once(copied, ["request_key", "burst", "period_ms", "client_id"], "burst", "period_ms")
    return granted.select("request_key", "burst", "period_ms", "topic", "partition", "offset", "client_id",
                          "received_ms", "granted_ms", "wait_ms")


def global_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants of global requests: 50 per client per second."""
    return throttle_key(spark, tables_dir, "global", 50, 1000).select(
        "topic", "partition", "offset", "client_id", "source_cluster", "received_ms",
        "expires_at_ms", "granted_ms", "wait_ms")


def identify_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants of identify requests: one per client per five seconds."""
    return throttle_key(spark, tables_dir, "identify", 1, 5000).select(
        "topic", "partition", "offset", "client_id", "source_cluster", "received_ms",
        "expires_at_ms", "granted_ms", "wait_ms")


def custom_grants(spark: SparkSession, tables_dir: str, request_key: str = "global",
                  burst: int = 50, period_ms: int = 1000) -> DataFrame:
    """Grants of one key under a candidate burst and period."""
    return throttle_key(spark, tables_dir, request_key, burst, period_ms).select(
        "topic", "partition", "offset", "client_id", "received_ms", "granted_ms", "wait_ms")


def topic_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One reply row per granted request."""
    return outputs.replies(decided_topic(spark, tables_dir, keep_key=True))


def topic_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outputs.audit_log(decided_topic(spark, tables_dir))


def topic_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outputs.client_registry(topic_outcomes(spark, tables_dir))


def topic_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.decision_summary(decided_topic(spark, tables_dir))


def topic_client_waits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_wait_summary(decided_topic(spark, tables_dir))


def topic_top_waiting(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.top_waiting_clients(topic_client_waits(spark, tables_dir))


def topic_late_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_grants(decided_topic(spark, tables_dir)).select(*LATE_COLUMNS)


def topic_grant_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.grant_rate_per_minute(decided_topic(spark, tables_dir))


def topic_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.backlog_per_minute(decided_topic(spark, tables_dir))


def topic_peak_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    policies = policies_of(spark, tables_dir)
    # The distinct periods of the policy table: a handful of values.
    periods = [r[0] for r in policies.select("period_ms").distinct().collect()]
    return reports.peak_window_grants(decided_topic(spark, tables_dir), periods)


def topic_wait_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wait_histogram(decided_topic(spark, tables_dir))


def topic_wait_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.wait_percentiles(decided_topic(spark, tables_dir))


def topic_active_clients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.active_clients_per_hour(topic_outcomes(spark, tables_dir))


def topic_expired_by_cluster(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.expired_by_cluster(topic_outcomes(spark, tables_dir))


def topic_cluster_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.cluster_quota_share(topic_outcomes(spark, tables_dir))


def topic_unrouted_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.unrouted_keys(topic_outcomes(spark, tables_dir))


def topic_producer_retries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.producer_retries(topic_outcomes(spark, tables_dir))


def topic_cluster_blocking(spark: SparkSession, tables_dir: str) -> DataFrame:
    decisions = decide(decode_requests(_raw_records(spark, tables_dir)), policies_of(spark, tables_dir),
                       order=TOPIC_ORDER, dedupe_on=schemas.RECORD_POSITION, keep_sequence=True)
    return reports.cluster_blocking(decisions.where(F.col("outcome") == GRANTED))


def topic_without_late_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grant times if requests whose client has given up waiting used no quota."""
    return skip_late(decided_topic(spark, tables_dir).where(F.col("outcome") == GRANTED))


def topic_client_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.client_bursts(decided_topic(spark, tables_dir))


__all__ = [name for name in dir() if name.startswith("topic_")] + [
    "decided_topic", "throttle_key", "global_grants", "identify_grants", "custom_grants",
    "checked_policies", "policies_of", "fresh_topic_requests", "routed_topic_requests",
    "LIMITER_KEY"]
