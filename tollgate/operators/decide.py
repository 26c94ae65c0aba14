"""The whole request handler as a table: granted, expired or unrouted."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tollgate.operators.expiry import is_expired
from tollgate.operators.route import attach_policy
from tollgate.functions.columns import floor_div
from tollgate.operators.route import join_small
from tollgate.operators.throttle import DEFAULT_CHUNK_MS, PRIOR_CHUNK, cluster_by_chunk, throttle_clustered
from tollgate.schemas import DEFAULT_GRACE_MS
from tollgate.session import work_root

GRANTED = "granted"
EXPIRED = "expired"
UNROUTED = "unrouted"
# Outcome of the prior grants carried over from an earlier run; such rows are
# only kept when ``keep_sequence`` asks for them.
PRIOR = "prior"

LIMITER_KEY = ["request_key", "client_id"]

# Queue order of topic requests: receipt time, then record position.
TOPIC_ORDER = ["received_ms", "partition", "offset", "topic"]
# Queue order of request-log requests: receipt time, then request id.
LOG_ORDER = ["received_ms", "request_id"]


def checkpoint_clustered(df: DataFrame) -> DataFrame:
    """Reliable checkpoint that keeps the hash partitioning of ``df``.

    The checkpoint records the physical plan's partitioning, but an adaptive
    plan reports none before it runs; so this one execution is planned
    without adaptive execution, and later windows and joins on the same keys
    read the checkpoint without another shuffle.
    """
    spark = df.sparkSession
    work_root(spark)
    previous = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return df.checkpoint(eager=True)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", previous)


def outcome_of(burst: Column, expires_at: Column, received: Column, grace_ms: int) -> Column:
    """Unknown keys are unrouted before expiry is tested; then expired, else granted."""
    return (F.when(burst.isNull(), F.lit(UNROUTED))
             .when(is_expired(expires_at, received, grace_ms), F.lit(EXPIRED))
             .otherwise(F.lit(GRANTED)))


def request_outcomes(requests: DataFrame, policies: DataFrame, grace_ms: int = DEFAULT_GRACE_MS,
                     dedupe_on: list[str] | None = None) -> DataFrame:
    """One row per request with its ``outcome`` and policy, but no grant times.

    Whether a request is granted, expired or unrouted does not depend on the
    throttle, so reports that need no times do without it.
    """
    routed = attach_policy(requests, policies).withColumn(
        "outcome", outcome_of(F.col("burst"), F.col("expires_at_ms"), F.col("received_ms"), grace_ms))
    return routed.dropDuplicates(dedupe_on) if dedupe_on else routed


def decide(requests: DataFrame, policies: DataFrame, order: list[str],
           grace_ms: int = DEFAULT_GRACE_MS, chunk_ms: int = DEFAULT_CHUNK_MS,
           dedupe_on: list[str] | None = None, prior: DataFrame | None = None,
           keep_sequence: bool = False, materialize: bool = True) -> DataFrame:
    """One row per request with ``outcome``, ``granted_ms`` and ``wait_ms``.

    Expiry is tested once, on receipt and before any quota is used, so an
    expired request costs nothing and a granted one may be granted after its
    deadline.  Granted requests are throttled per (request_key, client_id);
    source clusters of a client share its quota and keys do not.  When the
    input may hold exact copies of a request, ``dedupe_on`` names its
    identity; copies are then removed where the rows are shuffled anyway.

    ``prior`` continues the limiters of an earlier run: one row per
    (request_key, client_id) with ``grant_times``, that run's last grants
    (ascending, at most ``burst``).  They enter each queue ahead of the new
    requests as already granted.  With ``keep_sequence`` the result keeps
    ``_seq`` and ``_pair_total`` and also the prior grants, as rows with
    outcome ``prior``.  The result keeps the policy columns ``burst`` and
    ``period_ms``.
    """
    routed = attach_policy(requests, policies).withColumn(
        "outcome", outcome_of(F.col("burst"), F.col("expires_at_ms"), F.col("received_ms"), grace_ms))
    identity = list(dedupe_on) if dedupe_on else None
    chunk = None
    if prior is not None:
        with_policy = join_small(prior.select(*LIMITER_KEY, "grant_times"),
                                 policies.select("request_key", "burst", "period_ms"), "request_key")
        carried = with_policy.select(
            *LIMITER_KEY, "burst", "period_ms",
            F.posexplode("grant_times").alias("_prior_pos", "received_ms"))
        carried = carried.withColumn("outcome", F.lit(PRIOR))
        routed = routed.withColumn("_prior_pos", F.lit(None).cast("int")).unionByName(
            carried, allowMissingColumns=True)
        chunk = F.when(F.col("_prior_pos").isNotNull(), F.lit(PRIOR_CHUNK)).otherwise(
            floor_div(F.col("received_ms"), chunk_ms))
        identity = (identity or []) + ["_prior_pos"]
    # One shuffle for every request: copies meet and are dropped there, and
    # the admitted ones are throttled without moving again.
    clustered = cluster_by_chunk(routed, LIMITER_KEY, "received_ms", chunk_ms, chunk, identity)
    if materialize:
        # Several scans below read the clustered rows; a reliable checkpoint
        # in the shared folder computes them once, keeps their partitioning
        # and cuts the lineage back to the source.
        clustered = checkpoint_clustered(clustered)
    queued = clustered.where(F.col("outcome").isin(GRANTED, PRIOR))
    granted = throttle_clustered(queued, LIMITER_KEY, "received_ms", order, "burst", "period_ms",
                                 keep_sequence=keep_sequence)
    if prior is not None:
        if not keep_sequence:
            granted = granted.where(F.col("outcome") == GRANTED)
        granted = granted.drop("_prior_pos")
    rest = (clustered.where(~F.col("outcome").isin(GRANTED, PRIOR)).drop("_chunk")
            .withColumn("granted_ms", F.lit(None).cast("long"))
            .withColumn("wait_ms", F.lit(None).cast("long")))
    if prior is not None:
        rest = rest.drop("_prior_pos")
    if keep_sequence:
        rest = (rest.withColumn("_seq", F.lit(None).cast("long"))
                    .withColumn("_pair_total", F.lit(None).cast("long")))
    return granted.unionByName(rest)
