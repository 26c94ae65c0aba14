"""Reports over decided requests: totals, waits, rates, backlogs and compliance.

Every report starts with a grouped aggregate (combined map-side, so a hot
key or client is pre-aggregated before any shuffle).  Windows run only over
already-aggregated tables, or over chunked sequences (see ``sequence``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tollgate.functions.columns import floor_div, floor_to
from tollgate.operators.decide import EXPIRED, GRANTED, UNROUTED
from tollgate.operators.expiry import is_late
from tollgate.operators.sequence import previous_value, running_max
from tollgate.schemas import DEFAULT_GRACE_MS

MINUTE_MS = 60_000
HOUR_MS = 3_600_000
DAY_MS = 86_400_000

# Wait buckets of the wait histogram: label, lowest and highest wait in ms
# (inclusive; None means unbounded).
WAIT_BUCKETS = [
    ("0", 0, 0),
    ("1-10", 1, 10),
    ("11-100", 11, 100),
    ("101-1000", 101, 1000),
    ("1001-10000", 1001, 10000),
    ("10001-60000", 10001, 60000),
    (">60000", 60001, None),
]


def _granted(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome") == GRANTED)


def _routed(decisions: DataFrame) -> DataFrame:
    return decisions.where(F.col("outcome").isin(GRANTED, EXPIRED))


def _count_if(cond) -> F.Column:
    return F.count(F.when(cond, F.lit(1)))


def decision_summary(decisions: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Per request key: requests, expired, granted, delayed, waits and late grants."""
    granted = F.col("outcome") == GRANTED
    return (_routed(decisions).groupBy("request_key").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("outcome") == EXPIRED).alias("expired"),
        _count_if(granted).alias("granted"),
        _count_if(granted & (F.col("wait_ms") > 0)).alias("delayed"),
        F.coalesce(F.max("wait_ms"), F.lit(0)).cast("long").alias("max_wait_ms"),
        F.coalesce(F.sum("wait_ms"), F.lit(0)).cast("long").alias("total_wait_ms"),
        _count_if(granted & is_late(F.col("granted_ms"), F.col("expires_at_ms"), grace_ms))
        .alias("late_grants")))


def client_wait_summary(decisions: DataFrame) -> DataFrame:
    """Per request key and client: requests, expiries, grants and waits."""
    granted = F.col("outcome") == GRANTED
    summary = _routed(decisions).groupBy("request_key", "client_id").agg(
        F.count(F.lit(1)).alias("requests"),
        _count_if(F.col("outcome") == EXPIRED).alias("expired"),
        _count_if(granted).alias("granted"),
        _count_if(granted & (F.col("wait_ms") > 0)).alias("delayed"),
        F.coalesce(F.max("wait_ms"), F.lit(0)).cast("long").alias("max_wait_ms"),
        F.coalesce(F.sum("wait_ms"), F.lit(0)).cast("long").alias("total_wait_ms"))
    mean = F.when(F.col("granted") > 0, F.col("total_wait_ms") / F.col("granted"))
    return summary.withColumn("mean_wait_ms", mean.cast("double"))


def top_waiting_clients(client_summary: DataFrame, k: int = 10, salt_buckets: int = 64) -> DataFrame:
    """Per request key, the ``k`` clients with the largest total wait.

    Two-step top-k: each key's clients are spread over ``salt_buckets``
    groups by a hash of the client id, the top ``k`` of every group are
    kept, and the final ranking sorts only those candidates.  No key's whole
    client list has to fit in one task.
    """
    ranking = [F.col("total_wait_ms").desc(), F.col("client_id").asc()]
    salted = client_summary.withColumn("_salt", F.pmod(F.xxhash64("client_id"), F.lit(salt_buckets)))
    local = Window.partitionBy("request_key", "_salt").orderBy(*ranking)
    candidates = salted.withColumn("_r", F.row_number().over(local)).where(F.col("_r") <= k)
    final = Window.partitionBy("request_key").orderBy(*ranking)
    return (candidates.withColumn("rank", F.row_number().over(final))
            .where(F.col("rank") <= k)
            .select("request_key", F.col("rank").cast("int").alias("rank"), "client_id",
                    "total_wait_ms", "granted"))


def late_grants(decisions: DataFrame, grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """Granted requests whose grant came after their deadline plus grace."""
    late = _granted(decisions).where(is_late(F.col("granted_ms"), F.col("expires_at_ms"), grace_ms))
    return late.withColumn(
        "lateness_ms", F.col("granted_ms") - F.lit(int(grace_ms)) - F.col("expires_at_ms"))


def _distinct_clients_per(df: DataFrame, keys: list, count_name: str, clients_name: str) -> DataFrame:
    """Rows and distinct clients per group, in two aggregation steps.

    The first step groups by the keys plus the client, so a busy group is
    spread over many tasks before the second step counts its clients.
    """
    per_client = df.groupBy(*keys, "client_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_client.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias(count_name),
        F.count("client_id").alias(clients_name))


def grant_rate_per_minute(decisions: DataFrame) -> DataFrame:
    """Grants and distinct granted clients per request key and minute of grant."""
    minutes = _granted(decisions).withColumn("minute_start_ms", floor_to(F.col("granted_ms"), MINUTE_MS))
    return _distinct_clients_per(minutes, ["request_key", "minute_start_ms"], "grants", "clients")


def wait_histogram(decisions: DataFrame) -> DataFrame:
    """Grants per request key and wait bucket."""
    bucket = None
    for label, low, high in WAIT_BUCKETS:
        cond = F.col("wait_ms") >= low
        if high is not None:
            cond = cond & (F.col("wait_ms") <= high)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    return (_granted(decisions).withColumn("bucket", bucket)
            .groupBy("request_key", "bucket").agg(F.count(F.lit(1)).alias("grants")))


def wait_percentiles(decisions: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median, 90th and 99th percentile and exact maximum wait per key.

    ``percentile_approx`` merges quantile sketches built map-side; with the
    default accuracy the rank error is at most n / accuracy.
    """
    q = F.percentile_approx("wait_ms", [0.5, 0.9, 0.99], accuracy)
    return (_granted(decisions).groupBy("request_key")
            .agg(F.count(F.lit(1)).alias("granted"), q.alias("_q"), F.max("wait_ms").alias("max_ms"))
            .select("request_key", "granted",
                    F.col("_q")[0].cast("long").alias("p50_ms"),
                    F.col("_q")[1].cast("long").alias("p90_ms"),
                    F.col("_q")[2].cast("long").alias("p99_ms"),
                    F.col("max_ms").cast("long").alias("max_ms")))


def active_clients_per_hour(decisions: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Routed requests and approximate distinct clients per key and hour of receipt."""
    hours = _routed(decisions).withColumn("hour_start_ms", floor_to(F.col("received_ms"), HOUR_MS))
    return hours.groupBy("request_key", "hour_start_ms").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("client_id", rsd).cast("long").alias("clients"))


def expired_by_cluster(decisions: DataFrame) -> DataFrame:
    """Share of expired requests per client and source cluster, keys pooled."""
    return (_routed(decisions).groupBy("client_id", "source_cluster")
            .agg(F.count(F.lit(1)).alias("requests"),
                 _count_if(F.col("outcome") == EXPIRED).alias("expired"))
            .withColumn("expired_share", (F.col("expired") / F.col("requests")).cast("double")))


def cluster_quota_share(decisions: DataFrame) -> DataFrame:
    """How each client's grants under a key split across its source clusters."""
    counts = (_granted(decisions).groupBy("request_key", "client_id", "source_cluster")
              .agg(F.count(F.lit(1)).alias("grants")))
    pair = Window.partitionBy("request_key", "client_id")
    return counts.withColumn("share", (F.col("grants") / F.sum("grants").over(pair)).cast("double"))


def cluster_blocking(granted: DataFrame) -> DataFrame:
    """Which clusters of a client its waiting requests wait for.

    A waiting request ``i`` of a limiter waits for exactly one grant, that of
    request ``i - burst``.  ``granted`` must carry ``_seq``, the position in
    the queue; joining on it spreads a busy client over all tasks.
    """
    keys = ["request_key", "client_id"]
    waiting = granted.where(F.col("wait_ms") > 0).select(
        *keys, "source_cluster", "wait_ms", (F.col("_seq") - F.col("burst")).alias("_seq"))
    before = granted.select(*keys, "_seq", F.col("source_cluster").alias("blocking_cluster"))
    return waiting.join(before, [*keys, "_seq"]).groupBy(*keys, "source_cluster", "blocking_cluster").agg(
        F.count(F.lit(1)).alias("delayed"), F.sum("wait_ms").alias("total_wait_ms"),
        F.max("wait_ms").alias("max_wait_ms"))


def utc_day(ms: F.Column) -> F.Column:
    """The UTC day of an epoch time in ms, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), floor_div(ms, DAY_MS).cast("int"))


def daily_quota(decisions: DataFrame, minutes: DataFrame, backlog: DataFrame,
                grace_ms: int = DEFAULT_GRACE_MS) -> DataFrame:
    """One line per request key and day, from decisions and the per-minute reports."""
    granted = F.col("outcome") == GRANTED
    late = granted & is_late(F.col("granted_ms"), F.col("expires_at_ms"), grace_ms)
    per_client = _routed(decisions).groupBy("request_key", utc_day(F.col("received_ms")).alias("day"), "client_id").agg(
        F.count(F.lit(1)).alias("requests"), _count_if(F.col("outcome") == EXPIRED).alias("expired"),
        _count_if(granted).alias("granted"), _count_if(granted & (F.col("wait_ms") > 0)).alias("delayed"),
        _count_if(late).alias("late_grants"), F.sum("wait_ms").alias("total_wait_ms"))
    counts = ["requests", "expired", "granted", "delayed", "late_grants"]
    received = per_client.groupBy("request_key", "day").agg(
        *(F.sum(c).alias(c) for c in counts), F.count("client_id").alias("clients"),
        F.sum("total_wait_ms").alias("total_wait_ms"))
    peaks = minutes.groupBy("request_key", utc_day(F.col("minute_start_ms")).alias("day")).agg(
        F.max("grants").alias("peak_minute_grants"))
    waits = backlog.groupBy("request_key", utc_day(F.col("minute_ms")).alias("day")).agg(
        F.max("waiting").alias("peak_waiting"))
    joined = received.join(peaks, ["request_key", "day"], "full").join(waits, ["request_key", "day"], "full")
    return joined.select("request_key", "day", *(
        F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
        for c in [*counts, "clients", "total_wait_ms", "peak_minute_grants", "peak_waiting"]))


def unrouted_keys(decisions: DataFrame) -> DataFrame:
    """Request keys that match no valid policy, with requests, clients and time range."""
    unrouted = decisions.where(F.col("outcome") == UNROUTED)
    per_client = unrouted.groupBy("request_key", "client_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min("received_ms").alias("_first"),
        F.max("received_ms").alias("_last"))
    return per_client.groupBy("request_key").agg(
        F.sum("_n").cast("long").alias("requests"),
        F.count("client_id").alias("clients"),
        F.min("_first").alias("first_received_ms"),
        F.max("_last").alias("last_received_ms"))


def producer_retries(decisions: DataFrame) -> DataFrame:
    """Request ids held by two or more records, and how many of those were granted."""
    with_id = decisions.where(F.col("request_id").isNotNull())
    return (with_id.groupBy("request_id").agg(
                F.count(F.lit(1)).alias("copies"),
                _count_if(F.col("outcome") == GRANTED).alias("granted_copies"),
                F.countDistinct("client_id").alias("clients"),
                F.min("received_ms").alias("first_received_ms"),
                F.max("received_ms").alias("last_received_ms"))
            .where(F.col("copies") >= 2))


def client_bursts(decisions: DataFrame, gap_ms: int = 10_000, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Split each client's granted requests into bursts separated by quiet gaps.

    A burst starts at a client's first request and whenever a request comes
    more than ``gap_ms`` after the previous one.  Each request's burst is
    named by its start time, the running maximum of the start times so far,
    so no running count over a client's whole history is needed.
    """
    keys = ["request_key", "client_id"]
    order = ["received_ms"]
    chunk = floor_div(F.col("received_ms"), chunk_ms)
    granted = _granted(decisions).select(*keys, "received_ms", "granted_ms", "wait_ms")
    with_prev = previous_value(granted, keys, order, "received_ms", chunk, "_prev")
    starts = with_prev.withColumn(
        "_start", F.when(F.col("_prev").isNull() | (F.col("received_ms") - F.col("_prev") > gap_ms),
                         F.col("received_ms")))
    tagged = running_max(starts, keys, order, "_start", chunk, "burst_start_ms")
    return tagged.groupBy(*keys, "burst_start_ms").agg(
        F.max("received_ms").alias("burst_end_ms"),
        F.count(F.lit(1)).alias("requests"),
        F.max("granted_ms").alias("last_granted_ms"),
        F.max("wait_ms").alias("max_wait_ms"))


def peak_window_grants(decisions: DataFrame, periods: list[int], chunk_ms: int = 600_000) -> DataFrame:
    """Per key and client, the most grants in any half-open window of one period.

    For a correct throttle this never exceeds the burst.  The busiest window
    starts at a grant, so each grant counts the grants in
    ``[g, g + period)`` with a range window.  Grants are cut into time
    chunks at least one period wide; the first period of every chunk is also
    copied into the chunk before it, so each window lies inside one chunk.
    ``periods`` lists the distinct policy periods (one range frame each).
    """
    keys = ["request_key", "client_id"]
    width = F.greatest(F.lit(int(chunk_ms)), F.col("period_ms"))
    granted = (_granted(decisions).select(*keys, "burst", "period_ms", "granted_ms")
               .withColumn("_width", width))
    chunk = ((F.col("granted_ms") - F.pmod(F.col("granted_ms"), F.col("_width"))) / F.col("_width")).cast("long")
    granted = granted.withColumn("_chunk", chunk)
    start = F.col("_chunk") * F.col("_width")
    halo = (granted.where(F.col("granted_ms") - start < F.col("period_ms"))
            .withColumn("_chunk", F.col("_chunk") - 1).withColumn("_halo", F.lit(True)))
    rows = granted.withColumn("_halo", F.lit(False)).unionByName(halo)
    base = Window.partitionBy(*keys, "_chunk").orderBy("granted_ms")
    count = None
    for period in sorted(set(int(p) for p in periods)):
        in_window = F.count(F.lit(1)).over(base.rangeBetween(0, period - 1))
        cond = F.col("period_ms") == period
        count = F.when(cond, in_window) if count is None else count.when(cond, in_window)
    return (rows.withColumn("_peak", count).where(~F.col("_halo"))
            .groupBy(*keys, "burst", "period_ms").agg(F.max("_peak").cast("long").alias("peak_grants")))


def backlog_per_minute(decisions: DataFrame, chunk_ms: int = MINUTE_MS) -> DataFrame:
    """Requests still waiting for quota at each minute boundary, per request key.

    A request waits at boundary ``t`` when ``received_ms <= t < granted_ms``.
    The number waiting comes from a sweep: +1 at the first boundary a
    request waits through, -1 at the first it no longer does, summed per key
    over the aggregated boundary table.  For clients and the oldest wait, at
    each boundary one of a client's waiting requests is its oldest: the one
    whose predecessors were all granted.  Each request expands only into the
    boundaries at which it is its client's oldest, so the expansion is bounded
    by the clients waiting per minute, not by queue length times wait.
    """
    keys = ["request_key", "client_id"]
    step = F.lit(MINUTE_MS)
    granted = _granted(decisions).select(*keys, "received_ms", "granted_ms")

    def first_boundary_at_or_after(c):
        return c + F.pmod(-c, step)

    # Number waiting, by sweep over boundaries.
    first = first_boundary_at_or_after(F.col("received_ms"))
    stop = first_boundary_at_or_after(F.col("granted_ms"))
    waits = granted.where(first < stop).select("request_key", first.alias("_from"), stop.alias("_to"))
    deltas = (waits.select("request_key", F.col("_from").alias("minute_ms"), F.lit(1).alias("_d"))
              .unionByName(waits.select("request_key", F.col("_to").alias("minute_ms"), F.lit(-1).alias("_d")))
              .groupBy("request_key", "minute_ms").agg(F.sum("_d").alias("_d")))
    along = Window.partitionBy("request_key").orderBy("minute_ms")
    levels = (deltas.withColumn("waiting", F.sum("_d").over(along.rowsBetween(Window.unboundedPreceding, 0)))
              .withColumn("_next", F.lead("minute_ms").over(along))
              .where(F.col("waiting") > 0))
    counts = levels.select("request_key", "waiting", F.explode(
        F.sequence(F.col("minute_ms"), F.col("_next") - step, step)).alias("minute_ms"))

    # Each client's oldest waiting request per boundary.
    moments = granted.groupBy(*keys, "received_ms").agg(F.max("granted_ms").alias("granted_ms"))
    chunk = floor_div(F.col("received_ms"), chunk_ms)
    with_prev = running_max(moments, keys, ["received_ms"], "granted_ms", chunk, "_prev_granted", inclusive=False)
    oldest_from = first_boundary_at_or_after(
        F.greatest(F.col("received_ms"), F.coalesce(F.col("_prev_granted"), F.col("received_ms"))))
    oldest = (with_prev.withColumn("_from", oldest_from).withColumn("_to", stop)
              .where(F.col("_from") < F.col("_to"))
              .select(*keys, "received_ms", F.explode(
                  F.sequence(F.col("_from"), F.col("_to") - step, step)).alias("minute_ms")))
    per_minute = oldest.groupBy("request_key", "minute_ms").agg(
        F.count(F.lit(1)).alias("waiting_clients"),
        (F.col("minute_ms") - F.min("received_ms")).alias("oldest_wait_ms"))
    return (counts.join(per_minute, ["request_key", "minute_ms"])
            .select("request_key", F.col("minute_ms").cast("long").alias("minute_ms"),
                    F.col("waiting").cast("long").alias("waiting"),
                    F.col("waiting_clients").cast("long").alias("waiting_clients"),
                    F.col("oldest_wait_ms").cast("long").alias("oldest_wait_ms")))
